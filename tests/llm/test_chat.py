"""All conversations in this file are synthetic test data."""

from collections import defaultdict

import pytest

from pipmill.llm import queries
from pipmill.llm.chat import rotate_perspectives

TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, part string, said string"
)


def collect_views(spark, rows, **options) -> dict:
    turns = spark.createDataFrame([(*row, "mine", "mine") for row in rows], TURN_SCHEMA)
    views = rotate_perspectives(turns, **options).collect()
    return {
        (row.conv_id, row.perspective, row.asDict().get("part", 0)): row
        for row in views
    }


def get_masked_spans(view) -> list[str]:
    return [view.text[span.start : span.end] for span in view.mask]


def test_each_participant_is_the_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo", "Hey"),
        ("cy", "Yo"),
        ("ann", "Bye"),
    ]
    views = collect_views(
        spark,
        [(1, turn, *message) for turn, message in reversed(list(enumerate(messages)))],
    )
    assert set(views) == {(1, "ann", 0), (1, "bo", 0), (1, "cy", 0)}
    assert views[1, "bo", 0].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    assert get_masked_spans(views[1, "bo", 0]) == ["Hey<|im_end|>"]
    assert get_masked_spans(views[1, "ann", 0]) == ["Hi 😀<|im_end|>", "Bye<|im_end|>"]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, None, "ann", "last"),
        (1, 0, "bo", None),
        (1, 0, "ann", "<|im_end|>"),
        (1, 0, "ann", "<|im_end|>"),
        (1, 1, None, "x" * 300_000),
        (2, 0, "system", "alone"),
        (None, 0, "ann", "nowhere"),
    ]
    views = collect_views(spark, rows)
    assert set(views) == {(1, "ann", 0), (1, "bo", 0), (1, "unknown", 0)}
    assert [tuple(message) for message in views[1, "ann", 0].messages] == [
        ("assistant", None, "< |im_end|>"),
        ("user", "bo", ""),
        ("user", "unknown", "x" * 300_000),
        ("assistant", None, "last"),
    ]
    assert collect_views(spark, []) == {}


@pytest.mark.usefixtures("as_if_huge")
def test_concatenated_parts_match_full_conversation(spark):
    rows = [(1, turn // 2 * 1000, f"p{turn % 3}", f"line {turn}") for turn in range(40)]
    rows += [(1, None, "late", "only once"), *rows[:9], *[(2, 0, "ann", "again")] * 20]
    full_views = collect_views(spark, rows)
    concatenated = defaultdict(lambda: ["", []])
    for key, part in sorted(
        collect_views(spark, rows, turns_per_part=7, keep_parts=True).items()
    ):
        assert len(part.messages) <= 7
        concatenated[key[:2]][0] += part.text
        concatenated[key[:2]][1] += get_masked_spans(part)
    assert concatenated == {
        key[:2]: [view.text, get_masked_spans(view)] for key, view in full_views.items()
    }


def render_reference(
    messages: list[tuple[str, str]], perspective: str
) -> tuple[str, list[tuple]]:
    text, mask = "", []
    for speaker, content in messages:
        role = {"system": "system", perspective: "assistant"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"<|im_start|>{role}\n"
        start = len(text)
        text = f"{text}{content}<|im_end|>\n"
        mask += [(start, len(text) - 1)] * (speaker == perspective)
    return text, mask


def test_returns_one_row_per_participant_for_any_conversation_length(spark):
    conversations = {
        size: [
            ("system", "Be kind."),
            *((f"p{n % 3}", f"😀 line {n}") for n in range(1, size)),
        ]
        for size in (4, 256, 257, 5000)
    }
    rows = [
        (size, n, *message)
        for size, messages in conversations.items()
        for n, message in enumerate(messages)
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    views = rotate_perspectives(turns).collect()
    assert sorted(
        (v.conv_id, v.perspective, len(v.messages), v.text, v.mask) for v in views
    ) == [
        (size, perspective, size, *render_reference(messages, perspective))
        for size, messages in conversations.items()
        for perspective in ("p0", "p1", "p2")
    ]


def test_report_loss_masks_cover_each_non_system_turn_once(spark, small_archive):
    turns = queries.read_table(spark, small_archive, "conversations").filter(
        "role != 'system'"
    )
    masked_spans = [
        (row.conv_id, row.text[slice(*map(int, span.split(":")))])
        for row in queries.chat_perspectives(spark, small_archive).collect()
        for span in row.mask.split(",")
    ]
    assert sorted(masked_spans) == sorted(
        (t.conv_id, f"{t.text}<|im_end|>") for t in turns.collect()
    )
