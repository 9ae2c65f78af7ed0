"""Render each dialogue once per participant, with that participant as the assistant.

A three-person conversation therefore yields three training examples. The implementation uses only
column expressions, and a typical conversation is shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.batches import SPANS_TYPE, text_or_empty, with_expensive_columns
from pipmill.plans.joins import lookup_join
from pipmill.plans.scans import with_row_number, cumulative_window
from pipmill.plans.staging import materialize

# ChatML message delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    turns_per_part: int = 256,
    keep_parts: bool = False,
) -> DataFrame:
    """Render ``conv_id, turn, text`` rows as one row per ``conv_id`` and ``perspective``.

    Every value of the ``speaker`` column except ``system`` is a participant. In ``messages``, the
    perspective's turns have the role ``assistant``, system turns keep their role, and all others
    are ``user`` with the speaker's ``name``. ``text`` is the ChatML rendering, and ``mask`` is the
    loss mask as code point spans: each assistant turn including its closing delimiter. ``<|``
    within a message is escaped as ``< |`` to prevent special token injection.

    Turns are never truncated or dropped, and the result does not depend on ``turns_per_part``.
    Longer conversations are sorted and rendered across tasks in parts of that many turns, then
    concatenated. For conversations too large for a single row, ``keep_parts`` returns one row per
    numbered ``part``.

    Turns are ordered by turn number (nulls last), then by speaker and text. Rows are deduplicated.
    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and rows with a null
    ``conv_id`` are ignored. A conversation without participants produces no rows.
    """
    speaker_name = F.trim(
        F.regexp_replace(_escape_special_tokens(text_or_empty(speaker)), r"\s+", " ")
    )
    clean_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN)).alias(
                "speaker"
            ),
            _escape_special_tokens(text_or_empty()).alias("content"),
        ).alias("said"),
    )
    long_dialogues = materialize(
        clean_turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    if long_dialogues.isEmpty():
        examples = _render_dialogues(_build_whole_dialogues(clean_turns))
    else:
        short_examples = _render_dialogues(
            _build_whole_dialogues(
                lookup_join(clean_turns, long_dialogues, ["conv_id"], "left_anti")
            )
        )
        parts = _build_dialogue_parts(
            lookup_join(clean_turns, long_dialogues, ["conv_id"], "left_semi"),
            turns_per_part,
        )
        examples = short_examples.unionByName(
            _render_dialogues(parts)
            if keep_parts
            else _concat_parts(_render_dialogues(parts))
        )
    return examples if keep_parts else examples.drop("part")


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _build_whole_dialogues(turns: DataFrame) -> DataFrame:
    dialogues = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_set("said")).alias("turns")
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return dialogues.select(
        "*",
        F.lit(0).cast("long").alias("part"),
        F.explode(participants).alias("perspective"),
    )


def _build_dialogue_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Number turns and participants across tasks, and return one row per part and participant."""
    numbered_turns = with_row_number(turns.distinct(), ["conv_id"], ["said"], "place")
    parts = numbered_turns.groupBy(
        "conv_id", F.expr(f"place div {turns_per_part}").alias("part")
    ).agg(F.sort_array(F.collect_list("said")).alias("turns"))
    speakers = turns.select(
        "conv_id", F.col("said.speaker").alias("perspective")
    ).distinct()
    participants = with_row_number(
        speakers.filter(F.col("perspective") != SYSTEM),
        ["conv_id"],
        ["perspective"],
        "seat",
    )
    max_indices = participants.groupBy("conv_id").agg(F.max("seat").alias("last_seat"))
    exploded_parts = lookup_join(parts, max_indices, ["conv_id"]).withColumn(
        "seat", F.explode(F.sequence(F.lit(0), "last_seat"))
    )
    return lookup_join(exploded_parts, participants, ["conv_id", "seat"]).drop(
        "seat", "last_seat"
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate rendered parts, offsetting each mask by the length of the preceding text."""
    group_keys = ["conv_id", "perspective"]
    offset = F.zeroifnull(
        F.sum(F.length("text")).over(
            cumulative_window(group_keys, ["part"], inclusive=False)
        )
    )

    def shift_span(span: Column) -> Column:
        return F.struct(
            *[
                (span[field] + F.col("before")).alias(field)
                for field in ("start", "end")
            ]
        )

    part = F.struct(
        "part", "messages", "text", F.transform("mask", shift_span).alias("mask")
    )
    sorted_parts = F.sort_array(F.collect_list(part)).alias("parts")
    return (
        parts.withColumn("before", offset)
        .groupBy(*group_keys)
        .agg(F.min("part").alias("part"), sorted_parts)
        .select(
            *group_keys,
            "part",
            F.flatten("parts.messages").alias("messages"),
            F.array_join("parts.text", "").alias("text"),
            F.flatten("parts.mask").alias("mask"),
        )
    )


def _render_dialogues(dialogues: DataFrame) -> DataFrame:
    def to_message(turn: Column) -> Column:
        role = (
            F.when(turn["speaker"] == SYSTEM, SYSTEM)
            .when(turn["speaker"] == F.col("perspective"), "assistant")
            .otherwise("user")
        )
        name = F.when(role == "user", turn["speaker"])
        return F.struct(
            role.alias("role"), name.alias("name"), turn["content"].alias("content")
        )

    def render_header(message: Column) -> Column:
        role_label = F.concat_ws(" name=", message["role"], message["name"])
        return F.concat(F.lit(OPEN), role_label, F.lit("\n"))

    def render_message(message: Column) -> Column:
        return F.concat(render_header(message), message["content"], F.lit(f"{CLOSE}\n"))

    def accumulate_mask(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(render_header(message))
        end = start + F.length(message["content"]) + len(CLOSE)
        extended_mask = F.array_append(
            acc["mask"], F.struct(start.alias("start"), end.alias("end"))
        )
        mask = F.when(message["role"] == "assistant", extended_mask).otherwise(
            acc["mask"]
        )
        return F.struct((end + 1).alias("length"), mask.alias("mask"))

    initial_acc = F.struct(
        F.lit(0).cast("long").alias("length"), F.array().cast(SPANS_TYPE).alias("mask")
    )
    return with_expensive_columns(
        dialogues, messages=F.transform("turns", to_message)
    ).select(
        "conv_id",
        "perspective",
        "part",
        "messages",
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        F.aggregate("messages", initial_acc, accumulate_mask)["mask"].alias("mask"),
    )
