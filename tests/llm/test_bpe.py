from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pipmill.llm import bpe, queries

FRAGMENTS = [
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "s",
        "re",
        "l",
        "t",
        "a",
        "aaaa",
        "ab",
        "the",
        "tion",
        "Über",
        "ñ",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
        "\u2028",
        "\u0301",
    ),
    *(
        "0",
        "2024",
        "٣",
        "½",
        ".",
        "...",
        "!",
        "-",
        "=",
        "漢字",
        "の",
        "😀",
        "<|endoftext|>",
        "\x00",
    ),
]


@pytest.fixture(scope="module")
def ranks(spark):
    return queries.read_multilingual_ranks(spark)


@pytest.fixture(scope="module")
def in_one_piece(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **options).encode_ordinary


@pytest.fixture(scope="module")
def codecs(ranks):
    return [bpe.TreeCodec(ranks, leaf_size) for leaf_size in (8, 29)]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17]))
    )
)
def test_tree_codec_matches_tiktoken(codecs, in_one_piece, runs):
    text = "".join(fragment * repeats for fragment, repeats in runs) * 3
    for codec in codecs:
        ids = codec.encode(text.encode())
        assert ids.tolist() == in_one_piece(text)
        assert codec.decode(ids) == text.encode()


def test_every_token_is_reachable_by_bpe_merges(ranks):
    # Joining separately encoded chunks relies on this property.
    for token in ranks:
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 1:
            pairs = [parts[n] + parts[n + 1] for n in range(len(parts) - 1)]
            best_idx = min(
                range(len(pairs)), key=lambda n: ranks.get(pairs[n], len(ranks))
            )
            assert pairs[best_idx] in ranks
            parts[best_idx : best_idx + 2] = [pairs[best_idx]]


def test_edge_case_rows_round_trip(make_docs, in_order, ranks, in_one_piece, prose):
    long_texts = [
        "a" * 30_001,
        " " * 20_000 + "x",
        prose(5000).replace(" ", ""),
        prose(100_000),
    ]
    texts = [None, "", " ", "same", "same", *long_texts]
    docs = make_docs([(None if text == " " else 1, text) for text in texts])
    rows = in_order(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert [row["token_ids"] for row in rows] == [
        in_one_piece(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert in_order(bpe.decode(bpe.encode(make_docs([]), ranks), ranks)) == []


def test_chunk_boundary_can_shift_every_token_in_long_whitespace_run():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"\n\n": 256}
    ids = bpe.TreeCodec(ranks, 256).encode(b"\n" * 2_400_001 + b"x")
    assert ids.tolist() == [256] * 1_200_000 + [ord("\n"), ord("x")]


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [None], [-1], [len(ranks)]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "place int, token_ids array<int>"
    )
    decoded = (
        bpe.decode(ids_df, ranks).orderBy("place").toArrow()["decoded"].to_pylist()
    )
    assert decoded == [b"a", b"", None, None, None, None]


def test_report_hashes_token_ids_and_bytes(
    spark, small_archive, sample_docs, in_one_piece
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(in_one_piece(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.token_round_trip(spark, small_archive)
    assert sorted(result.collect()) == [build_expected_row(*doc) for doc in sample_docs]
