import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "body",
    "count",
    "digest",
    "end",
    "group",
    "key",
    "node",
    "shard",
    "start",
    "a.b",
)
# Output and reserved column names. Operators may overwrite or drop them but must not fail on them.
RESERVED_COLUMNS = (
    "kept",
    "leaks",
    "removed",
    "score",
    "secrets",
    "token_ids",
    "_row_no",
    "_fields",
)


@pytest.fixture
def make_docs(spark):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs.

    It adds the input position as ``place`` and extra columns to test for name collisions.
    """

    def build(rows: list[tuple[int | None, str | None]]) -> DataFrame:
        table = pa.table(
            {
                "place": pa.array(range(len(rows)), pa.int64()),
                "doc_id": pa.array([row[0] for row in rows], pa.int64()),
                "text": pa.array([row[1] for row in rows], pa.string()),
            }
        )
        docs = spark.createDataFrame(table).coalesce(3)
        return docs.withColumns(
            {name: F.lit("mine") for name in CONFLICTING_COLUMNS + RESERVED_COLUMNS}
        )

    return build


@pytest.fixture
def in_order():
    """Return a function that collects rows in input order and checks pass-through columns."""

    def collect(result: DataFrame) -> list[dict]:
        assert len(set(result.columns)) == len(result.columns)
        rows = sorted(result.toArrow().to_pylist(), key=lambda row: row["place"])
        assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
        return rows

    return collect


@pytest.fixture
def prose():
    """Return a function that generates random words on each call, seeded for reproducibility."""
    rng = random.Random(7)

    def generate_text(n_words: int) -> str:
        lengths = rng.choices(range(3, 9), k=n_words)
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=k)) for k in lengths
        )

    return generate_text


@pytest.fixture(scope="session")
def sample_docs(small_archive) -> list[tuple[int, str]]:
    table = pq.read_table(f"{small_archive}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
