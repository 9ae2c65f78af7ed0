"""Shared utilities for reading the tester's files.

Files are either loose, in a folder tree, or packed into a Parquet table with one row per
delivered version of a path. A location that ends in ``.parquet`` is a packed table. In both cases
files are listed and filtered by metadata first, and only the selected bodies are fetched.

Loose files are discovered by ``listing`` and read on the executors through Arrow, because Spark's
built-in file sources skip empty files and names that start with ``_`` or ``.``.
"""

import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import Strategies
from pipmill.plans.staging import repartition_fixed, ensure_parallelism
from pipmill.sources.listing import to_arrow_uri

VERSION_COLUMNS = ("file_id", "file_path", "modified_at")

# These settings let decode() accept Windows-31J and replace invalid bytes with U+FFFD. The
# expression captures the values in effect when it is declared.
LENIENT_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

_BODY_BYTES_PER_BATCH = 2**24


def is_packed(location: str) -> bool:
    """Return whether a location is a Parquet table rather than a tree of loose files."""
    return location.rstrip("/").endswith(".parquet")


def fetch_loose(
    listed: DataFrame,
    folder: str,
    block_bytes: int | None = None,
    missing_ok: bool = False,
    note_folder: str | None = None,
) -> DataFrame:
    """Add the binary ``body`` to rows from ``list_loose_files``, opening only those files.

    With ``block_bytes``, each file yields one row per ``block_start``, containing the complete
    lines that begin in that block, so a large file is split across tasks. With ``missing_ok``, a
    missing file gets a null body instead of raising. With ``note_folder``, the sidecar file at the
    same path in that folder is read right after the body and added as ``note`` (null if missing).
    """
    folder_uri = to_arrow_uri(listed.sparkSession, folder)
    batch_bytes = _BODY_BYTES_PER_BATCH
    uris = {"body": folder_uri}
    if note_folder is not None:
        uris["note"] = to_arrow_uri(listed.sparkSession, note_folder)

    def read_block(stream: io.BufferedReader, start: int) -> bytes:
        if start:
            stream.seek(start - 1)
            stream.readline(block_bytes + 1)
        body = stream.read(start + block_bytes - stream.tell())
        return body + stream.readline() if body and not body.endswith(b"\n") else body

    def read_content(
        file_system: FileSystem, path: str, start: int, is_note: bool
    ) -> bytes | None:
        try:
            with file_system.open_input_file(path) as file:
                read_all = is_note or block_bytes is None
                return (
                    file.read()
                    if read_all
                    else read_block(io.BufferedReader(file), start)
                )
        except FileNotFoundError:
            if missing_ok or is_note:
                return None
            raise

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = {name: FileSystem.from_uri(uri) for name, uri in uris.items()}
        for batch in batches:
            contents = {name: [] for name in sources}
            start_row = 0
            n_bytes = 0
            for end_row, block in enumerate(
                batch.select(["file_path", "block_start"]).to_pylist(), 1
            ):
                path, start = block.values()
                for name, (file_system, root) in sources.items():
                    content = read_content(
                        file_system, f"{root}/{path}", start, name == "note"
                    )
                    contents[name].append(content)
                    n_bytes += len(content or b"")
                if n_bytes >= batch_bytes or end_row == len(batch):
                    fetched = batch[start_row:end_row]
                    for name, column in contents.items():
                        fetched = fetched.append_column(
                            name, pa.array(column, pa.binary())
                        )
                    yield fetched
                    contents = {name: [] for name in sources}
                    start_row = end_row
                    n_bytes = 0

    last_byte = F.greatest(F.col("length") - 1, F.lit(0))
    offsets = (
        F.sequence(F.lit(0), last_byte, F.lit(block_bytes))
        if block_bytes
        else F.lit([0])
    )
    blocks = listed.withColumn("block_start", F.explode(offsets)).drop("length")
    schema = blocks.withColumns(dict.fromkeys(uris, F.lit(None).cast("binary"))).schema
    return repartition_fixed(blocks, ["file_id", "block_start"]).mapInArrow(
        fetch_partition, schema
    )


def filter_by_strategies(df: DataFrame, strategies: Strategies) -> DataFrame:
    """Filter to the given strategies, or keep all rows if ``strategies`` is None."""
    return (
        df
        if strategies is None
        else df.filter(F.col("strategy").isin(list(strategies)))
    )


def make_strategy_folder_filter(
    strategies: Strategies, *prefixes: str
) -> Callable[[str], bool]:
    """Return a predicate matching ``<prefix><strategy>`` folder names for the given strategies."""
    names = {prefix + strategy for prefix in prefixes for strategy in strategies or ()}
    return lambda name: strategies is None or name in names


def version_sort_key() -> Column:
    """Return the sort key for the versions of a path: modification time, then file id."""
    return F.struct("modified_at", "file_id")


def build_version_index(versions: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and ``n_versions`` for each path, without reading bodies."""
    return versions.groupBy("file_path").agg(
        F.max(version_sort_key())["file_id"].alias("file_id"),
        F.count("*").alias("n_versions"),
    )


def list_packed(versions: DataFrame) -> DataFrame:
    """Return the ``VERSION_COLUMNS`` of each path's latest version, without reading bodies."""
    latest = versions.groupBy("file_path").agg(
        F.max(version_sort_key()).alias("newest")
    )
    return latest.select("newest.file_id", "file_path", "newest.modified_at")


def fetch_packed(listed: DataFrame, versions: DataFrame) -> DataFrame:
    """Fetch the versions for rows from ``list_packed``, keeping any extra columns in ``listed``.

    The join key is the unique file id, so a path with many versions causes no skew, and each body
    is shuffled at most once. Bodies are not shuffled at all if ``listed`` is a staged table small
    enough for Spark to broadcast.
    """
    extra_columns = [name for name in listed.columns if name not in versions.columns]
    bodies = ensure_parallelism(versions, "file_id")
    selected = listed.select("file_id", *extra_columns)
    if not extra_columns:
        return bodies.join(selected, "file_id", "left_semi")
    # An inner join would broadcast bodies that compress well, and parse them in the listing's task.
    match_marker = F.xxhash64(F.col("file_id").cast("long"))
    joined = bodies.join(
        selected.withColumn("_listed", match_marker), "file_id", "left"
    )
    return joined.filter(match_marker.eqNullSafe(F.col("_listed"))).drop("_listed")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path."""
    return fetch_packed(list_packed(versions), versions)
