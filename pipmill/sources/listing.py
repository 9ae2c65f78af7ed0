"""List a tree of loose files on the executors, level by level.

Spark's built-in file sources list on the driver, and skip empty files and names that start with
``_`` or ``.``. Here a listing is a table of entries, where a null ``length`` marks an entry as
pending. Each traversal has a work budget, and any remaining entries are repartitioned across the
tasks of the next level. A small tree takes one level, and a large folder is split across all tasks.
"""

import os
import re
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice
from stat import S_ISDIR, S_ISREG
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipmill.folders import Folder
from pipmill.plans.staging import repartition_fixed, materialize
from pipmill.session import get_chunk_rows

# Predicate that selects, by name, which top-level entries to list.
FolderFilter = Callable[[str], bool] | None

# Opening a folder takes a request, which is about as slow as reading this many of its entries.
_FOLDER_COST = 64

_ENTRY_SCHEMA = (
    "file_path string, length bigint, modified_at timestamp_ntz, changed_micros bigint"
)
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "file_path": "string",
        "length": "i8",
        "modified_at": "timestamp[us]",
        "changed_micros": "i8",
    }
)


class Entry(NamedTuple):
    """A path within the tree. Times are in microseconds since the Unix epoch.

    ``changed_micros`` is the ctime on a local file system, which detects files put in place with
    their old modification time preserved. Elsewhere it falls back to the modification time.
    """

    file_path: str
    length: int | None = None
    modified_at: int | None = None
    changed_micros: int | None = None


def list_loose_files(
    spark: SparkSession, folder: str, name_filter: FolderFilter = None
) -> DataFrame:
    """Snapshot the ``file_id``, ``file_path``, ``modified_at`` and ``length`` of every file."""
    return _list_recursively(
        build_root_entries(spark.range(1, numPartitions=1), folder), folder, name_filter
    )


def list_files_under(start_paths: DataFrame, folder: str) -> DataFrame:
    """List files like ``list_loose_files``, but only for the subtrees named in ``file_path``.

    The subtrees must not overlap. A path that does not exist yields no files.
    """
    return _list_recursively(
        repartition_fixed(
            _build_pending_entries(start_paths, F.col("file_path")), ["file_path"]
        ),
        folder,
    )


def build_root_entries(df: DataFrame, folder: str) -> DataFrame:
    """Return one pending entry for the root of ``folder`` per row of ``df``."""
    file_system, root = FileSystem.from_uri(to_arrow_uri(df.sparkSession, folder))
    if file_system.get_file_info(root).type != FileType.Directory:
        raise FileNotFoundError(f"{folder} is no folder")
    return _build_pending_entries(df, F.lit(""))


def list_next_level(
    entries: DataFrame,
    folder: str,
    name_filter: FolderFilter = None,
    is_last: bool = False,
) -> DataFrame:
    """Expand pending ``entries`` and pass the rest through. The last level leaves none pending."""
    folder_uri = to_arrow_uri(entries.sparkSession, folder)
    chunk_rows = get_chunk_rows(entries.sparkSession)
    budget = float("inf") if is_last else chunk_rows

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            yield batch.drop_null().cast(pa.schema(_ENTRY_ARROW_TYPE))
            pending_paths = (
                batch["file_path"].filter(batch["length"].is_null()).to_pylist()
            )
            discovered = (
                e
                for path in pending_paths
                for e in walk_tree(file_system, root, path, budget, name_filter)
            )
            while chunk := list(islice(discovered, chunk_rows)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunk, _ENTRY_ARROW_TYPE)
                )

    return entries.mapInArrow(list_partition, _ENTRY_SCHEMA)


def select_file_entries(entries: DataFrame) -> DataFrame:
    """Select the file entries and add a ``file_id`` that changes whenever the file is written."""
    version_columns = ("file_path", "modified_at", "length")
    files = entries.filter(F.col("length").isNotNull())
    return files.select(
        F.xxhash64(*version_columns).alias("file_id"),
        *version_columns,
        "changed_micros",
    )


def walk_tree(
    file_system: FileSystem,
    root: str,
    start_path: str,
    budget: float,
    name_filter: FolderFilter = None,
) -> Iterator[Entry]:
    """Yield the files at and under ``start_path``, breadth first.

    Once ``budget`` (measured in entries read) is exhausted, remaining paths are yielded as pending.
    """
    is_local = isinstance(file_system, LocalFileSystem)
    queue = deque([start_path])
    while queue and budget > 0:
        path = queue.popleft()
        if is_local and not os.path.isdir(f"{root}/{path}".encode()):
            yield from _stat_local_path(root, path)
            continue
        budget -= _FOLDER_COST
        for child in (
            _list_local_folder(root, path)
            if is_local
            else _list_remote_folder(file_system, root, path)
        ):
            if path or name_filter is None or name_filter(child.file_path):
                budget -= 1
                for entry in (
                    _stat_local_path(root, child[0])
                    if is_local and budget > 0
                    else [child]
                ):
                    if entry.length is None and budget > 0:
                        queue.append(entry.file_path)
                    else:
                        yield entry
    yield from map(Entry, queue)


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's Arrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return quote(re.sub(r"\As3a:", "s3:", Folder(spark, folder).qualified), safe=":/@")


def _build_pending_entries(df: DataFrame, path: Column) -> DataFrame:
    null_columns = [F.lit(None).alias(name) for name in Entry._fields[1:]]
    return df.select(path.alias("file_path"), *null_columns).to(
        StructType.fromDDL(_ENTRY_SCHEMA)
    )


def _list_recursively(
    start_entries: DataFrame, folder: str, name_filter: FolderFilter = None
) -> DataFrame:
    levels = [materialize(list_next_level(start_entries, folder, name_filter))]
    while not (pending := levels[-1].filter(F.isnull("length"))).isEmpty():
        levels.append(
            materialize(
                list_next_level(repartition_fixed(pending, ["file_path"]), folder)
            )
        )
    return select_file_entries(reduce(DataFrame.union, levels)).drop("changed_micros")


def _list_remote_folder(
    file_system: FileSystem, root: str, folder: str
) -> Iterator[Entry]:
    """List a folder in a remote store, where the listing already includes file metadata."""
    selector = FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True)
    for info in file_system.get_file_info(selector):
        mtime_micros = (info.mtime_ns or 0) // 1000
        metadata = (info.size, mtime_micros, mtime_micros) if info.is_file else ()
        yield Entry(info.path[len(root) + 1 :], *metadata)


def _list_local_folder(root: str, folder: str) -> Iterator[Entry]:
    """List only the names in a local folder, since metadata costs one stat call per file."""
    with suppress(FileNotFoundError), os.scandir(
        f"{root}/{folder}".encode()
    ) as children:
        for child in children:
            yield Entry(f"{folder}/{child.name.decode(errors='replace')}".lstrip("/"))


def _stat_local_path(root: str, path: str) -> Iterator[Entry]:
    """Yield the entry for a local file or folder, skipping missing paths and special files."""
    with suppress(FileNotFoundError):
        info = os.stat(f"{root}/{path}".encode())
        if S_ISREG(info.st_mode):
            yield Entry(
                path, info.st_size, info.st_mtime_ns // 1000, info.st_ctime_ns // 1000
            )
        elif S_ISDIR(info.st_mode):
            yield Entry(path)
