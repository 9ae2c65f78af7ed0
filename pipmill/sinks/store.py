"""A directory-backed store of named tables in which a rerun replaces only its own results.

Each write adds new files under ``<table>/batch=<id>`` and then publishes ``commits/<id>.json``.
Readers see only committed batches and filter out rows whose keys a later batch has replaced. As a
result, all tables of a run are updated atomically, an interrupted job exposes no partial output,
and a run's results can be cleared. In-place partition overwrites provide none of these guarantees
and require a directory per run.

The store is append-only: it never modifies or deletes files.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipmill.folders import Folder
from pipmill.keys import Keys
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import run_concurrently

Tables = Mapping[str, DataFrame]

_REPLACED_KEYS = "replaced_keys"

# A batch is compacted once the total size of later batches reaches its size divided by this ratio.
_TIER_RATIO = 4

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# An unquoted empty field is always null. A custom nullValue preserves a quoted "" as an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"},
}


class ResultStore:
    """A set of tables under ``root`` that supports replacing rows by their ``keys`` columns.

    A table with only a subset of the key columns is matched on that subset: rewriting one period
    of a sweep also replaces that sweep's summary. Multiple jobs may ``replace`` disjoint keys
    concurrently, but ``overwrite`` and ``compact`` require exclusive access.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Keys = (),
        file_format: str = "parquet",
        partition_by: Keys = (),
    ):
        if file_format not in _WRITE_OPTIONS:
            raise ValueError(f"file_format must be parquet or csv, not {file_format!r}")
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self._commit_folder = Folder(spark, f"{root}/commits")
        self._known_commits: dict[str, dict] = {}
        self._draft: tuple[str, dict] | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "ResultStore":
        """Open an existing store with the keys, format and partitioning it was written with."""
        commits = cls(spark, root)._live_commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been published in {root}")
        return cls(spark, root, **commits[-1]["layout"])

    def overwrite(self, tables: Tables) -> None:
        """Replace the store's entire contents with ``tables``."""
        self._commit(tables, is_snapshot=True)

    def replace(self, keys_df: DataFrame, tables: Tables, clears: Keys = ()) -> None:
        """Atomically replace the rows matching ``keys_df`` with the contents of ``tables``.

        Matching rows are also removed from the tables named in ``clears``. Other tables, such as
        those another job maintains in the same directory, are unaffected.
        """
        if not self._live_commits():
            self._commit(tables)
        else:
            unique_keys_df = keys_df.select(*self.keys).distinct()
            self._commit(
                {**tables, _REPLACED_KEYS: unique_keys_df},
                key_table=_REPLACED_KEYS,
                clears=clears,
            )

    def write_ahead(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a table for this instance's next commit and read it back for deriving other tables."""
        batch_id, schemas = self._draft = self._draft or (self._new_batch(), {})
        self._write(name, df, batch_id)
        schemas[name] = df.schema.jsonValue()
        return self._scan(name, [{"batch": batch_id, "tables": schemas}]).drop("batch")

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert ``df`` into a table, replacing all rows with matching keys. Evaluates ``df`` once."""
        self._commit({name: df}, key_table=name)

    def table_names(self) -> list[str]:
        """Return the sorted names of the readable tables."""
        names = {name for commit in self._live_commits() for name in commit["tables"]}
        return sorted(name for name in names if not name.startswith(_REPLACED_KEYS))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the result."""
        return self._rows(name, self._live_commits())

    def compact(self, max_batches: int = 1) -> None:
        """Merge the newest batches into one if there are more than ``max_batches``.

        Compaction is size-tiered: an older batch is skipped while it is much larger than all later
        batches combined, so frequent small updates do not repeatedly rewrite a large store.
        """
        commits = self._live_commits()
        if len(commits) <= max_batches:
            return
        sizes = list(map(self._n_bytes, commits)) if max_batches > 1 else []
        n_skipped = 0
        while n_skipped < max_batches // 2 and sizes[n_skipped] > _TIER_RATIO * sum(
            sizes[n_skipped + 1 :]
        ):
            n_skipped += 1
        if n_skipped:
            self._merge(commits[n_skipped:])
        else:
            self.overwrite({name: self.read(name) for name in self.table_names()})

    def live_batches(self) -> list[str]:
        """Return the batch IDs that readers need. A retention job may delete older batch directories."""
        return [commit["batch"] for commit in self._live_commits()]

    def _rows(self, name: str, commits: list[dict]) -> DataFrame:
        """Read a table's rows from consecutive commits, excluding rows replaced within that range."""
        table_commits = [commit for commit in commits if name in commit["tables"]]
        if not table_commits:
            raise KeyError(f"{self.root} holds no table {name!r}")
        df = self._scan(name, table_commits)
        for replaced_keys_df in self._replaced_keys(
            name, commits[commits.index(table_commits[0]) + 1 :]
        ):
            df = self._without_replaced(df, replaced_keys_df)
        return df.drop("batch")

    def _replaced_keys(self, name: str, commits: list[dict]) -> Iterator[DataFrame]:
        """Yield the keys that ``commits`` replaced in a table, with the ``batch`` that replaced them."""
        for key_table in sorted(
            {_get_replaced_keys_table(commit, name) for commit in commits} - {None}
        ):
            key_commits = [
                commit
                for commit in commits
                if _get_replaced_keys_table(commit, name) == key_table
            ]
            yield self._scan(key_table, key_commits)

    def _merge(self, commits: list[dict]) -> None:
        """Merge the newest ``commits`` into one equivalent commit that supersedes them."""
        tables = {}
        key_tables = {}
        key_table_by_history = {}
        for name in self.table_names():
            if any(name in commit["tables"] for commit in commits):
                tables[name] = self._rows(name, commits)
            # Tables with the same replacement history share one key table.
            history = tuple(
                _get_replaced_keys_table(commit, name) for commit in commits
            )
            if any(history):
                key_tables[name] = key_table_by_history.setdefault(
                    history, f"{_REPLACED_KEYS}_of_{name}"
                )
                key_dfs = [
                    keys_df.select([key for key in self.keys if key in keys_df.columns])
                    for keys_df in self._replaced_keys(name, commits)
                ]
                all_keys_df = reduce(
                    lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                    key_dfs,
                )
                tables[key_tables[name]] = all_keys_df.distinct()
        oldest_batch_id = commits[0].get("absorbs_from", commits[0]["batch"])
        self._commit(tables, key_tables=key_tables, absorbs_from=oldest_batch_id)

    def _n_bytes(self, commit: dict) -> int:
        paths = (self._batch_path(name, commit["batch"]) for name in commit["tables"])
        return sum(Folder(self.spark, path).n_bytes() for path in paths)

    def _layout(self) -> dict:
        return {
            name: getattr(self, name)
            for name in ("keys", "file_format", "partition_by")
        }

    def _new_batch(self) -> str:
        commits = self._live_commits()
        if commits and commits[-1]["layout"] != self._layout():
            raise ValueError(
                f"{self.root} holds another kind of results: {commits[-1]['layout']}"
            )
        sequence_number = int(commits[-1]["batch"].split("-")[0]) + 1 if commits else 0
        return f"{sequence_number:010d}-{uuid.uuid4().hex[:12]}"

    def _commit(
        self,
        tables: Tables,
        key_table: str | None = None,
        is_snapshot: bool = False,
        clears: Keys = (),
        **merge_metadata: object,
    ) -> None:
        (batch_id, schemas), self._draft = self._draft or (self._new_batch(), {}), None
        write_tasks = [
            partial(self._write, name, df, batch_id) for name, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        commit = {
            "batch": batch_id,
            "layout": self._layout(),
            "is_snapshot": is_snapshot,
            "key_table": key_table,
            "clears": list(clears),
            "tables": schemas
            | {name: df.schema.jsonValue() for name, df in tables.items()},
            **merge_metadata,
        }
        self._commit_folder.publish_text(f"{batch_id}.json", json.dumps(commit))

    def _write(self, name: str, df: DataFrame, batch_id: str) -> None:
        writer = df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        partition_columns = [
            column for column in self.partition_by if column in df.columns
        ]
        writer.partitionBy(partition_columns).save(self._batch_path(name, batch_id))

    def _live_commits(self) -> list[dict]:
        """Return published commits from the latest snapshot on, oldest first, skipping superseded ones."""
        commits, compacted_from = [], None
        for name in reversed(self._commit_folder.names()):
            if not name.endswith(".json") or (compacted_from and name > compacted_from):
                continue
            if name not in self._known_commits:
                self._known_commits[name] = json.loads(
                    self._commit_folder.read_text(name)
                )
            commits.append(self._known_commits[name])
            compacted_from = commits[-1].get("absorbs_from")
            if commits[-1]["is_snapshot"]:
                break
        return commits[::-1]

    def _scan(self, name: str, commits: list[dict]) -> DataFrame:
        """Read a table's files from the given commits using their merged schema."""
        schemas = [StructType.fromJson(commit["tables"][name]) for commit in commits]
        fields = {field.name: field for schema in schemas for field in schema}
        reader = self.spark.read.schema(
            StructType(list(fields.values())).add("batch", "string")
        )
        return reader.load(
            [self._batch_path(name, commit["batch"]) for commit in commits],
            format=self.file_format,
            basePath=f"{self.root}/{name}",
            **_READ_OPTIONS[self.file_format],
        )

    def _without_replaced(
        self, df: DataFrame, replaced_keys_df: DataFrame
    ) -> DataFrame:
        join_keys = [key for key in self.keys if key in df.columns]
        latest_df = replaced_keys_df.groupBy(*join_keys).agg(
            F.max("batch").alias("_replaced_in")
        )
        is_current = F.col("_replaced_in").isNull() | (
            F.col("batch") >= F.col("_replaced_in")
        )
        return (
            lookup_join(df, latest_df, join_keys, "left")
            .filter(is_current)
            .select(*df.columns)
        )

    def _batch_path(self, name: str, batch_id: str) -> str:
        return f"{self.root}/{name}/batch={batch_id}"


def _get_replaced_keys_table(commit: dict, name: str) -> str | None:
    """Return the name of the table listing the keys that ``commit`` replaces in table ``name``, if any."""
    if "key_tables" in commit:
        return commit["key_tables"].get(name)
    return (
        commit["key_table"]
        if name in (*commit["tables"], *commit.get("clears", ()))
        else None
    )
