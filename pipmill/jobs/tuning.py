"""Write each sweep's most stable parameter set to a file for a confirmation backtest.

The output is a copy of the strategy's parameter file, with every swept parameter fixed at its
selected value. Each job run writes to a new directory and then commits the paths, so a rerun
replaces only the files of the sweeps it processes and never modifies source files.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import SWEEP_KEYS, Strategies
from pipmill.operators.selection import select_most_stable_sets
from pipmill.operators.sweeps import get_swept_passes
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize, scratch_scope
from pipmill.session import scoped_settings
from pipmill.sinks.named_files import dated_folder, key_folders, path_name, write_files
from pipmill.sinks.store import ResultStore
from pipmill.sources import set_files
from pipmill.sources.files import (
    LENIENT_DECODING_SETTINGS,
    fetch_loose,
    filter_by_strategies,
)

Charset = Literal["utf-8", "cp932"]

_JAVA_CHARSET_NAMES = {"utf-8": "UTF-8", "cp932": "windows-31j"}


def run_tuning_job(
    passes: DataFrame,
    parameter_files: str,
    output: str,
    strategies: Strategies = None,
    charset: Charset = "utf-8",
) -> ResultStore:
    """Write a ``<strategy>.set`` with the most stable parameter set of each sweep in ``passes``.

    The ``files`` table records each file's ``path`` relative to ``output`` and its parameter set.
    ``skipped`` lists the remaining sweeps with the first matching ``reason``:
    ``undecodable_parameter_file``, ``no_parameter_file``, ``nothing_swept``, ``no_steady_set`` (no
    set has varying profits in half of the periods) or ``unencodable`` (the text cannot be encoded
    in ``charset``).
    """
    spark = passes.sparkSession
    passes = filter_by_strategies(passes, strategies)
    store = ResultStore(spark, output, SWEEP_KEYS)
    with scratch_scope(spark):
        source_files = materialize(set_files.read_set_files(spark, parameter_files))
        best_sets = select_most_stable_sets(
            get_swept_passes(passes, set_files.get_swept_names(source_files)), places=1
        )
        sweeps = (
            passes.select(*SWEEP_KEYS)
            .distinct()
            .join(best_sets, list(SWEEP_KEYS), "left")
        )
        tuned = materialize(
            _build_tuned_files(sweeps, source_files, _JAVA_CHARSET_NAMES[charset])
        )

        market_dir = key_folders(symbol="symbol", timeframe="timeframe")
        file_name = F.concat(path_name("strategy"), F.lit(set_files.SUFFIX))
        path = F.concat_ws("/", F.lit(dated_folder("sets")), market_dir, file_name)
        valid = tuned.filter(F.isnull("reason"))
        written = write_files(
            valid, SWEEP_KEYS, [], path, F.col("content"), output
        ).drop("lengths")
        files = valid.select(*SWEEP_KEYS, "names", "param_values", "sr").join(
            written, list(SWEEP_KEYS)
        )
        skipped = tuned.filter(F.col("reason").isNotNull()).select(
            *SWEEP_KEYS, "reason"
        )
        files = files.withColumn("charset_name", F.lit(charset))
        store.replace(tuned, {"files": files, "skipped": skipped})
    return store


def read_tuned_files(store: ResultStore) -> DataFrame:
    """Read the ``files`` table, adding each file's current text as ``body``."""
    files = store.read("files").withColumnRenamed("path", "file_path")
    fetched = fetch_loose(
        files.withColumn("file_id", F.xxhash64("file_path")), store.root
    )
    decode_exprs = [
        F.when(F.col("charset_name") == charset, F.decode("body", java_name))
        for charset, java_name in _JAVA_CHARSET_NAMES.items()
    ]
    with scoped_settings(store.spark, LENIENT_DECODING_SETTINGS):
        return fetched.select(*files.columns, F.coalesce(*decode_exprs).alias("body"))


def _build_tuned_files(
    sweeps: DataFrame, source_files: DataFrame, java_charset: str
) -> DataFrame:
    """Add each sweep's encoded parameter file as ``content`` and its skip ``reason``, if any."""
    joined = lookup_join(
        sweeps, set_files.key_by_strategy(source_files), ["strategy"], "left"
    )
    formatted = joined.withColumn(
        "values", _format_plain_decimals(F.col("param_values"))
    )
    text = set_files.substitute_swept_values(
        F.col("body"), F.map_from_arrays("names", "values")
    )
    skip_reason = (
        F.when(F.col("undecodable"), "undecodable_parameter_file")
        .when(F.isnull("body"), "no_parameter_file")
        .when(F.size("names") == 0, "nothing_swept")
        .when(F.isnull("param_values"), "no_steady_set")
        .when(F.decode("content", java_charset) != F.col("text"), "unencodable")
    )
    with scoped_settings(sweeps.sparkSession, LENIENT_DECODING_SETTINGS):
        rewritten = formatted.withColumn("text", text)
        encoded = rewritten.withColumn("content", F.encode("text", java_charset))
        return encoded.withColumn("reason", skip_reason).drop("body", "text", "values")


def _format_plain_decimals(numbers: Column) -> Column:
    """Format each number as its shortest round-trip decimal; a Spark cast would give ``1.0E-5``."""

    def format_batch(batch: pa.Array) -> pa.Array:
        # Adding 0 normalizes -0.0 to 0.0.
        formatted = [
            values
            and [np.format_float_positional(value + 0, trim="-") for value in values]
            for values in batch.to_pylist()
        ]
        return pa.array(formatted, pa.list_(pa.string()))

    return F.arrow_udf(format_batch, "array<string>")(numbers)
