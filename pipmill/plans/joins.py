"""Lookup joins that tolerate heavily skewed join keys."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.keys import Keys
from pipmill.plans.staging import materialize
from pipmill.session import get_max_group_rows

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: JoinType = "inner"
) -> DataFrame:
    """Join like ``df.join(lookup_df, keys, how)``, but let adaptive execution split hot keys.

    Spark broadcasts ``lookup_df`` if it is small at runtime. Otherwise it splits a skewed partition
    only if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. That fails in two common cases: the lookup table was just aggregated by ``keys``,
    or the output is aggregated by them next. Adding a hash of the keys as an extra join key leaves
    the result unchanged but gives the join its own partitioning, so both conditions always hold.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*[F.col(key).try_cast(dtypes[key]) for key in keys])
    hashed = df.withColumn("_route", key_hash)
    join_keys = [*keys, "_route"]
    if how != "inner":
        return hashed.join(
            lookup_df.withColumn("_route", key_hash), join_keys, how
        ).drop("_route")
    # Left-join and filter: an inner join would broadcast ``df`` whenever its files compress well.
    joined = hashed.join(
        lookup_df.withColumns({"_route": key_hash, "_found": key_hash}),
        join_keys,
        "left",
    )
    return joined.filter("_route <=> _found").drop("_route", "_found")


def enrich_stream(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    salt_columns: Keys,
    n_salts: int = 64,
) -> DataFrame:
    """Inner-join a stream to a snapshot of the static ``lookup_df`` taken at stream start.

    Stateful streams run without adaptive execution, so the lookup table is counted and broadcast
    if small. Otherwise each key is salted into ``n_salts`` buckets by hashing ``salt_columns``.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= get_max_group_rows(lookup_df.sparkSession):
        return stream_df.join(F.broadcast(lookup_df), list(keys))
    salted_lookup = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_stream = stream_df.withColumn(
        "_salt", F.pmod(F.hash(*salt_columns), n_salts)
    )
    return salted_stream.join(salted_lookup.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )
