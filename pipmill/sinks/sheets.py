"""Wide-format tables with data-dependent columns: one per shift or one per swept parameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from pipmill.keys import RUN_KEYS, Keys
from pipmill.plans.joins import lookup_join

# Spreadsheet column limit. Also caps the column names held on the driver for a wide table.
MAX_COLUMNS = 16_384

# Sort columns for result tables. Any that a table lacks are skipped.
_SHEET_SORT_COLUMNS = (
    *RUN_KEYS,
    *(
        "run_id",
        "sheet",
        "cohort",
        "idx",
        "place",
        "position",
        "param_values",
        "order_no",
    ),
    *("close_year", "close_month", "open_weekday", "open_hour", "event_no", "shift"),
)


def sort_partitions_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions so that readers can use Parquet statistics to skip other runs."""
    return df.sortWithinPartitions(*keys)


def get_shift_column_names(shifts: range) -> list[str]:
    """Return one column name per shift, raising ``ValueError`` if the count exceeds ``MAX_COLUMNS``."""
    if len(shifts) > MAX_COLUMNS:
        raise ValueError(
            f"The shifts {shifts[0]} to {shifts[-1]} need more than {MAX_COLUMNS} columns. "
            "Choose fewer runs or shifts, or export workbooks, where each run has its own columns."
        )
    return list(map(str, shifts))


def pivot_edge_ratios(matrix_df: DataFrame) -> DataFrame:
    """Pivot the ``edge_ratios`` arrays into one column per shift, covering the range of all runs."""
    first_shift = F.col("first_shift")
    start, end = matrix_df.agg(
        F.min(first_shift), F.max(first_shift + F.size("edge_ratios"))
    ).first()
    column_names = get_shift_column_names(range(start or 0, end or 0))
    shift_exprs = [
        f"get(edge_ratios, {shift} - first_shift) AS `{shift}`"
        for shift in column_names
    ]
    return matrix_df.selectExpr(
        *matrix_df.drop("first_shift", "edge_ratios").columns, *shift_exprs
    )


def pivot_shifts(cells_df: DataFrame) -> DataFrame:
    """Pivot ``shift`` and ``edge_ratio`` rows into one column per shift, including empty shifts."""
    start, end = cells_df.agg(F.min("shift"), F.max("shift").cast("bigint") + 1).first()
    column_names = get_shift_column_names(range(start or 0, end or 0))
    group_keys = cells_df.drop("shift", "edge_ratio").columns
    ratios_by_shift = F.map_from_entries(
        F.collect_list(F.struct("shift", "edge_ratio"))
    ).alias("ratios")
    shift_exprs = [
        f"try_element_at(ratios, {shift}) AS `{shift}`" for shift in column_names
    ]
    return (
        cells_df.groupBy(*group_keys)
        .agg(ratios_by_shift)
        .selectExpr(*group_keys, *shift_exprs)
    )


def with_parameter_map(sets_df: DataFrame, swept_names: DataFrame) -> DataFrame:
    """Add a ``parameters`` column that maps parameter names to ``param_values``.

    A map lets all strategies share one schema and avoids name collisions with measure columns.
    """
    joined_df = lookup_join(sets_df, swept_names, ["strategy"])
    parameters = F.map_from_arrays("names", "param_values")
    return joined_df.select(*sets_df.columns, parameters.alias("parameters"))


def expand_parameter_map(
    df: DataFrame, names: Keys | None = None, prefix: str = "P_"
) -> DataFrame:
    """Expand the ``parameters`` map into one column per key, for exporting a few strategies.

    ``names`` defaults to all distinct keys in alphabetical order. The prefix prevents a parameter
    such as ``profit`` from colliding with the measure of the same name.
    """
    if names is None:
        names_df = df.select(F.explode(F.map_keys("parameters"))).distinct()
        names = sorted(name for (name,) in names_df.take(MAX_COLUMNS + 1))
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"More than {MAX_COLUMNS} parameters; choose fewer strategies."
        )
    parameter_columns = [
        F.try_element_at("parameters", F.lit(name)).alias(prefix + name)
        for name in names
    ]
    return df.select("*", *parameter_columns).drop("parameters", "param_values")


def write_sheet(df: DataFrame, output_dir: str) -> None:
    """Write a result table as sorted, spreadsheet-compatible CSV to a new ``output_dir``.

    Swept parameters and shifts get one column each. Other complex types are serialized as JSON,
    and binary columns are base64-encoded.
    """

    def to_csv_column(field: StructField) -> Column:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return F.to_json(column).alias(field.name)
        return (
            F.base64(column).alias(field.name)
            if field.dataType == BinaryType()
            else column
        )

    if {"sheet", "cohort", "shift", "edge_ratio"} <= set(df.columns):
        df = pivot_shifts(df)
    sort_columns = [name for name in _SHEET_SORT_COLUMNS if name in df.columns]
    if sort_columns:
        tiebreaker = F.monotonically_increasing_id()
        df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns, tiebreaker
        )
    if dict(df.dtypes).get("parameters", "").startswith("map"):
        df = expand_parameter_map(df)
    if "edge_ratios" in df.columns:
        df = pivot_edge_ratios(df)
    writer = df.select(*map(to_csv_column, df.schema)).write
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
        output_dir, header=True, escape='"'
    )
