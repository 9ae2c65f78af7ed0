"""Validate experiment settings and expand them into runs and test periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.times import day_label
from pipmill.keys import RUN_KEYS

# Fixed month length used for sweep periods.
DAYS_PER_MONTH = 30


def validate_experiments(
    experiments: DataFrame,
    swept_names: DataFrame | None = None,
    undecodable_strategies: DataFrame | None = None,
) -> DataFrame:
    """Return each experiment's ``status``: ``ok`` or its first validation error.

    Parameter files are checked only if ``swept_names`` is given. ``undecodable_strategies`` lists
    each ``strategy`` whose file exists but cannot be decoded as text.
    """
    error = _settings_error()
    if undecodable_strategies is not None:
        undecodable_flags = undecodable_strategies.withColumn(
            "undecodable", F.lit(True)
        )
        experiments = experiments.join(undecodable_flags, "strategy", "left")
        error = error.when(
            _is_sweep() & F.col("undecodable"), "undecodable_parameter_file"
        )
    if swept_names is not None:
        experiments = experiments.join(swept_names, "strategy", "left")
        error = error.when(_is_sweep() & F.col("names").isNull(), "no_parameter_file")
        error = error.when(_is_sweep() & (F.size("names") == 0), "nothing_swept")
    return experiments.select(
        "experiment_id",
        "job_kind",
        "strategy",
        error.otherwise("ok").alias("status"),
        _count_distinct_values("symbols").alias("n_symbols"),
        _count_distinct_values("timeframes").alias("n_timeframes"),
    )


def build_sweep_periods(experiments: DataFrame) -> DataFrame:
    """Return the consecutive test periods of each sweep. The last may extend past ``date_to``."""
    return _explode_periods(experiments.filter(_is_sweep())).select(
        "experiment_id",
        "period_no",
        "strategy",
        "period_start",
        "period_end",
        period_label().alias("test_period"),
    )


def build_run_grid(experiments: DataFrame) -> DataFrame:
    """Return one row per symbol, timeframe and period for each experiment with valid settings."""
    return (
        _explode_periods(experiments.filter(_settings_error().isNull()))
        .withColumn("symbol", F.explode(_distinct_values("symbols")))
        .withColumn("timeframe", F.explode(_distinct_values("timeframes")))
        .select("job_kind", *RUN_KEYS, "period_start", "test_model")
    )


def period_label() -> Column:
    """Format ``period_start`` and ``period_end`` as ``yyyy.MM.dd-yyyy.MM.dd``."""
    return F.concat(
        day_label(F.col("period_start")), F.lit("-"), day_label(F.col("period_end"))
    )


def _is_sweep() -> Column:
    return F.col("job_kind") == "sweep"


def _distinct_values(setting: str) -> Column:
    return F.array_distinct(F.array_compact(setting))


def _count_distinct_values(setting: str) -> Column:
    return F.zeroifnull(F.array_size(_distinct_values(setting)))


def _settings_error() -> Column:
    is_incomplete = _is_sweep() & F.col("period_months").isNull()
    for setting in ("test_model", "timeframes", "symbols", "date_from", "date_to"):
        is_incomplete |= F.col(setting).isNull()
    return (
        F.when(is_incomplete, "missing_setting")
        .when(F.col("date_from") > F.col("date_to"), "bad_dates")
        .when(_is_sweep() & (F.col("period_months") < 1), "bad_period")
        .when(
            (_count_distinct_values("symbols") == 0)
            | (_count_distinct_values("timeframes") == 0),
            "nothing_to_run",
        )
    )


def _explode_periods(experiments: DataFrame) -> DataFrame:
    """Return one row per period. A non-sweep experiment has one period covering its date range."""
    span_days = F.date_diff("date_to", "date_from").cast("bigint")
    period_months = F.when(
        F.col("period_months") >= 1, F.col("period_months").cast("bigint")
    )
    period_days = F.when(_is_sweep(), period_months * DAYS_PER_MONTH).otherwise(
        span_days
    )
    offsets = F.when(
        span_days >= 0, F.sequence(F.lit(0).cast("bigint"), span_days, period_days + 1)
    )
    return (
        experiments.select("*", F.posexplode(offsets).alias("period_no", "offset"))
        .withColumn(
            "period_start", F.date_add("date_from", F.col("offset").cast("int"))
        )
        .withColumn(
            "period_end", F.date_add("period_start", period_days.try_cast("int"))
        )
    )
