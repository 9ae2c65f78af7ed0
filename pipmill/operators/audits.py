"""Data quality audits for missing, duplicate and out-of-order records, and for untested runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipmill.functions.statistics import sum_or_zero
from pipmill.keys import RUN_KEYS, RUN_ID_KEYS, Keys
from pipmill.operators import ledger
from pipmill.plans import scans
from pipmill.sources import reports, tracker_logs

# Reports print amounts with two decimals, so smaller differences are rounding errors.
MONEY_TOLERANCE = 0.005

# Run statuses, ordered from least to most advanced.
RUN_STATES = ("missing", "rejected", "ready", "loaded")


def audit_ledger_integrity(
    events: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Count duplicates, out-of-order events, incomplete orders and balance mismatches per run."""
    settled_balance = F.when(F.col("profit").isNotNull(), F.col("balance"))
    deduplicated = events.groupBy(*run_keys, "event_no").agg(
        F.count("*").alias("n_rows"),
        F.min("event_time").alias("event_time"),
        F.min("profit").alias("profit"),
        F.min(settled_balance).alias("balance"),
    )
    with_previous = scans.scan_by_sequence(
        deduplicated,
        run_keys,
        "event_no",
        previous_time=scans.running_last(F.col("event_time"), inclusive=False),
        previous_balance=scans.running_last(F.col("balance"), inclusive=False),
    )
    balance_matches = _amounts_match(
        F.col("balance"), F.col("previous_balance") + F.col("profit")
    )
    event_metrics = with_previous.groupBy(*run_keys).agg(
        F.count("*").alias("n_events"),
        F.sum(F.col("n_rows") - 1).alias("n_copies"),
        F.count_if(F.col("event_time") < F.col("previous_time")).alias(
            "n_time_reversals"
        ),
        F.count_if(~balance_matches).alias("n_balance_breaks"),
    )
    has_open_event = F.col("open_type").rlike("^(buy|sell)")
    order_metrics = (
        ledger.build_trades(events, run_keys)
        .groupBy(*run_keys)
        .agg(
            F.count_if(~has_open_event).alias("n_without_start"),
            F.count_if(~F.col("closed") & (F.col("filled") == 1)).alias("n_unfinished"),
        )
    )
    return event_metrics.join(order_metrics, list(run_keys)).select(
        *run_keys,
        "n_events",
        "n_copies",
        "n_time_reversals",
        "n_without_start",
        "n_unfinished",
        "n_balance_breaks",
    )


def audit_path_quality(ticks: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Count null, duplicate, conflicting and missing ticks, and atypical path lengths, per run."""

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    count_columns = (
        "n_rows",
        "n_null_pl",
        "n_orders",
        "n_repeats",
        "n_conflicts",
        "n_missing_shifts",
    )
    n_expected_shifts = F.max("shift").cast("bigint") - F.min("shift") + 1
    counts_by_last_shift = (
        ticks.groupBy(*run_keys, "order_no", "shift")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("pl").isNull()).alias("n_null_pl"),
            (F.min("pl") < F.max("pl")).alias("conflicts"),
        )
        .groupBy(*run_keys, "order_no")
        .agg(
            *sum_columns("n_rows", "n_null_pl"),
            F.lit(1).alias("n_orders"),
            F.sum(F.col("n_rows") - 1).alias("n_repeats"),
            F.count_if("conflicts").alias("n_conflicts"),
            (n_expected_shifts - F.count("*")).alias("n_missing_shifts"),
            F.max("shift").alias("last_shift"),
        )
        .groupBy(*run_keys, "last_shift")
        .agg(*sum_columns(*count_columns))
    )
    most_frequent = F.max(F.struct("n_orders", "last_shift")).over(
        Window.partitionBy(*run_keys)
    )
    last_shift = F.col("last_shift")
    modal_last_shift = F.col("usual_last_shift")
    return (
        counts_by_last_shift.withColumn("usual_last_shift", most_frequent["last_shift"])
        .groupBy(*run_keys)
        .agg(
            *sum_columns(*count_columns),
            F.max(modal_last_shift).alias("usual_last_shift"),
            sum_or_zero(F.when(last_shift < modal_last_shift, F.col("n_orders"))).alias(
                "n_ended_early"
            ),
            sum_or_zero(F.when(last_shift > modal_last_shift, F.col("n_orders"))).alias(
                "n_overran"
            ),
        )
    )


def reconcile_headers(
    headers: DataFrame, events: DataFrame, run_keys: Keys = RUN_KEYS
) -> DataFrame:
    """Reconcile each report's header totals with its detail rows to detect missing rows."""
    detail_totals = events.groupBy(*run_keys).agg(
        F.count("profit").alias("n_results"),
        F.sum("profit").alias("profit_sum"),
        ledger.last_non_null("balance").alias("last_balance"),
    )
    n_trades = F.zeroifnull("n_results")
    profit = F.zeroifnull("profit_sum")
    balance = F.coalesce("last_balance", "initial_deposit")
    return headers.join(detail_totals, list(run_keys), "left").select(
        *run_keys,
        F.col("total_trades").alias("header_trades"),
        n_trades.alias("detail_trades"),
        F.col("net_profit").alias("header_profit"),
        profit.alias("detail_profit"),
        balance.alias("final_balance"),
        (n_trades == F.col("total_trades")).alias("trades_agree"),
        _amounts_match(profit, F.col("net_profit")).alias("profit_agrees"),
        _amounts_match(balance, F.col("initial_deposit") + F.col("net_profit")).alias(
            "balance_agrees"
        ),
    )


def run_coverage(
    run_grid: DataFrame,
    runs: DataFrame,
    passes: DataFrame,
    parsed_reports: DataFrame,
    log_lines: DataFrame,
) -> DataFrame:
    """Return the most advanced ``RUN_STATES`` status of each run that is expected, loaded or has a file."""

    def state_rank(name: str) -> Column:
        return F.lit(RUN_STATES.index(name))

    def file_state_rank(is_valid: Column) -> Column:
        return F.when(is_valid, state_rank("ready")).otherwise(state_rank("rejected"))

    def select_progress(df: DataFrame, job_kind: Column, progress: Column) -> DataFrame:
        return df.select(
            job_kind.alias("job_kind"), *RUN_KEYS, progress.alias("progress")
        )

    kind = F.col("job_kind")
    report_rank = file_state_rank(F.col("verdict") == "ok")
    log_rank = file_state_rank(tracker_logs.is_tick())
    return (
        select_progress(run_grid, kind, state_rank("missing"))
        .union(select_progress(runs, kind, state_rank("loaded")))
        .union(select_progress(passes, F.lit("sweep"), state_rank("loaded")))
        .union(
            select_progress(
                reports.filter_by_job_kind(parsed_reports, "backtest", "sweep"),
                kind,
                report_rank,
            )
        )
        .union(select_progress(log_lines, F.lit("validation"), log_rank))
        .groupBy("job_kind", *RUN_KEYS)
        .agg(
            (F.min("progress") == state_rank("missing")).alias("expected"),
            F.get(F.lit(list(RUN_STATES)), F.max("progress")).alias("status"),
        )
    )


def rerun_list(coverage: DataFrame) -> DataFrame:
    """Return the expected runs that are missing or were rejected."""
    return coverage.filter(
        F.col("expected") & F.col("status").isin("missing", "rejected")
    )


def _amounts_match(actual: Column, expected: Column) -> Column:
    return F.abs(actual - expected) < MONEY_TOLERANCE
