"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipmill.jobs import (
    archive_load,
    backtest,
    export,
    packing,
    sweep,
    upserts,
    validation,
)
from pipmill.jobs.spreadsheets import WORKBOOKS, export_sheets, list_sheets
from pipmill.jobs.tuning import run_tuning_job
from pipmill.operators.edge import SHEETS
from pipmill.operators.summaries import TABLE_NAMES
from pipmill.plans.staging import scratch_scope
from pipmill.queries.catalog import get_all_queries
from pipmill.queries.inputs import swept_names
from pipmill.session import build_session
from pipmill.sinks.matrices import read_matrix
from pipmill.sinks.sheets import write_sheet
from pipmill.sinks.store import ResultStore
from pipmill.sources import set_files
from pipmill.sources.inventory import build_inventory
from pipmill.sources.listing import list_loose_files
from pipmill.sources.settings import read_experiments
from pipmill.sources.tables import read_with_schema, read_table
from pipmill.streaming import aggregates, ingest, revisions
from pipmill.streaming.archive import watch_archive
from pipmill.streaming.logs import watch_logs
from pipmill.streaming.runner import StreamOptions, read_stream

Arguments = argparse.Namespace

# Live table name -> (source table, maintenance function, optional static input reader).
_LIVE_TABLES = {
    "reports": ("report_files", ingest.maintain_reports, None),
    "trades": ("order_events", aggregates.maintain_trades, None),
    "activity": (
        "order_events",
        aggregates.maintain_monthly_activity,
        partial(read_table, name="test_runs"),
    ),
    "alerts": ("order_events", revisions.maintain_drawdown_alerts, None),
    "sets": ("sweep_passes", aggregates.maintain_set_statistics, swept_names),
    "ratios": ("tracker_ticks", revisions.maintain_edge_ratios, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named in ``argv``."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.run(spark, args)


def _run_backtest(spark: SparkSession, args: Arguments) -> None:
    """Store the header, trades and summaries of every expected backtest."""
    experiments = read_experiments(spark, args.settings, "backtest")
    options = (args.strategy, args.date_from, args.date_to, args.periods)
    _print_store_summary(
        backtest.run_backtest_job(experiments, args.archive, args.output, *options)
    )


def _run_sweep(spark: SparkSession, args: Arguments) -> None:
    """Store the summary and detail tables of every parameter sweep."""
    experiments = read_experiments(spark, args.settings, "sweep")
    paths = (args.archive, args.parameter_files, args.output)
    _print_store_summary(sweep.run_sweep_job(experiments, *paths, args.strategy))


def _run_tuning(spark: SparkSession, args: Arguments) -> None:
    """Write each sweep's most stable parameter set to a .set file for a confirmation backtest."""
    passes = read_with_schema(spark, args.passes, "sweep_passes")
    store = run_tuning_job(
        passes, args.parameter_files, args.output, args.strategy, args.charset
    )
    store.read("files").select("path", "sr").show(truncate=False)
    store.read("skipped").groupBy("reason").count().show(truncate=False)


def _validate_entries(spark: SparkSession, args: Arguments) -> None:
    """Store edge-ratio matrices and move distributions from tracker logs."""
    _run_validation(validation.run_entry_validation_job, spark, args)


def _validate_moves(spark: SparkSession, args: Arguments) -> None:
    """Store move distributions from tracker logs."""
    _run_validation(validation.run_move_validation_job, spark, args)


def _run_validation(
    job: Callable[..., ResultStore], spark: SparkSession, args: Arguments
) -> None:
    experiments = read_experiments(spark, args.settings, "validation")
    _print_store_summary(
        job(experiments, args.logs, args.output, args.strategy, args.zone)
    )


def _show_edge_matrix(spark: SparkSession, args: Arguments) -> None:
    """Read a run's stored edge matrix, with one column per shift."""
    run_keys = dict(pair.split("=", 1) for pair in args.keys)
    shifts = args.shifts and range(args.shifts[0], args.shifts[1] + 1)
    _output_results(
        read_matrix(
            ResultStore.open(spark, args.output), args.sheet, shifts, **run_keys
        ),
        args,
    )


def _watch_archive(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the backtest and sweep tables from the tester's output directory."""
    backtests = read_experiments(spark, args.backtest_settings, "backtest")
    sweeps = read_experiments(spark, args.sweep_settings, "sweep")
    experiments = backtests.filter("job_kind = 'backtest'").union(
        sweeps.filter("job_kind = 'sweep'")
    )
    paths = (args.folder, args.parameter_files, args.output)
    watch_archive(experiments, *paths, StreamOptions(args.interval)).awaitTermination()


def _watch_logs(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the entry validation tables from a tracker log directory."""
    experiments = read_experiments(spark, args.settings, "validation")
    options = StreamOptions(args.interval)
    watch_logs(
        experiments, args.folder, args.output, args.zone, options
    ).awaitTermination()


def _show_inventory(spark: SparkSession, args: Arguments) -> None:
    """Count runs, files and bytes per strategy in a directory, without opening any files."""
    _output_results(build_inventory(list_loose_files(spark, args.folder)), args)


def _load_backtests(spark: SparkSession, args: Arguments) -> None:
    """Load all unprocessed backtest reports; safe to interrupt and resume."""
    archive_load.load_backtests(
        spark, args.archive, args.output, args.portions, args.stop_after
    )


def _merge_events(spark: SparkSession, args: Arguments) -> None:
    """Upsert order events from backtest reports into a store."""
    upserts.merge_backtest_reports(upserts.open_store(spark, args.output), args.archive)


def _merge_passes(spark: SparkSession, args: Arguments) -> None:
    """Upsert passes from sweep reports into a store and refresh its summary."""
    param_names = set_files.get_swept_names(
        set_files.read_set_files(spark, args.parameter_files)
    )
    upserts.merge_sweep_reports(
        upserts.open_store(spark, args.output), args.archive, param_names
    )


def _merge_ticks(spark: SparkSession, args: Arguments) -> None:
    """Upsert ticks from tracker logs into a store."""
    upserts.merge_tracker_logs(upserts.open_store(spark, args.output), args.logs)


def _export_results(spark: SparkSession, args: Arguments) -> None:
    """Export the result tables for loaded order events as Parquet and CSV."""
    export.export_results(
        read_with_schema(spark, args.events, "order_events"), args.output
    )


def _export_sheets(spark: SparkSession, args: Arguments) -> None:
    """Export a job's stored results as one directory of CSV sheets per run or sweep."""
    export_sheets(
        ResultStore.open(spark, args.results),
        args.output,
        args.strategy,
        args.workbooks,
    )


def _list_sheets(spark: SparkSession, args: Arguments) -> None:
    """List the current CSV sheets in an output directory by run or sweep, workbook and name."""
    _output_results(list_sheets(spark, args.output).drop("n_fixed", "lengths"), args)


def _pack_reports(spark: SparkSession, args: Arguments) -> None:
    """Append a directory of individual report files to a packed Parquet table."""
    packing.pack_reports(spark, args.archive, args.output)


def _compact_store(spark: SparkSession, args: Arguments) -> None:
    """Compact a store's current rows into a single batch after many reruns or merges."""
    ResultStore.open(spark, args.output).compact()


def _watch_landing_folder(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a live table from Parquet files in a landing directory."""
    source_table, maintain, read_static = _LIVE_TABLES[args.live]
    if read_static and not args.tables:
        raise SystemExit(f"The live table {args.live} needs --tables.")
    static_inputs = [read_static(spark, args.tables)] if read_static else []
    stream_df = read_stream(spark, args.landing, source_table, args.files_per_batch)
    options = StreamOptions(args.interval, args.state_partitions)
    maintain(stream_df, *static_inputs, args.output, options=options).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query against an archive's tables."""
    query = get_all_queries()[args.name]
    if args.keep:
        if "output" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"The query {args.name} writes nothing to keep; use --save."
            )
        query = partial(query, output=args.keep)
    _output_results(query(spark, args.data), args)


def _show_table(spark: SparkSession, args: Arguments) -> None:
    """Read a table that a job has stored."""
    _output_results(ResultStore.open(spark, args.output).read(args.table), args)


def _output_results(df: DataFrame, args: Arguments) -> None:
    filtered = df.filter(args.where) if args.where else df
    if args.save and args.format == "csv":
        write_sheet(filtered, args.save)
    elif args.save:
        filtered.write.parquet(args.save)
    else:
        filtered.show(truncate=False)


def _print_store_summary(store: ResultStore) -> None:
    for table in ("settings", "runs"):
        store.read(table).groupBy("status").count().withColumnRenamed(
            "count", table
        ).show()
    print(f"Tables in {store.root}: {', '.join(store.table_names())}")


def _parse_date(text: str) -> date:
    return date.fromisoformat(text.replace(".", "-"))


def _required_option(description: str) -> dict:
    return {"required": True, "help": description}


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--settings": _required_option("INI file or Parquet table of experiments"),
        "--archive": _required_option("folder of reports, or packed .parquet table"),
        "--parameter-files": _required_option(
            "folder of .set files, or packed .parquet table"
        ),
        "--logs": _required_option("folder of tracker logs, or packed .parquet table"),
        "--events": _required_option("Parquet table of order events"),
        "--passes": _required_option("Parquet table of sweep passes"),
        "--charset": {
            "choices": ["utf-8", "cp932"],
            "default": "utf-8",
            "help": "of new files",
        },
        "--results": _required_option(
            "output folder of a backtest, sweep or validation job"
        ),
        "--data": _required_option("folder that holds the archive's tables"),
        "--output": _required_option("folder of the results"),
        "--strategy": {"nargs": "+", "help": "only these strategies (default: all)"},
        "--date-from": {
            "type": _parse_date,
            "help": "first day, instead of that in the settings",
        },
        "--date-to": {
            "type": _parse_date,
            "help": "last day, instead of that in the settings",
        },
        "--periods": {
            "nargs": "+",
            "choices": list(TABLE_NAMES),
            "default": ["year", "month"],
        },
        "--zone": {"default": "UTC", "help": "time zone of entry years and hours"},
        "--keys": {
            "nargs": "+",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "of the run",
        },
        "--shifts": {
            "nargs": 2,
            "type": int,
            "metavar": ("FIRST", "LAST"),
            "help": "only these",
        },
        "--workbooks": {"nargs": "+", "choices": WORKBOOKS, "default": WORKBOOKS},
        "--backtest-settings": _required_option(
            "INI file or Parquet table of backtest experiments"
        ),
        "--sweep-settings": _required_option(
            "INI file or Parquet table of sweep experiments"
        ),
        "--folder": _required_option(
            "folder in which the tester writes its reports or logs"
        ),
        "--portions": {
            "type": int,
            "default": 8,
            "help": "how often progress is saved",
        },
        "--stop-after": {"type": int, "help": "stop after this many portions"},
        "--where": {"help": "SQL condition on the rows"},
        "--save": {
            "help": "write all rows to this new folder instead of printing some"
        },
        "--format": {
            "choices": ["parquet", "csv"],
            "default": "parquet",
            "help": "of --save",
        },
        "--keep": {
            "help": "folder for the models, quarantine and other tables of the query"
        },
        "--landing": _required_option("folder in which Parquet files arrive"),
        "--tables": {
            "help": "folder with test_runs or set_files, for activity and sets"
        },
        "--interval": {"help": "such as '1 minute' (default: catch up, then stop)"},
        "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
        "--state-partitions": {
            "type": int,
            "help": "default: the session's shuffle partitions",
        },
        "live": {"choices": list(_LIVE_TABLES)},
        "name": {
            "choices": list(get_all_queries()),
            "metavar": "NAME",
            "help": "one of those below",
        },
        "sheet": {"choices": list(SHEETS)},
        "table": {"help": "name of the stored table"},
    }
    commands = {
        "backtest": (
            _run_backtest,
            "--settings --archive --output --strategy --date-from --date-to --periods",
        ),
        "sweep": (
            _run_sweep,
            "--settings --archive --parameter-files --output --strategy",
        ),
        "tune": (
            _run_tuning,
            "--passes --parameter-files --output --strategy --charset",
        ),
        "validate-entries": (
            _validate_entries,
            "--settings --logs --output --strategy --zone",
        ),
        "validate-moves": (
            _validate_moves,
            "--settings --logs --output --strategy --zone",
        ),
        "matrix": (
            _show_edge_matrix,
            "sheet --output --keys --shifts --where --save --format",
        ),
        "watch-archive": (
            _watch_archive,
            "--backtest-settings --sweep-settings --parameter-files --folder --output --interval",
        ),
        "watch-logs": (_watch_logs, "--settings --folder --output --zone --interval"),
        "inventory": (_show_inventory, "--folder --where --save --format"),
        "load": (_load_backtests, "--archive --output --portions --stop-after"),
        "merge-events": (_merge_events, "--archive --output"),
        "merge-passes": (_merge_passes, "--archive --parameter-files --output"),
        "merge-ticks": (_merge_ticks, "--logs --output"),
        "export": (_export_results, "--events --output"),
        "sheets": (_export_sheets, "--results --output --strategy --workbooks"),
        "find-sheets": (_list_sheets, "--output --where --save --format"),
        "pack": (_pack_reports, "--archive --output"),
        "compact": (_compact_store, "--output"),
        "watch": (
            _watch_landing_folder,
            "live --landing --output --tables --interval --files-per-batch --state-partitions",
        ),
        "query": (_run_query, "name --data --where --save --format --keep"),
        "show": (_show_table, "table --output --where --save --format"),
    }
    parser = argparse.ArgumentParser(
        prog="pipmill", description="Analyse strategy tests on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    query_help = [
        f"  {name}\n      {query.__doc__}" for name, query in get_all_queries().items()
    ]
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser
