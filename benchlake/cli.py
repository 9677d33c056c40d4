"""Command-line interface: `python -m benchlake <command>` or `spark-submit benchlake/__main__.py <command>`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from benchlake.catalog import get_all_queries
from benchlake.functions.settings import LaunchOptions
from benchlake.models import forecasts
from benchlake.models.linear import LinearModel
from benchlake.plans import hosts, job_files, settings, sweeps
from benchlake.session import build_session, stage
from benchlake.sources.chunks import read_chunk_folder
from benchlake.sources.files import consume_files, read_small_text, read_whole_files
from benchlake.sources.logs import read_session_logs
from benchlake.sources.snapshots import get_current_folder, publish
from benchlake.sources.tables import (
    SCHEMAS,
    read_with_schema,
    read_table,
    read_tables,
    table_path,
)
from benchlake.store import dimensions, ingest, landing
from benchlake.streaming import results as result_streams
from benchlake.streaming import sweeps as sweep_streams
from benchlake.streaming import timings as timing_streams
from benchlake.streaming.runtime import Landing
from benchlake.suite import runner, scripts
from benchlake.suite.queries import FULL_SUITE
from benchlake.timings.collect import collect_timings, read_stored_query_times
from benchlake.timings.summaries import BASELINE, compare_with_baseline, score_revisions
from benchlake.warehouse import generate, load
from benchlake.warehouse.definitions import CHUNK_TABLES, Schema, parse_schema

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

OPTIONS = {
    "archive": {"help": "folder to which landed files are moved once they are stored"},
    "baseline": {
        "default": BASELINE,
        "help": "revision that the others are compared with",
    },
    "config": {
        "help": "the hand-kept files: a folder of them, or a .parquet table of (path, body)"
    },
    "data": {"help": "data folder with one <table>.parquet per table"},
    "folder": {"help": "folder of chunk files"},
    "formula_id": {
        "type": int,
        "help": "number of the formula that the settings script implements",
    },
    "host_name": {"help": "host on which the session ran"},
    "inventory": {"help": "Parquet table of the benchmark hosts"},
    "landing": {"help": "folder in which Parquet files arrive"},
    "load_from": {
        "help": "data folder from which the tables are first laid out in --data"
    },
    "logs": {
        "help": "Parquet table of log lines; with --session-id, one session's folder of .out files"
    },
    "model": {"help": "folder of the saved models"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "QUERY",
        "help": "a name that the command `list` shows",
    },
    "nr_hw_queues": {
        "type": int,
        "default": 1,
        "help": "hardware queues that the benchmark runs with",
    },
    "output": {"help": "where the result is written"},
    "plan": {
        "help": "Parquet table of planned runs, such as planned_runs in the target of plan-sweep"
    },
    "planned": {
        "help": "Parquet table of planned runs, with the id columns and settings of runs"
    },
    "progress": {"help": "folder in which the stream keeps its progress"},
    "quarantine": {"help": "where rejected input is kept"},
    "queries": {
        "nargs": "+",
        "choices": list(FULL_SUITE),
        "metavar": "REPORT",
        "help": "all by default",
    },
    "results": {
        "help": "the files that the hosts wrote: a folder of .json files, or a .parquet table of them"
    },
    "revision": {"help": "revision under test"},
    "rows": {"type": int, "help": "number of rows to generate"},
    "scale_gb": {"type": int, "help": "size of the data set"},
    "schedtool": {
        "action": "store_true",
        "help": "the benchmark's processes are pinned to cpus",
    },
    "schema": {
        "nargs": "+",
        "help": "scripts of CREATE TABLE and CREATE INDEX statements; else the built-in tables",
    },
    "scripts": {"help": "folder of <query number>.sql files"},
    "seed": {"type": int, "default": 42, "help": "the same seed gives the same rows"},
    "session_id": {"type": int, "help": "number of the pass over the queries"},
    "slices": {"type": int, "default": 8, "help": "number of chunks"},
    "target": {"help": "where the job keeps its tables"},
    "timings": {
        "help": "folder of timing files, as collect-logs, run-suite and run-scripts write them"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a CLI command with the given options. Any DataFrame it returns is displayed."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, required, optional)
        return handler

    return register


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_config(spark: SparkSession, args: Arguments) -> DataFrame:
    if _is_parquet_path(args.config):
        return read_with_schema(spark, args.config, "config_files")
    return read_whole_files(spark, args.config)


def _read_fleet(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    return read_with_schema(spark, args.inventory, "bench_hosts"), _read_config(
        spark, args
    )


def _build_result_store(spark: SparkSession, args: Arguments) -> ingest.ResultStore:
    dimension_dfs = read_tables(spark, args.data, "vm_types", "disk_types")
    return ingest.ResultStore(
        args.target, args.quarantine, *dimension_dfs, _read_config(spark, args)
    )


def _build_launch_options(args: Arguments) -> LaunchOptions:
    return LaunchOptions(args.schedtool, args.nr_hw_queues)


def _load_schema(spark: SparkSession, args: Arguments) -> Schema:
    if not args.schema:
        return Schema(CHUNK_TABLES)
    return parse_schema(read_small_text(spark, path) for path in args.schema)


@command("name", "data", optional=["output"])
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query on a data folder, and publish the result if --output is given."""
    result_df = get_all_queries()[args.name](spark, args.data)
    return publish(result_df, args.output) if args.output else result_df


@command("config", "data")
def build_dimensions(spark: SparkSession, args: Arguments) -> None:
    """Build the vm_types and disk_types dimension tables in --data from the limits and defaults files."""
    config_df = _read_config(spark, args)
    dimensions.replace_dimension(
        dimensions.build_vm_candidates(config_df), args.data, "vm_types"
    )
    dimensions.replace_dimension(
        dimensions.build_disk_candidates(config_df), args.data, "disk_types"
    )


@command("config", "data", optional=["target"])
def refresh_machines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the limits file into vm_types, preserving existing IDs. Write in place unless --target is given."""
    merged_df = dimensions.merge_vm_limits(
        read_table(spark, args.data, "vm_types"), _read_config(spark, args)
    )
    return publish(merged_df, args.target or table_path(args.data, "vm_types"))


@command("config", "target")
def convert_settings(spark: SparkSession, args: Arguments) -> None:
    """Convert the settings files to JSON lookup documents."""
    settings.write_lookup_documents(_read_config(spark, args), args.target)


@command("inventory", "config", "target")
def plan_settings(spark: SparkSession, args: Arguments) -> None:
    """Plan each host's device settings from its formula's settings file."""
    settings.write_keyed_plan(*_read_fleet(spark, args), args.target)


@command("inventory", "formula_id", "target")
def plan_calculated(spark: SparkSession, args: Arguments) -> None:
    """Plan each host's device settings from the output of its settings script."""
    settings.write_calculated_plan(
        read_with_schema(spark, args.inventory, "bench_hosts"),
        args.formula_id,
        args.target,
    )


@command("inventory", "config", "target", optional=LaunchOptions._fields)
def plan_sweep(spark: SparkSession, args: Arguments) -> None:
    """Plan all parameter combinations in each host's agenda and append them to the planned_runs history in --target."""
    inventory_df, config_df = _read_fleet(spark, args)
    plan_df = sweeps.write_sweep_plan(inventory_df, config_df, args.target)
    planned_runs_df = sweeps.to_planned_runs(
        plan_df, inventory_df, datetime.now(UTC), _build_launch_options(args)
    )
    planned_runs_df.write.parquet(f"{args.target}/planned_runs", "append")


@command("inventory", "config", "data", "target")
def resume_sweep(spark: SparkSession, args: Arguments) -> DataFrame:
    """Plan the parameter combinations not yet covered by the runs in --data."""
    measured_df = sweeps.get_measured_settings(
        *read_tables(spark, args.data, "runs", "vm_types", "disk_types")
    )
    return sweeps.write_remaining_plan(
        *_read_fleet(spark, args), measured_df, args.target
    )


@command("inventory", "config", "target")
def prepare_hosts(spark: SparkSession, args: Arguments) -> None:
    """Write each host's job file, facts and run metadata."""
    fleet_dfs = _read_fleet(spark, args)
    job_files.write_job_files(*fleet_dfs, f"{args.target}/job_files")
    hosts.write_host_facts(*fleet_dfs, f"{args.target}/facts")
    hosts.write_run_metadata(*fleet_dfs, f"{args.target}/metadata")


@command("results", "plan", "inventory", "landing", "target")
def land_results(spark: SparkSession, args: Arguments) -> DataFrame:
    """Enrich a sweep's result files with their planned machine, disk and settings, and write them to --landing."""
    if _is_parquet_path(args.results):
        result_files_df = read_with_schema(spark, args.results, "result_files")
    else:
        result_files_df = landing.read_result_files(spark, args.results, landing.SWEEP)
    planned_runs_df = read_with_schema(spark, args.plan, "planned_runs")
    inventory_df = read_with_schema(spark, args.inventory, "bench_hosts")
    return (
        landing.land_sweep_files(
            result_files_df, planned_runs_df, inventory_df, args.landing, args.target
        )
        .groupBy("status")
        .count()
    )


@command(
    *("results", "inventory", "config", "output", "target", "quarantine", "data"),
    optional=["archive", *LaunchOptions._fields],
)
def land_keyed(spark: SparkSession, args: Arguments) -> None:
    """Publish the keyed plan to --output and ingest its result files into the run table in --target."""
    (inventory_df, config_df), store = _read_fleet(spark, args), _build_result_store(
        spark, args
    )
    plan_df = settings.write_keyed_plan(inventory_df, config_df, args.output)
    lookup_df = stage(
        landing.build_keyed_result_lookup(
            plan_df, inventory_df, _build_launch_options(args)
        )
    )

    def land_json_files(paths: list[str]) -> None:
        landing.land_keyed_files(
            landing.read_result_files(spark, paths, landing.KEYED), lookup_df, store
        )

    def land_parquet_files(paths: list[str]) -> None:
        result_files_df = spark.read.schema(SCHEMAS["result_files"]).parquet(*paths)
        if (
            args.archive
            and not result_files_df.where(
                result_files_df.play != landing.KEYED
            ).isEmpty()
        ):
            raise SystemExit(
                "--archive would move results of other plays, which this command doesn't store"
            )
        landing.land_keyed_files(result_files_df, lookup_df, store)

    land_files, suffix = (
        (land_parquet_files, "")
        if _is_parquet_path(args.results)
        else (land_json_files, ".json")
    )
    consume_files(spark, args.results, land_files, args.archive, suffix)


@command("landing", "target", "quarantine", "data", "config", optional=["archive"])
def ingest_results(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed results into the run table in --target, using the dimension tables in --data."""
    ingest.ingest_folder(
        spark, args.landing, _build_result_store(spark, args), args.archive
    )


@command(
    "landing",
    "target",
    "quarantine",
    "data",
    "config",
    "progress",
    optional=["archive"],
)
def drain_results(spark: SparkSession, args: Arguments) -> DataFrame:
    """Like ingest-results, but as a stream that takes only the files it hasn't seen, and stops when it has all."""
    store = _build_result_store(spark, args)
    result_streams.ingest_landed(
        spark, Landing(args.landing), store, args.progress, args.archive
    )
    return result_streams.count_daily_outcomes(spark, store)


@command("landing", "target")
def track_best_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the best run per setup from newly stored runs."""
    return result_streams.track_best_runs(spark, Landing(args.landing), args.target)


@command("landing", "target", optional=["quarantine"])
def track_sweeps(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update each host's sweeps. If landed files are archived, pass the run table as --landing and set --quarantine."""
    sources = [Landing(path) for path in (args.landing, args.quarantine) if path]
    return sweep_streams.track_sweeps(spark, sources, args.target)


@command("landing", "target")
def track_timings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the daily timing totals from newly shipped log lines."""
    return timing_streams.track_daily_totals(spark, Landing(args.landing), args.target)


@command("landing", "data", "target")
def alert_slowdowns(spark: SparkSession, args: Arguments) -> DataFrame:
    """Raise slowdown alerts by comparing newly shipped log lines with the baseline in the data folder's timing_logs."""
    history_df = read_table(spark, args.data, "timing_logs")
    return timing_streams.raise_slowdown_alerts(
        spark, Landing(args.landing), history_df, args.target
    )


@command("data", "model")
def train_models(spark: SparkSession, args: Arguments) -> None:
    """Train the bandwidth and failure models on all stored runs and save them."""
    runs_df, *dimension_dfs = read_tables(
        spark, args.data, "runs", "vm_types", "disk_types"
    )
    bandwidth_model, failure_model = forecasts.fit_forecast_models(
        forecasts.outcomes(runs_df), *dimension_dfs
    )
    bandwidth_model.save(spark, f"{args.model}/bandwidth")
    failure_model.save(spark, f"{args.model}/failure")


@command("planned", "data", "model", "output")
def score_runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score planned runs with the saved models, adding predicted bandwidth and failure risk."""
    models = (
        LinearModel.load(spark, f"{args.model}/{name}")
        for name in ("bandwidth", "failure")
    )
    dimension_dfs = read_tables(spark, args.data, "vm_types", "disk_types")
    return publish(
        forecasts.forecast(spark.read.parquet(args.planned), *dimension_dfs, *models),
        args.output,
    )


@command("data", "rows", "target", optional=["slices", "seed"])
def generate_data(spark: SparkSession, args: Arguments) -> None:
    """Generate synthetic sales for the items in --data and write them as chunk files."""
    sales_df = generate.generate_sales(
        read_table(spark, args.data, "item_dim"), args.rows, args.slices, args.seed
    )
    print(
        generate.write_chunks(
            sales_df, generate.GENERATED_SALES, args.slices, args.target
        )
    )


@command("folder", "target", optional=["schema"])
def load_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bulk-load a folder of chunk files, enforcing all constraints in the --schema scripts if given."""
    schema = _load_schema(spark, args)
    lines_df = read_chunk_folder(spark, args.folder, schema.tables)
    if args.schema:
        return load.load_schema(lines_df, args.target, schema)
    return load.load_tables(lines_df, args.target, schema.tables)


@command(
    "scripts", "target", "revision", "scale_gb", "output", optional=["schema", "folder"]
)
def run_scripts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Benchmark SQL scripts against the tables in --target, first loading the chunk files in --folder if given."""
    if (
        args.folder
        and not load_tables(spark, args).where("status = 'rejected'").isEmpty()
    ):
        raise SystemExit(f"some chunks were rejected, see {args.target}/rejected")
    table_paths = {
        table.name: get_current_folder(spark, f"{args.target}/{table.name}")
        for table in _load_schema(spark, args).tables
    }
    if None in table_paths.values():
        raise SystemExit(
            f"{args.target} lacks some of the tables; load them with --folder"
        )
    warehouse_session = scripts.create_session_with_views(spark, table_paths)
    scripts_df = read_whole_files(spark, args.scripts)
    return scripts.run_scripts(
        warehouse_session, scripts_df, args.revision, args.scale_gb, args.output
    )


@command("data", "revision", "scale_gb", "output", optional=["load_from", "queries"])
def run_suite(spark: SparkSession, args: Arguments) -> DataFrame:
    """Benchmark the workload's reports against --data, first loading it from --load-from if given."""
    if args.load_from:
        runner.prepare_tables(spark, args.load_from, args.data)
    suite = {name: FULL_SUITE[name] for name in args.queries or FULL_SUITE}
    return runner.run_suite(
        spark, args.data, suite, args.revision, args.scale_gb, args.output
    )


@command(
    "logs",
    "output",
    "quarantine",
    optional=["session_id", "host_name", "revision", "scale_gb"],
)
def collect_logs(spark: SparkSession, args: Arguments) -> None:
    """Append statement timings from client logs to the CSV dataset for their revision and scale."""
    session_metadata = (args.session_id, args.host_name, args.revision, args.scale_gb)
    if args.session_id is not None and None in session_metadata:
        raise SystemExit("--session-id needs --host-name, --revision and --scale-gb")
    is_table = args.session_id is None
    logs_df = (
        read_with_schema(spark, args.logs, "timing_logs")
        if is_table
        else read_session_logs(spark, args.logs, *session_metadata)
    )
    collect_timings(logs_df, args.output, args.quarantine)


@command("timings", optional=["baseline"])
def score_timings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute an overall score against the baseline for each revision in the timing files."""
    return score_revisions(read_stored_query_times(spark, args.timings), args.baseline)


@command("timings", optional=["baseline"])
def compare_timings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare each revision in the timing files with the baseline, query by query."""
    return compare_with_baseline(
        read_stored_query_times(spark, args.timings), args.baseline
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "benchlake", description="Benchmark planning, loading and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the queries and what they are for.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=option in required,
                **OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_func in get_all_queries().items():
            print(f"{name:30} {query_func.__doc__.splitlines()[0]}")
        return
    result_df = _COMMANDS[args.command][0](
        SparkSession.getActiveSession() or build_session(), args
    )
    if result_df is not None:
        result_df.show(truncate=60)
