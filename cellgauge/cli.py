"""Command-line interface. Each subcommand's arguments are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellgauge.jobs import lake_maintenance, log_reports
from cellgauge.jobs.dashboard import refresh_dashboard
from cellgauge.jobs.end_to_end import run_pipeline
from cellgauge.jobs.producer import publish_csv
from cellgauge.jobs.reading_table import load_readings, report_mean_signal
from cellgauge.jobs.stream_schema import infer_stream_schema
from cellgauge.jobs.weekly_kpis import merge_increment
from cellgauge.plans.index import discover_queries
from cellgauge.schema import LOG_FIELD_MAPPING, READING_FIELD_MAPPING
from cellgauge.sources.bucket import open_bucket, read_lake
from cellgauge.sources.catalog import register_lake, run_sql
from cellgauge.sources.csv_logs import read_logs
from cellgauge.sources.record_stream import read_records, replay_records
from cellgauge.sources.tables import write_and_reload
from cellgauge.streaming import alerts, live_tables, records, windows
from cellgauge.streaming.kpi_job import run_kpi_job
from cellgauge.streaming.lake_summary import start_kpi_panels, start_lake_summary
from cellgauge.streaming.runner import Run, follow_readings, follow_records

# Streaming jobs that need only a source and an output: name -> (stream reader, start function).
_STREAM_JOBS = {
    "decode": (follow_records, records.start_decoding),
    "archive": (follow_records, records.start_archive),
    "drop-resends": (follow_records, records.start_dropping_resends),
    "status-counts": (follow_records, windows.start_status_counts),
    "operator-kpis": (follow_records, live_tables.start_operator_kpis),
    "latest-status": (follow_readings, live_tables.start_latest_status),
    "outages": (follow_readings, alerts.start_outage_episodes),
}
_SHAPES = {
    "log": [LOG_FIELD_MAPPING],
    "reading": [READING_FIELD_MAPPING],
    "both": [LOG_FIELD_MAPPING, READING_FIELD_MAPPING],
}
_COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def publish(spark, csv, stream, key_column=None, shards=1):
    """Publish CSV logs to the stream as keyed JSON records."""
    publish_csv(spark, csv, stream, key_column, shards)


@_command
def replay(spark, archive, stream):
    """Replay archived records to a stream for reprocessing."""
    replay_records(read_records(spark, archive), stream)


@_command
def infer_schema(spark, stream, output, fields=None):
    """Infer the stream's payload fields and build a schema for the comma-separated --fields."""
    infer_stream_schema(
        spark, stream, output, fields.split(",") if fields else ()
    ).show()


@_command
def kpi_lake(
    spark,
    job_name,
    stream,
    lake,
    checkpoints,
    live=False,
    files_per_batch=0,
    shape="log",
):
    """Aggregate records (--shape log, reading or both) into the lake in 100-second batches."""
    field_mappings = _get_option(_SHAPES, shape)
    job = run_kpi_job(
        spark,
        job_name,
        stream,
        lake,
        checkpoints,
        live,
        files_per_batch,
        field_mappings,
    )
    job.awaitTermination()


@_command
def flow(spark, csv, stream, lake, checkpoints, result, table="kpi_lake"):
    """Run the end-to-end pipeline: CSV logs to stream, lake, catalog and operator KPIs."""
    run_pipeline(spark, csv, stream, lake, checkpoints, table, result).show()


@_command
def profile(spark, csv, output):
    """Profile the fields of CSV logs."""
    _show_tables(log_reports.profile_logs(spark, csv, output))


@_command
def kpis(spark, csv, output):
    """Compute KPI tables from CSV logs."""
    _show_tables(log_reports.report_kpis(spark, csv, output))


@_command
def validate(spark, csv, accepted, quarantine):
    """Validate CSV logs and split them into accepted and quarantined rows."""
    rejected_df = log_reports.validate_logs(read_logs(spark, csv), accepted, quarantine)
    rejected_df.groupBy("reasons").count().show(truncate=False)


@_command
def dashboard(spark, lake, output, prefix="", x="operator", y="avg_signal_#0"):
    """Compute the dashboard panels for the lake files under a prefix."""
    panels = refresh_dashboard(spark, lake, prefix, x, y, output)
    if panels is None:
        raise SystemExit(f"no data under {prefix!r} in {lake}")
    _show_tables({name: df for name, df in vars(panels).items() if df is not None})


@_command
def register(spark, lake, table="kpi_lake"):
    """Register the lake in the catalog, or sync new hourly partitions and columns."""
    register_lake(spark, table, lake)


@_command
def sql(spark, text, result, lake=None, table="kpi_lake"):
    """Run a SQL query against the catalog, first registering --lake if given."""
    if lake:
        register_lake(spark, table, lake)
    run_sql(spark, text, result).show()


@_command
def compact(spark, lake, target, prefix=""):
    """Rewrite each hour's small files as few large ones, in another folder."""
    compaction = lake_maintenance.compact_lake(spark, lake, prefix, target)
    _show_tables({"hours": compaction.hours, "unreadable": compaction.unreadable})


@_command
def drop_replays(spark, lake, target, prefix=""):
    """Copy the lake, excluding duplicate batches."""
    duplicate_report_df = lake_maintenance.drop_replayed_files(
        _read_lake_rows(spark, lake, prefix), target
    )
    duplicate_report_df.filter("is_replay").show(truncate=False)


@_command
def backfill(spark, stream, lake, shape="log"):
    """Recompute the hourly lake partitions covered by a stream or its archive."""
    lake_maintenance.backfill(
        read_records(spark, stream), lake, _get_option(_SHAPES, shape)
    )


@_command
def daily_history(spark, lake, table, prefix=""):
    """Roll up the lake data under a prefix into the daily history table."""
    lake_maintenance.update_daily_rollups(_read_lake_rows(spark, lake, prefix), table)


@_command
def weekly_kpis(spark, readings, table, start, end):
    """Merge readings received between two ISO timestamps (UTC by default) into weekly KPIs."""
    merge_increment(
        spark.read.parquet(readings),
        table,
        _parse_timestamp(start),
        _parse_timestamp(end),
    )


@_command
def stream(spark, job, source, output, checkpoints, live=False):
    """Run decode, archive, drop-resends, status-counts, operator-kpis, latest-status or outages."""
    read_stream, start_query = _get_option(_STREAM_JOBS, job)
    runner = Run(job, checkpoints, live)
    start_query(read_stream(spark, source), output, runner).awaitTermination()


@_command
def event_time_kpis(spark, readings, table, set_aside, checkpoints, live=False):
    """Maintain operator KPIs over five-minute event-time windows."""
    readings_df = follow_readings(spark, readings)
    runner = Run("event-time-kpis", checkpoints, live)
    windows.start_event_time_kpis(
        readings_df, table, set_aside, runner
    ).awaitTermination()


@_command
def threshold_alerts(spark, readings, table, checkpoints, threshold=-100.0, live=False):
    """Alert when an area's mean signal over a 15-minute window is below a threshold."""
    readings_df = follow_readings(spark, readings)
    runner = Run("threshold-alerts", checkpoints, live)
    alerts.start_threshold_alerts(
        readings_df, table, runner, threshold
    ).awaitTermination()


@_command
def deviations(spark, readings, lake, table, checkpoints, live=False):
    """Report readings whose signal is far below the lake's historical baseline."""
    readings_df = follow_readings(spark, readings)
    runner = Run("deviations", checkpoints, live)
    alerts.start_baseline_deviations(
        readings_df, _read_lake_rows(spark, lake), table, runner
    ).awaitTermination()


@_command
def lake_summary(spark, lake, summary, checkpoints, live=False):
    """Update the dashboard's operator summary as new lake files arrive."""
    runner = Run("lake-summary", checkpoints, live)
    start_lake_summary(spark, lake, summary, runner).awaitTermination()


@_command
def kpi_panels(spark, location, panels, checkpoints, live=False):
    """Maintain the three KPI tables from a lake, a lake subdirectory or a single lake file."""
    runner = Run("kpi-panels", checkpoints, live)
    start_kpi_panels(spark, location, panels, runner).awaitTermination()


@_command
def reading_table(
    spark, stream, folder, checkpoints, result, table="readings", live=False
):
    """Load the stream's typed readings into a catalog table and query their mean signal."""
    load_readings(spark, stream, folder, table, Run(table, checkpoints, live))
    report_mean_signal(spark, table, result).show()


@_command
def query(spark, name, data_dir, output=None):
    """Run a predefined query on a directory of telemetry tables."""
    result_df = _get_option(discover_queries(), name)(spark, data_dir)
    (write_and_reload(result_df, output) if output else result_df).show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    _COMMANDS[name](
        SparkSession.builder.appName(f"cellgauge {name}").getOrCreate(), **args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellgauge", description="Mobile-network telemetry jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(option, default=default, type=arg_type)
    return parser


def _get_option(options: dict, name: str):
    if name not in options:
        raise SystemExit(
            f"unknown name {name!r}; choose from {', '.join(sorted(options))}"
        )
    return options[name]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _read_lake_rows(spark: SparkSession, lake: str, prefix: str = "") -> DataFrame:
    return read_lake(open_bucket(spark, lake), prefix).withColumnRenamed(
        "object_key", "file_id"
    )


def _show_tables(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        df.show()
