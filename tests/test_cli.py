"""End-to-end CLI tests, from CSV ingestion to the data lake and its reports."""

import json

import pytest
from pyspark.sql.types import StructType

from cellgauge.cli import main
from tests.comparison import assert_rows_equal
from tests.tables import at, hour_partition_path, parquet_bytes, write_tables


def test_csv_to_reports_end_to_end(spark, tmp_path):
    def run_cli(command: str, *paths: str, options=()) -> None:
        main([*command.split("|"), *(str(tmp_path / path) for path in paths), *options])

    def read_table(name: str):
        return spark.read.parquet(str(tmp_path / name))

    (tmp_path / "logs.csv").write_text(
        "operator,postal_code,signal,precission,status\n"
        "A,08001,-70,4,up\nA,08001,-80,,down\nA,08002,-90,8\n,,,,\n"
    )
    run_cli(
        "flow",
        "logs.csv",
        "stream",
        "lake",
        "checkpoints",
        "kpis",
        options=["--table", "cli_lake"],
    )
    assert_rows_equal(read_table("kpis"), [("A", -80.0, 6.0, 2)])

    with pytest.raises(FileExistsError, match="earlier run"):
        run_cli("flow", "logs.csv", "stream", "lake", "checkpoints", "kpis")
    assert read_table("stream").count() == 4

    run_cli("sql|SELECT avg(`avg_signal_#0`) AS mean_of_means FROM cli_lake", "answer")
    assert_rows_equal(read_table("answer"), [(-82.5,)])

    run_cli("infer-schema", "stream", "schema")
    schema = StructType.fromJson(
        json.loads((tmp_path / "schema/schema.json").read_text())
    )
    assert schema.names == ["operator", "postal_code", "precission", "signal", "status"]

    run_cli("stream|archive", "stream", "archive", "checkpoints")
    run_cli("backfill", "archive", "rebuilt")
    run_cli("compact", "rebuilt", "compacted")
    run_cli("drop-replays", "compacted", "clean")
    run_cli("dashboard", "clean", "panels", options=["--x", "postal_code"])
    assert_rows_equal(
        read_table("panels/bar").select("postal_code", "y_total"),
        [("08001", -75.0), ("08002", -90.0)],
    )
    signal_df = read_table("panels/kpis").filter("panel = 'signal'")
    assert_rows_equal(
        signal_df.select("operator", "record_count", "mean_value"), [("A", 3, -80.0)]
    )
    assert read_table("panels/preview").count() == 2
    assert read_table("panels/overview").first().data_bytes > 0

    run_cli("daily-history", "clean", "daily")
    assert_rows_equal(
        read_table("daily").select("postal_code", "count_status"),
        [("08001", 2), ("08002", 0)],
    )


def test_readings_jobs_write_expected_row_counts(spark, tmp_path):
    event_time = at("2025-05-13 09:00")
    rows = [
        (n, event_time, event_time, "A", "08001", -96, 5.0, "Disconnected")
        for n in range(3)
    ]
    readings_path = (
        write_tables(tmp_path, {"network_metrics": rows}) + "/network_metrics.parquet"
    )
    partition_dir = tmp_path / "lake" / hour_partition_path(12, 9)
    partition_dir.mkdir(parents=True)
    history = {"operator": ["A"], "postal_code": ["08001"], "avg_signal_#0": [-70.0]}
    (partition_dir / "batch.parquet").write_bytes(parquet_bytes(history))
    commands = {
        "weekly-kpis {readings} {output} 2025-05-13 2025-05-13T09:01": 1,
        "event-time-kpis {readings} {output} {output}-late {folder}/state": 1,
        "threshold-alerts {readings} {output} {folder}/state --threshold -95.5": 3,
        "deviations {readings} {folder}/lake {output} {folder}/state": 3,
        "lake-summary {folder}/lake {output} {folder}/state": 1,
        "query kpi_avg_precision {folder} --output {output}": 1,
    }
    for index, (command, expected_count) in enumerate(commands.items()):
        paths = {
            "readings": readings_path,
            "folder": tmp_path,
            "output": f"{tmp_path}/{index}",
        }
        main([arg.format(**paths) for arg in command.split()])
        assert spark.read.parquet(paths["output"]).count() == expected_count, command


def test_unknown_query_error_lists_available_queries(spark):
    with pytest.raises(SystemExit, match="kpi_avg_signal"):
        main(["query", "no_such_query", "anywhere"])
