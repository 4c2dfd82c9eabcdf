"""Tests for streaming jobs with out-of-order input, restarts and a crash before the checkpoint commit."""

import json
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellgauge.functions.time import DAY
from cellgauge.jobs.reading_table import load_readings, report_mean_signal
from cellgauge.operators import joins
from cellgauge.plans import duck, lake_rows, reading_streams
from cellgauge.plans import records as record_plans
from cellgauge.schema import (
    AREA_KEYS,
    LAKE_MEASURES,
    LOG_FIELD_MAPPING,
    READING_FIELD_MAPPING,
)
from cellgauge.sources import merge_table
from cellgauge.sources.catalog import temporary_name
from cellgauge.sources.kpi_lake import read_kpi_lake
from cellgauge.sources.tables import load_table
from cellgauge.streaming import alerts, live_tables, records, windows
from cellgauge.streaming.kpi_job import read_field_names, run_kpi_job, start_kpi_lake
from cellgauge.streaming.lake_summary import (
    read_kpi_panels,
    read_lake_summary,
    start_kpi_panels,
    start_lake_summary,
)
from cellgauge.streaming.runner import (
    Run,
    follow_readings,
    follow_records,
    stop_between_batches,
)
from cellgauge.workspace import settings
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import make_arrow_table, at, hour_partition_path, parquet_bytes

STREAM_READERS = {"stream_records": follow_records, "network_metrics": follow_readings}
JOBS = {
    "decode": (
        "stream_records",
        records.start_decoding,
        records.read_decoded,
        record_plans.STREAM_JSON_DECODE_SQL,
    ),
    "archive": (
        "stream_records",
        records.start_archive,
        records.read_archive,
        record_plans.STREAM_RAW_ARCHIVE_SQL,
    ),
    "resends": (
        "stream_records",
        records.start_dropping_resends,
        records.read_first_arrivals,
        record_plans.STREAM_DROP_RESENDS_SQL,
    ),
    "status counts": (
        "stream_records",
        windows.start_status_counts,
        windows.read_status_counts,
        record_plans.STREAM_STATUS_COUNTS_SQL,
    ),
    "operator kpis": (
        "stream_records",
        live_tables.start_operator_kpis,
        live_tables.read_operator_kpis,
        record_plans.STREAM_RUNNING_OPERATOR_KPIS_SQL,
    ),
    "latest status": (
        "network_metrics",
        live_tables.start_latest_status,
        live_tables.read_latest_status,
        reading_streams.STREAM_LATEST_AREA_STATUS_SQL,
    ),
    "alerts": (
        "network_metrics",
        alerts.start_threshold_alerts,
        alerts.read_alerts,
        reading_streams.STREAM_THRESHOLD_ALERTS_SQL,
    ),
    "outages": (
        "network_metrics",
        alerts.start_outage_episodes,
        alerts.read_outage_episodes,
        reading_streams.STREAM_OUTAGE_EPISODES_SQL,
    ),
}


class StreamingJobHarness:
    """Manage the source, output and checkpoint directories for a streaming job under test."""

    def __init__(self, folder: Path):
        self.source = str(folder / "source")
        self.output = str(folder / "output")
        self.run = Run("job", str(folder / "checkpoints"), state_partitions=2)
        self.deliveries = 0
        Path(self.source).mkdir()

    def deliver(self, table) -> None:
        self.deliveries += 1
        pq.write_table(table, f"{self.source}/{self.deliveries}.parquet")

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
        commits_dir = Path(self.run.folder) / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)

    def run_roughly(
        self, data_dir: str, table_name: str, start_query: Callable[[], StreamingQuery]
    ) -> None:
        """Stream an unordered table in two halves, restarting in between, then replay the last batch."""
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        for batch in (table[: len(table) // 2], table[len(table) // 2 :]):
            self.deliver(batch)
            start_query().awaitTermination()
        self.forget_last_commit()
        start_query().awaitTermination()


@pytest.fixture
def rig(tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(tmp_path)


def start_kpi_job(spark, harness: StreamingJobHarness, **options) -> StreamingQuery:
    return run_kpi_job(
        spark, "job", harness.source, harness.output, harness.run.checkpoints, **options
    )


def make_signal_records(*arrivals: tuple[str, int]):
    """Build stream records for one operator from (arrival time on 2025-05-13, signal) pairs."""
    rows = [
        (
            seq_no,
            "k",
            at(f"2025-05-13 {time}"),
            json.dumps({"operator": "A", "signal": signal}),
        )
        for seq_no, (time, signal) in enumerate(arrivals)
    ]
    return make_arrow_table("stream_records", rows)


def readings(*rows: tuple[int, str, int]):
    """Disconnected readings of one area, from their ids, times in May and signals."""
    timestamps = [at(f"2025-05-{time}") for _, time, _ in rows]
    reading_rows = [
        (reading_id, timestamp, timestamp, "A", "08001", signal, 1.0, "Disconnected")
        for (reading_id, _, signal), timestamp in zip(rows, timestamps)
    ]
    return make_arrow_table("network_metrics", reading_rows)


@pytest.mark.parametrize("job", JOBS)
def test_output_is_independent_of_order_batching_and_restarts(spark, odd_dir, rig, job):
    table_name, start_query, read_output, sql = JOBS[job]
    stream_df = STREAM_READERS[table_name](spark, rig.source)
    rig.run_roughly(
        odd_dir, table_name, lambda: start_query(stream_df, rig.output, rig.run)
    )
    assert_matches_sql(read_output(spark, rig.output), sql, odd_dir)


def test_latest_status_without_adaptive_execution(spark, odd_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df = reading_streams.stream_latest_area_status(spark, odd_dir)
    assert_matches_sql(
        latest_df, reading_streams.STREAM_LATEST_AREA_STATUS_SQL, odd_dir
    )


def test_event_time_kpis_quarantine_late_and_undated_readings(spark, odd_dir, rig):
    stream_df = follow_readings(spark, rig.source)
    quarantine_path = f"{rig.output}-aside"
    rig.run_roughly(
        odd_dir,
        "network_metrics",
        lambda: windows.start_event_time_kpis(
            stream_df, rig.output, quarantine_path, rig.run
        ),
    )
    kpis_df = windows.read_event_time_kpis(spark, rig.output)
    assert_matches_sql(kpis_df, reading_streams.STREAM_EVENT_TIME_KPIS_SQL, odd_dir)
    quarantine_sql = f"""
        SELECT reading_id, if(measured_at IS NULL, 'undated', 'late') AS reason FROM {duck.READINGS}
        WHERE (epoch_us(received_at) - epoch_us(measured_at) > 3600000000) IS NOT FALSE
    """
    quarantine_df = windows.read_quarantined_readings(spark, quarantine_path).select(
        "reading_id", "reason"
    )
    assert_matches_sql(quarantine_df, quarantine_sql, odd_dir)


def test_deviations_with_baseline_too_large_to_broadcast(
    spark, odd_dir, rig, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    stream_df = follow_readings(spark, rig.source)
    lake_df = load_table(spark, odd_dir, "kpi_lake")
    rig.run_roughly(
        odd_dir,
        "network_metrics",
        lambda: alerts.start_baseline_deviations(
            stream_df, lake_df, rig.output, rig.run
        ),
    )
    actual_df = alerts.read_baseline_deviations(spark, rig.output)
    assert_matches_sql(
        actual_df, reading_streams.STREAM_BASELINE_DEVIATION_SQL, odd_dir
    )


def test_reading_is_deduplicated_after_baseline_changes(spark, rig):
    for baseline_signal in (-70.0, -75.0):
        lake_df = spark.createDataFrame(
            [("A", "08001", baseline_signal)], [*AREA_KEYS, "avg_signal"]
        )
        rig.deliver(readings((1, "13 09:00", -110)))
        stream_df = follow_readings(spark, rig.source)
        alerts.start_baseline_deviations(
            stream_df, lake_df, rig.output, rig.run
        ).awaitTermination()
    actual_df = alerts.read_baseline_deviations(spark, rig.output)
    assert_rows_equal(actual_df.select("reading_id", "baseline_signal"), [(1, -70.0)])


def test_lake_summary_across_restarts(spark, odd_dir, rig):
    rig.run_roughly(
        odd_dir,
        "kpi_lake",
        lambda: start_lake_summary(
            spark, rig.source, rig.output, rig.run, stored_names=False
        ),
    )
    summary_df = read_lake_summary(spark, rig.output)
    assert_matches_sql(summary_df, lake_rows.STREAM_LAKE_REFRESH_SQL, odd_dir)


def test_lake_has_one_row_per_batch_and_area_regardless_of_delivery(
    spark, odd_dir, rig
):
    rig.run_roughly(odd_dir, "stream_records", lambda: start_kpi_job(spark, rig))
    lake_df = read_kpi_lake(spark, rig.output).select(
        "batch_start", *AREA_KEYS, *LAKE_MEASURES
    )
    assert_matches_sql(lake_df, f"FROM {duck.BATCH_ROWS}", odd_dir)

    files = set(Path(rig.output).rglob("*.snappy.parquet"))
    idle_query = start_kpi_job(spark, rig)
    idle_query.awaitTermination()
    assert not sum(progress["numInputRows"] for progress in idle_query.recentProgress)
    assert set(Path(rig.output).rglob("*.snappy.parquet")) == files
    physical_columns = [
        "operator",
        "postal_code",
        "avg_signal_#0",
        "avg_precission_#1",
        "count_status_#2",
    ]
    assert all(pq.read_schema(path).names[:5] == physical_columns for path in files)


def test_partially_appended_batch_is_completed_on_restart(spark, rig):
    rig.deliver(make_signal_records(("09:00", -70), ("10:00", -80)))
    start_kpi_job(spark, rig).awaitTermination()
    next((Path(rig.output) / hour_partition_path(13, 10)).glob("*.parquet")).unlink()
    rig.forget_last_commit()
    start_kpi_job(spark, rig).awaitTermination()
    lake_df = read_kpi_lake(spark, rig.output).select(
        "ingest_hour", "avg_signal", "row_count"
    )
    assert_rows_equal(lake_df, [(9, -70.0, 1), (10, -80.0, 1)])


def test_orphan_files_from_aborted_write_are_not_published(spark, rig):
    orphan_dir = (
        Path(rig.output)
        / "_temporary/0/task_1_0001_m_000000"
        / hour_partition_path(13, 9)
    )
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part.parquet").write_bytes(parquet_bytes({"operator": ["A"]}))
    rig.deliver(make_signal_records(("09:00", -70)))
    start_kpi_job(spark, rig).awaitTermination()
    assert read_kpi_lake(spark, rig.output).count() == 1


def test_kpi_job_tolerates_schema_drift_and_records_new_field_names(spark, rig):
    field_names_by_batch = [
        ["s\N{LATIN SMALL LETTER DOTLESS I}gnal", "Signal"],
        [f"cell_{n}" for n in range(600)],
    ]
    for field_names in field_names_by_batch:
        payloads = [json.dumps({"signal": -70, name: 1}) for name in field_names]
        rows = [
            (seq_no, "k", at("2025-05-13"), payload)
            for seq_no, payload in enumerate(payloads)
        ]
        rig.deliver(make_arrow_table("stream_records", rows))
        start_kpi_job(spark, rig).awaitTermination()
    assert_rows_equal(
        read_kpi_lake(spark, rig.output).select("avg_signal", "row_count"),
        [(-70.0, 602)],
    )
    assert_rows_equal(
        read_field_names(spark, rig.run),
        [(name,) for name in sum(field_names_by_batch, ["signal"])],
    )


def test_updating_open_batch_does_not_rewrite_completed_batch_files(spark, rig):
    completed_mtimes, partition_dir = {}, Path(rig.output) / hour_partition_path(13, 9)
    arrival_times = [
        ("09:00:50", "09:01:40"),
        ("09:02:30", "09:03:20"),
        ("09:04:10", "09:05:00"),
    ]
    for open_batch_time, next_batch_start in arrival_times:
        rig.deliver(
            make_signal_records((open_batch_time, -60), (next_batch_start, -80))
        )
        start_kpi_job(spark, rig).awaitTermination()
        assert all(
            path.stat().st_mtime_ns == mtime for path, mtime in completed_mtimes.items()
        )
        completed_mtimes = {
            path: path.stat().st_mtime_ns
            for path in sorted(partition_dir.glob("*.parquet"))[:-1]
        }
        (partition_dir / "_SUCCESS").touch()
    assert len(completed_mtimes) == 3
    means_df = read_kpi_lake(spark, rig.output).select("avg_signal")
    assert_rows_equal(means_df, [(-60.0,), (-70.0,), (-70.0,), (-80.0,)])


@pytest.mark.parametrize(
    ("start", "interval"),
    [
        (
            lambda spark, source, *args: start_kpi_lake(
                follow_records(spark, source), *args
            ),
            100,
        ),
        (start_lake_summary, 300),
        (start_kpi_panels, 300),
    ],
)
def test_live_jobs_use_their_default_trigger_intervals(
    spark, rig, monkeypatch, start, interval
):
    trigger_calls = []
    monkeypatch.setattr(
        DataStreamWriter, "trigger", lambda _, **kwargs: trigger_calls.append(kwargs)
    )
    monkeypatch.setattr(DataStreamWriter, "start", lambda _: None)
    start(spark, rig.source, rig.output, replace(rig.run, live=True))
    assert trigger_calls == [{"processingTime": f"{interval} seconds"}]


def test_dedup_replaces_stored_record_with_earlier_arrival(spark, rig):
    for record in [
        (2, "k", at("2025-05-13 10:00"), "x"),
        (1, "k", at("2025-05-13 09:00"), "x"),
    ]:
        rig.deliver(make_arrow_table("stream_records", [record]))
        stream_df = follow_records(spark, rig.source)
        records.start_dropping_resends(
            stream_df, rig.output, rig.run
        ).awaitTermination()
    assert_rows_equal(spark.read.parquet(rig.output).select("seq_no"), [(1,)])


def run_dedup_job(spark, harness: StreamingJobHarness) -> StreamingQuery:
    query = records.start_dropping_resends(
        follow_records(spark, harness.source), harness.output, harness.run
    )
    query.awaitTermination()
    return query


def test_dedup_reads_each_record_once(spark, rig):
    rig.deliver(make_signal_records(("10:00", -60), ("10:01", -70), ("10:02", -60)))
    assert (
        sum(
            progress.numInputRows
            for progress in run_dedup_job(spark, rig).recentProgress
        )
        == 3
    )
    assert_rows_equal(
        records.read_first_arrivals(spark, rig.output).select("seq_no"), [(0,), (1,)]
    )


def test_dedup_stages_output_only_when_replacing_stored_records(spark, rig):
    early = at("2025-05-13 09:00")
    late = at("2025-05-13 10:00")
    for seq_no, arrived_at, payload in [
        (1, late, "x"),
        (2, late, "y"),
        (3, early, "x"),
    ]:
        rig.deliver(
            make_arrow_table("stream_records", [(seq_no, "k", arrived_at, payload)])
        )
        run_dedup_job(spark, rig)
        assert Path(rig.output, "_staged").exists() == (arrived_at == early)
    assert_rows_equal(
        records.read_first_arrivals(spark, rig.output).select("seq_no"), [(2,), (3,)]
    )


def test_dedup_recovers_from_partial_write_on_restart(spark, rig, monkeypatch):
    original_write = merge_table.write_partitions

    def write_one_record_then_fail(df, *args):
        original_write(df.filter("seq_no = 0"), *args)
        raise OSError("made-up failure")

    rig.deliver(make_signal_records(("10:00", -60), ("10:01", -70), ("10:02", -60)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(merge_table, "write_partitions", write_one_record_then_fail)
        run_dedup_job(spark, rig)
    run_dedup_job(spark, rig)
    assert_rows_equal(
        records.read_first_arrivals(spark, rig.output).select("seq_no"), [(0,), (1,)]
    )


def test_dedup_handles_null_fields_and_repeated_sequence_numbers(spark, rig):
    early = at("2025-05-13 09:00")
    late = at("2025-05-13 10:00")
    # These malformed records are synthetic test data.
    first_arrivals = [(1, None, early, "x"), (2, "k", early, None), (3, "k", early, "")]
    first_arrivals += [
        (9, "k", None, "y"),
        (4, "k", early, "twice"),
        (4, "k", early, "twice"),
    ]
    duplicates = [
        (5, None, late, "x"),
        (6, "k", late, None),
        (7, "k", early, ""),
        (8, "k", early, "y"),
    ]
    seq_no_collisions = [(10, "k", early, "one"), (10, "k", early, "other")]
    for rows in (
        [],
        [*duplicates, *first_arrivals, *seq_no_collisions, (None, "k", early, "z")],
        duplicates,
    ):
        rig.deliver(make_arrow_table("stream_records", rows))
        run_dedup_job(spark, rig)
    assert_rows_equal(
        records.read_first_arrivals(spark, rig.output),
        first_arrivals + 2 * seq_no_collisions,
    )


def test_panels_compute_weighted_means_across_both_schemas_and_batch_updates(
    spark, rig, tmp_path
):
    panels_path = str(tmp_path / "panels")
    runner = Run("panels", rig.run.checkpoints)
    reading = {"signal": "n/a", "signal_strength": -90, "network_status": "up"}
    for payloads in (
        [{"signal": "-60", "status": "up"}],
        [reading, reading | {"status": ""}],
    ):
        rows = [
            (seq_no, "k", at("2025-05-13"), json.dumps(payload))
            for seq_no, payload in enumerate(payloads)
        ]
        rig.deliver(make_arrow_table("stream_records", rows))
        start_kpi_job(
            spark, rig, shapes=(LOG_FIELD_MAPPING, READING_FIELD_MAPPING)
        ).awaitTermination()
        start_kpi_panels(spark, rig.output, panels_path, runner).awaitTermination()
    expected_means = [("signal", None, 3, -80.0), ("precision", None, 0, None)]
    actual_df = read_kpi_panels(spark, panels_path).drop(*AREA_KEYS)
    assert_rows_equal(
        actual_df, [*expected_means, ("status", "up", 2, None), ("status", "", 1, None)]
    )


def test_reading_table_adds_hourly_partitions_and_nulls_invalid_timestamps(
    spark, rig, tmp_path
):
    timestamp_cases = {
        "2025-05-13T11:30:00.5+02:30": at("2025-05-13 09:00:00.5"),
        "2025-05-13T08:30:00-00:30": at("2025-05-13 09:00"),
        "2025-05-13T09:00:00Z": at("2025-05-13 09:00"),
        "2025-05-13T09:00:00": None,
        "2025-02-30T09:00:00Z": None,
        "2025-05-13T24:00:00Z": None,
        "2025-05-13T09:00:00.1234567Z": None,
    }
    with temporary_name(spark) as table_name:
        for hour, signal in (("09", -70), ("10", "-80")):
            payloads = [
                json.dumps({"timestamp": raw_ts, "signal_strength": signal})
                for raw_ts in timestamp_cases
            ]
            payloads += ['{"signal": -1, "gps_precision": null}', "{"]
            rows = [
                (seq_no, "k", at(f"2025-05-13 {hour}:00"), payload)
                for seq_no, payload in enumerate(payloads)
            ]
            rig.deliver(make_arrow_table("stream_records", rows))
            load_readings(spark, rig.source, rig.output, table_name, rig.run)
            actual_df = (
                spark.table(table_name)
                .filter(f"ingest_hour = {hour}")
                .select("measured_at")
            )
            assert_rows_equal(
                actual_df, [(expected_ts,) for expected_ts in timestamp_cases.values()]
            )
            rig.forget_last_commit()
        assert_rows_equal(
            report_mean_signal(spark, table_name, str(tmp_path / "mean")),
            [(None, -75.0)],
        )


def test_live_job_waits_and_writes_nothing_for_empty_batch(spark, rig):
    rig.deliver(
        make_arrow_table(
            "stream_records", [(1, "k", at("2025-05-13"), '{"operator": ""}')]
        )
    )
    stop_between_batches(start_kpi_job(spark, rig, live=True))
    assert not Path(rig.output).exists()


def test_resumed_job_reads_only_unprocessed_records(spark, rig):
    rig.deliver(make_signal_records(("09:00", -70), ("09:05", -70)))
    rig.deliver(make_signal_records(("10:00", -80), ("10:05", -80)))
    yearly_runner = replace(rig.run, live=True, interval_seconds=365 * DAY)
    stream_df = follow_records(spark, rig.source, files_per_batch=1)
    stop_between_batches(start_kpi_lake(stream_df, rig.output, yearly_runner))
    assert read_kpi_lake(spark, rig.output).count() == 2

    resumed_query = start_kpi_job(spark, rig)
    resumed_query.awaitTermination()
    assert (
        sum(progress["numInputRows"] for progress in resumed_query.recentProgress) == 2
    )
    assert read_kpi_lake(spark, rig.output).count() == 4


def test_partition_files_from_other_writers_are_preserved(spark, rig):
    external_file = Path(rig.output) / hour_partition_path(13, 9) / "earlier.parquet"
    external_file.parent.mkdir(parents=True)
    external_file.write_bytes(
        parquet_bytes({"operator": ["B"], "avg_signal_#0": [-50.0]})
    )
    rig.deliver(make_signal_records(("09:00:00", -70)))
    rig.deliver(make_signal_records(("09:00:01", -80)))
    start_kpi_job(spark, rig, files_per_batch=1).awaitTermination()
    assert external_file.exists()
    totals_df = read_kpi_lake(spark, rig.output).select(
        "operator", "signal_sum", "row_count"
    )
    assert_rows_equal(totals_df, [("A", -150.0, 2), ("B", None, None)])


def test_summary_does_not_double_count_rewritten_partition(spark, rig, tmp_path):
    summary_path = str(tmp_path / "summary")
    runner = Run("summary", rig.run.checkpoints, state_partitions=1)
    for batch in (
        make_signal_records(("09:00:00", -70), ("10:00:00", -60)),
        make_signal_records(("09:00:01", -90)),
    ):
        rig.deliver(batch)
        start_kpi_job(spark, rig).awaitTermination()
        start_lake_summary(spark, rig.output, summary_path, runner).awaitTermination()
    assert_rows_equal(
        read_lake_summary(spark, summary_path), [("A", 2, -70.0, None, -80.0, -60.0, 0)]
    )


def test_late_reading_clears_all_alerts_for_its_day(spark, rig):
    weak_readings = readings(
        *((reading_id, "13 09:00", -110) for reading_id in range(3))
    )
    for batch, expected_alert_count in [
        (weak_readings, 3),
        (readings((3, "13 09:01", -70)), 0),
    ]:
        rig.deliver(batch)
        stream_df = follow_readings(spark, rig.source)
        alerts.start_threshold_alerts(stream_df, rig.output, rig.run).awaitTermination()
        assert alerts.read_alerts(spark, rig.output).count() == expected_alert_count
    assert_rows_equal(spark.read.parquet(rig.output).select("cleared"), [(True,)] * 3)


def test_readings_ten_days_late_are_counted_once_without_state_store(spark, rig):
    before_midnight = [(1, "13 23:58", -110), (2, "13 23:59", -110)]
    late_rows = [*before_midnight, (3, "14 00:01", -113), (3, "14 00:01", -113)]
    for batch in (before_midnight + [(9, "24 09:00", -70)], late_rows):
        rig.deliver(readings(*batch))
        query = alerts.start_threshold_alerts(
            follow_readings(spark, rig.source), rig.output, rig.run
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    expected = [(at(f"2025-05-13 23:{minute}"), 3, -111.0, -113) for minute in (50, 55)]
    assert_rows_equal(alerts.read_alerts(spark, rig.output).drop(*AREA_KEYS), expected)


def test_late_reading_merges_two_outage_episodes(spark, rig):
    initial_rows = [(1, "13 23:52", -110), (2, "14 00:08", -120)]
    for batch, expected_counts in [
        (initial_rows, [(1,), (1,)]),
        ([*initial_rows, (3, "14 00:00", -100)], [(3,)]),
    ]:
        rig.deliver(readings(*batch))
        stream_df = follow_readings(spark, rig.source)
        alerts.start_outage_episodes(stream_df, rig.output, rig.run).awaitTermination()
        assert_rows_equal(
            alerts.read_outage_episodes(spark, rig.output).select("readings"),
            expected_counts,
        )
