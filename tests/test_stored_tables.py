"""Tests for idempotency and failure recovery in jobs that maintain persisted tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cellgauge.jobs.lake_maintenance import (
    backfill,
    drop_replayed_files,
    update_daily_rollups,
)
from cellgauge.jobs.weekly_kpis import merge_increment, read_weekly_kpis
from cellgauge.operators import lake_health
from cellgauge.plans import lake_rows, readings
from cellgauge.sources import merge_table
from cellgauge.sources.hourly_lake import to_logical_names
from cellgauge.sources.kpi_lake import read_kpi_lake
from cellgauge.sources.merge_table import MergeTable, aggregate_by_key
from cellgauge.sources.tables import load_table
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.tables import at

SCHEMA = "key string, total bigint, part int"


def merge(table: MergeTable, merge_id: str, rows: list[tuple]) -> bool:
    sum_by_key = aggregate_by_key(["key", "part"], [F.sum("total").alias("total")])
    return table.merge(merge_id, table.spark.createDataFrame(rows, SCHEMA), sum_by_key)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    assert merge(table, "first", [("a", 1, 0), (None, 1, 1), ("kept", 7, 1)])
    unaffected_files = set(tmp_path.glob("table/part=0/*"))
    assert merge(table, "second", [(None, 2, 1), ("new", 5, 2)])
    assert not merge(table, "first", [("a", 1, 0)])
    assert_rows_equal(
        table.read(), [("a", 1, 0), (None, 3, 1), ("kept", 7, 1), ("new", 5, 2)]
    )
    assert set(tmp_path.glob("table/part=0/*")) == unaffected_files
    assert not list(tmp_path.glob("table/_staged/*"))


def test_interrupted_merge_is_recovered_by_next_merge(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    merge(table, "first", [("a", 1, 0), ("b", 1, 1)])
    original_write = merge_table.write_partitions

    def write_one_partition_then_fail(df, *args):
        original_write(df.filter("part = 0"), *args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(merge_table, "write_partitions", write_one_partition_then_fail)
        merge(table, "second", [("a", 10, 0), ("b", 10, 1)])
    assert not merge(table, "second", [("a", 10, 0), ("b", 10, 1)])
    assert_rows_equal(table.read(), [("a", 11, 0), ("b", 11, 1)])


def test_out_of_order_weekly_increments_are_merged_exactly_once(
    spark, odd_dir, tmp_path
):
    readings_df = load_table(spark, odd_dir, "network_metrics")
    table_path = str(tmp_path / "weekly")
    cutoff = at("2025-05-19")
    assert merge_increment(readings_df, table_path, cutoff, None)
    assert merge_increment(readings_df, table_path, None, cutoff)
    assert not merge_increment(readings_df, table_path, cutoff, None)
    with pytest.raises(ValueError, match="overlaps"):
        merge_increment(readings_df, table_path, at("2025-05-18"), at("2025-05-20"))
    assert_matches_sql(
        read_weekly_kpis(spark, table_path),
        readings.KPI_INCREMENTAL_UPSERT_SQL,
        odd_dir,
    )


def test_daily_rollup_rerun_overwrites_only_affected_day(spark, odd_dir, tmp_path):
    lake_df = load_table(spark, odd_dir, "kpi_lake")
    table_path = str(tmp_path / "daily")
    update_daily_rollups(lake_df.filter("ingest_hour <> 23"), table_path)
    daily_df = update_daily_rollups(
        lake_df.filter("ingest_month = 5 AND ingest_day = 31"), table_path
    )
    assert_matches_sql(daily_df, lake_rows.LAKE_DAILY_ROLLUP_SQL, odd_dir)


def test_drop_replayed_files_keeps_all_originals_and_no_replays(
    spark, odd_dir, tmp_path
):
    report_df = drop_replayed_files(
        load_table(spark, odd_dir, "kpi_lake"), str(tmp_path / "clean")
    )
    assert report_df.filter("is_replay").count() == 2
    deduped_df = to_logical_names(spark.read.parquet(str(tmp_path / "clean")))
    assert_rows_equal(
        lake_health.find_duplicate_files(deduped_df),
        collect_tuples(report_df.filter("NOT is_replay")),
    )


def test_find_duplicate_files_raises_on_fingerprint_collision(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(lake_health, "_fingerprint", lambda: lit("the same"))
    with pytest.raises(RuntimeError, match="different file"):
        lake_health.find_duplicate_files(load_table(spark, odd_dir, "kpi_lake"))


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    records_df = load_table(spark, odd_dir, "stream_records")
    lake_path = str(tmp_path / "lake")
    backfill(records_df, lake_path)
    first_run_rows = collect_tuples(read_kpi_lake(spark, lake_path))
    backfill(records_df, lake_path)
    assert_rows_equal(read_kpi_lake(spark, lake_path), first_run_rows)
