"""Test lake file reads, cataloguing and compaction against Arrow. Corrupt files are synthetic."""

import io
import os
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellgauge.jobs.dashboard import refresh_dashboard
from cellgauge.jobs.lake_maintenance import compact_lake
from cellgauge.plans import lake_files
from cellgauge.sources.bucket import (
    FolderBucket,
    LakeFileInventory,
    SchemaConflictError,
    TableBucket,
    list_files,
    read_lake,
)
from cellgauge.sources.catalog import register_lake, temporary_name
from cellgauge.sources.tables import load_table
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.tables import (
    STORED_TYPES,
    make_arrow_table,
    at,
    hour_partition_path,
    parquet_bytes,
    read_rows,
)

LAKE_PREFIX = "processed-data/"
NOON_PARTITION = LAKE_PREFIX + hour_partition_path(13, 12)


def decode_lake_files(data_dir: str, prefix: str) -> dict[str, pa.Table | None]:
    tables = {}
    for row in read_rows(data_dir, "lake_objects"):
        if row["object_key"].startswith(prefix) and row["object_key"].endswith(
            ".parquet"
        ):
            try:
                tables[row["object_key"]] = pq.read_table(io.BytesIO(row["file_bytes"]))
            except pa.ArrowInvalid:
                tables[row["object_key"]] = None
    return tables


def readable(data_dir: str, prefix: str) -> dict[str, pa.Table]:
    return {
        key: table
        for key, table in decode_lake_files(data_dir, prefix).items()
        if table is not None
    }


def parse_hour_partition(key: str) -> tuple:
    return tuple(map(int, re.findall(r"=(\d+)/", key))) or (None,) * 4


def expected_lake_rows(data_dir: str, prefix: str) -> list[tuple]:
    return [
        (key, *parse_hour_partition(key), *map(row.get, STORED_TYPES))
        for key, table in readable(data_dir, prefix).items()
        for row in table.to_pylist()
    ]


def hours(data_dir: str) -> list[tuple[tuple, int, list[dict]]]:
    """Return (partition values, readable file count, rows) for each non-empty hourly partition."""
    files_by_hour = defaultdict(list)
    for key, table in readable(data_dir, f"{LAKE_PREFIX}ingest_year=").items():
        files_by_hour[parse_hour_partition(key)].append(table.to_pylist())
    return [
        (hour, len(files), sum(files, []))
        for hour, files in files_by_hour.items()
        if any(files)
    ]


def count_non_null(rows: list[dict], column: str) -> int:
    return sum(row.get(column) is not None for row in rows)


def put_object(root: Path, key: str, content: bytes) -> None:
    (root / key).parent.mkdir(parents=True, exist_ok=True)
    (root / key).write_bytes(content)


def snapshot_files(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


@pytest.fixture(scope="module", params=["table", "folder"])
def bucket(request, spark, odd_dir, tmp_path_factory):
    table_bucket = TableBucket(load_table(spark, odd_dir, "lake_objects"))
    if request.param == "table":
        return table_bucket
    bucket_dir = str(tmp_path_factory.mktemp("bucket") / "with space")
    table_bucket.restore(bucket_dir)
    return FolderBucket(spark, bucket_dir)


def test_loaded_rows_match_arrow(spark, data_dir):
    assert_rows_equal(
        lake_files.lake_load_files(spark, data_dir),
        expected_lake_rows(data_dir, LAKE_PREFIX),
    )


def test_tolerant_scan_matches_arrow(spark, data_dir):
    assert_rows_equal(
        lake_files.parquet_tolerant_scan(spark, data_dir),
        expected_lake_rows(data_dir, ""),
    )


def test_unreadable_files_are_reported(spark, data_dir):
    expected = [
        (key,)
        for key, table in decode_lake_files(data_dir, LAKE_PREFIX).items()
        if table is None
    ]
    assert_rows_equal(
        lake_files.lake_unreadable_files(spark, data_dir).select("object_key"), expected
    )


def test_schema_report(spark, data_dir):
    tables = readable(data_dir, LAKE_PREFIX)
    modified_at = {
        row["object_key"]: row["modified_at"]
        for row in read_rows(data_dir, "lake_objects")
    }
    expected = []
    for name, arrow_type in STORED_TYPES.items():
        keys = [key for key, table in tables.items() if name in table.column_names]
        mtimes = [modified_at[key] for key in keys]
        row_count = sum(len(tables[key]) for key in keys)
        sql_type = str(arrow_type).replace("int64", "bigint")
        expected.append(
            (
                name,
                sql_type,
                len(keys),
                len(tables) - len(keys),
                row_count,
                min(mtimes),
                max(mtimes),
            )
        )
    assert_rows_equal(lake_files.lake_schema_report(spark, data_dir), expected)


def test_dashboard_metrics_match_pandas(spark, data_dir):
    combined = pa.concat_tables(
        readable(data_dir, NOON_PARTITION).values(), promote_options="default"
    )
    pdf = combined.to_pandas().replace([np.inf, -np.inf], np.nan)
    quartile_names = {"25%": "p25", "50%": "p50", "75%": "p75"}
    expected = [
        ("overview", "all", "rows", len(pdf)),
        ("overview", "all", "columns", pdf.shape[1]),
    ]
    for (metric, column), value in (
        pdf.describe().rename(index=quartile_names).stack().items()
    ):
        expected.append(("statistics", column, metric, value))
    for operator, signals in pdf["avg_signal_#0"].dropna().groupby(pdf.operator):
        expected.append(("bar", operator, "sum", signals.sum()))
        expected += [
            ("box", operator, new, signals.describe()[old])
            for old, new in quartile_names.items()
        ]
    expected = [(*keys, float(value)) for *keys, value in expected]
    assert_rows_equal(lake_files.dashboard_refresh(spark, data_dir), expected)


def test_dashboard_logs_when_prefix_has_no_data(spark, tmp_path, caplog):
    panels = refresh_dashboard(
        spark, str(tmp_path), "nothing", "x", "y", str(tmp_path / "out")
    )
    assert panels is None
    assert "no data under 'nothing'" in caplog.text


def test_catalog_crawl_counts_per_hourly_partition(spark, data_dir):
    columns = ("avg_signal_#0", "avg_precission_#1", "min_signal_#3")
    expected = [
        (*hour, len(rows), *(count_non_null(rows, column) for column in columns))
        for hour, _, rows in hours(data_dir)
    ]
    assert_rows_equal(lake_files.lake_catalog_crawl(spark, data_dir), expected)


def test_compaction_writes_one_file_per_hourly_partition(spark, data_dir):
    expected = []
    for hour, file_count, rows in hours(data_dir):
        status_count = sum(row.get("count_status_#2") or 0 for row in rows)
        expected.append(
            (
                *hour,
                file_count,
                1,
                len(rows),
                status_count,
                count_non_null(rows, "min_signal_#3"),
            )
        )
    assert_rows_equal(lake_files.lake_compact_files(spark, data_dir), expected)


def test_listing_includes_empty_and_corrupt_files(bucket, odd_dir):
    assert_matches_sql(
        list_files(bucket, "processed-data"), lake_files.LAKE_FILE_LISTING_SQL, odd_dir
    )


@pytest.mark.parametrize(
    ("prefix", "rows"),
    [
        (NOON_PARTITION.rstrip("/"), 100),
        (f"{NOON_PARTITION}narrow.parquet", 10),
        ("processed", 0),
    ],
)
def test_prefix_matches_only_whole_path_segments(bucket, prefix, rows):
    assert LakeFileInventory(bucket, prefix).rows().count() == rows


def test_schema_conflict_error_names_conflicting_files(spark, tmp_path):
    put_object(tmp_path, "a.parquet", parquet_bytes({"battery": [1]}))
    put_object(tmp_path, "b.parquet", parquet_bytes({"battery": ["low"]}))
    with pytest.raises(
        SchemaConflictError, match="bigint in a.parquet but string in b.parquet"
    ):
        LakeFileInventory(FolderBucket(spark, str(tmp_path))).rows()


def test_restore_rejects_path_traversal(spark, tmp_path):
    objects_df = spark.createDataFrame(
        make_arrow_table("lake_objects", [("../out", at("2025-05-13"), b"")])
    )
    with pytest.raises(Exception, match="leads out of"):
        TableBucket(objects_df).restore(str(tmp_path / "bucket"))
    assert not (tmp_path / "out").exists()


def test_catalog_refresh_adds_partitions_files_and_columns(spark, tmp_path):
    put_object(
        tmp_path,
        hour_partition_path(13, 9) + "a.parquet",
        parquet_bytes({"operator": ["A"]}),
    )
    with temporary_name(spark) as table_name:
        register_lake(spark, table_name, str(tmp_path))
        assert_rows_equal(spark.table(table_name), [("A", 2025, 5, 13, 9)])

        put_object(
            tmp_path,
            hour_partition_path(13, 9) + "b.parquet",
            parquet_bytes({"operator": ["B"]}),
        )
        put_object(
            tmp_path,
            hour_partition_path(14, 0) + "c.parquet",
            parquet_bytes({"cells": [3], "operator": ["C"]}),
        )
        files_before = snapshot_files(tmp_path)
        for _ in range(2):
            register_lake(spark, table_name, str(tmp_path))
            actual_df = spark.sql(
                f"SELECT operator, cells, ingest_day FROM {table_name}"
            )
            assert_rows_equal(
                actual_df, [("A", None, 13), ("B", None, 13), ("C", 3, 14)]
            )
        assert spark.sql(f"SHOW PARTITIONS {table_name}_files").count() == 2
    assert snapshot_files(tmp_path) == files_before


def test_compaction_is_idempotent_and_skips_files_with_corrupt_pages(spark, tmp_path):
    lake = tmp_path / "lake"
    target = tmp_path / "target"
    partition = hour_partition_path(13, 9)
    valid_bytes = parquet_bytes(
        {"count_status_#2": list(range(2000))}, row_group_size=1000
    )
    page_offset = (
        pq.read_metadata(io.BytesIO(valid_bytes))
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    put_object(
        lake,
        f"{partition}damaged.parquet",
        valid_bytes[:page_offset] + b"\xff" * 64 + valid_bytes[page_offset + 64 :],
    )
    for index in range(6):
        put_object(lake, f"{partition}{index}.parquet", valid_bytes)
    files_before = snapshot_files(lake)

    for prefix in ("", partition):
        compaction = compact_lake(
            spark, str(lake), prefix, str(target), file_bytes=3 * len(valid_bytes)
        )
        assert_rows_equal(
            compaction.rows.select("`count_status_#2`"), [(n,) for n in range(2000)] * 6
        )
        assert collect_tuples(compaction.unreadable.select("object_key")) == [
            (f"{partition}damaged.parquet",)
        ]
        assert 1 <= len(list((target / partition).glob("*.snappy.parquet"))) <= 2
    assert snapshot_files(lake) == files_before
    with pytest.raises(ValueError, match="another folder"):
        compact_lake(spark, str(lake), partition, str(lake))


def test_all_readers_skip_and_report_the_same_files(spark, tmp_path, capsys):
    lake = tmp_path / "the lake"
    partition = hour_partition_path(13, 9)
    valid_bytes = parquet_bytes(
        {"count_status_#2": list(range(2000))}, row_group_size=1000
    )
    page_offset = (
        pq.read_metadata(io.BytesIO(valid_bytes))
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    skipped = {f"{partition}{index}.parquet": b"cut short" for index in range(28)}
    skipped[f"{partition}a+b c.parquet"] = (
        valid_bytes[:page_offset] + b"\xff" * 64 + valid_bytes[page_offset + 64 :]
    )
    skipped[f"{partition}_hidden.parquet"] = valid_bytes
    for key, content in {**skipped, f"{partition}sound.parquet": valid_bytes}.items():
        put_object(lake, key, content)

    lake_df = read_lake(FolderBucket(spark, str(lake)), report=str(tmp_path / "report"))
    panels = refresh_dashboard(spark, str(lake), "", "x", "y", str(tmp_path / "panels"))
    assert lake_df.count() == panels.overview.first().row_count == 2000
    put_object(lake, "stray.parquet", parquet_bytes({"battery": ["low"]}))
    put_object(
        lake, f"{hour_partition_path(13, 10)}a.parquet", parquet_bytes({"battery": [1]})
    )
    assert (
        compact_lake(spark, str(lake), "", str(tmp_path / "compact")).rows.count()
        == 2001
    )
    with temporary_name(spark) as table_name:
        register_lake(spark, table_name, str(lake))
        assert len(spark.table(table_name).collect()) == 2001
        spark.table(table_name).where("ingest_hour = 10").explain("formatted")
        assert re.search(
            r"PartitionFilters: .*ingest_hour#\d+ = 10", capsys.readouterr().out
        )
    for report_path in ("report", "compact-unreadable", "panels/skipped_files"):
        report_df = spark.read.parquet(str(tmp_path / report_path)).select("object_key")
        assert_rows_equal(report_df, [(key,) for key in skipped])


def test_only_new_and_changed_files_are_inspected(spark, tmp_path):
    content = parquet_bytes({"operator": ["A"], "cells": [1]})
    path = tmp_path / "a.parquet"
    # Corrupt the file without changing its size or mtime to detect whether it is read again.
    for file_bytes, mtime, expected_skipped in [
        (content, 1, 0),
        (bytes(len(content)), 1, 0),
        (b"", 2, 1),
    ]:
        path.write_bytes(file_bytes)
        os.utime(path, (mtime, mtime))
        assert (
            LakeFileInventory(FolderBucket(spark, str(tmp_path))).skipped
            == expected_skipped
        )
    put_object(tmp_path, "b.parquet", content)
    with pytest.raises(ValueError, match="max_columns=1"):
        read_lake(FolderBucket(spark, str(tmp_path)), max_columns=1)


def test_single_file_dashboard_counts_string_column_values(spark, tmp_path):
    put_object(
        tmp_path,
        "one.parquet",
        parquet_bytes({"operator": ["A", "A"], "postal_code": ["1", "1"]}),
    )
    put_object(tmp_path, "other.parquet", parquet_bytes({"operator": ["B"]}))
    input_path = str(tmp_path / "one.parquet")
    output_path = str(tmp_path / "panels")
    panels = refresh_dashboard(
        spark, input_path, "", "operator", "postal_code", output_path
    )
    assert_rows_equal(panels.counts, [("A", "1", 2)])
    assert panels.bar.isEmpty() and panels.kpis is None
