"""Tests for CSV ingestion and record publishing, verified by decoding the published payloads."""

import csv
import json
from collections import defaultdict
from pathlib import Path

import pytest

from cellgauge.jobs.log_reports import profile_logs, report_kpis, validate_logs
from cellgauge.jobs.producer import add_partition_keys, publish_csv, publish_rows
from cellgauge.plans import csv_exports, logs
from cellgauge.schema import LOG_FIELDS
from cellgauge.sources.csv_logs import read_lines, read_logs
from cellgauge.sources.record_stream import (
    PublishError,
    read_records,
    with_key_position,
)
from cellgauge.sources.tables import load_table
from cellgauge.workspace import settings
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.tables import read_rows


@pytest.fixture
def exports(tmp_path) -> str:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        '\ufeffoperator,postal_code,signal,status\r\nA,08001,-70,up\r\n\r\n"",NA,empty_values,\r\n'
    )
    (export_dir / "b.csv").write_text(
        "signal,precission,operator,signal\n0,4,A,-80\n0,2,,n/a"
    )
    (export_dir / "c.csv").write_text("operator\n")
    return str(export_dir)


def test_published_csv_records_match_stdlib_csv_reader(spark, data_dir):
    lines_by_file = defaultdict(list)
    for row in sorted(read_rows(data_dir, "csv_lines"), key=lambda row: row["line_id"]):
        lines_by_file[row["file_id"]].append(row["line_text"])
    expected = {}
    for file_id, lines in lines_by_file.items():
        header, *records = (
            next(csv.reader([line])) for line in lines if line.strip(" ")
        )
        for row_number, fields in enumerate(records, 1):
            expected[file_id, str(row_number)] = dict(
                zip(header, fields + [None] * len(header))
            )

    published = collect_dicts(csv_exports.csv_to_stream_records(spark, data_dir))
    assert len(published) == len(expected)
    for row in published:
        expected_payload = expected.pop((row["file_id"], row["record_key"]))
        assert json.loads(row["payload"]) == expected_payload
        assert [row[name] for name in LOG_FIELDS] == [
            expected_payload.get(name) for name in LOG_FIELDS
        ]


def test_keyed_records_preserve_shard_order_and_fields(spark, data_dir):
    # Disable partition coalescing so the hot key spans several tasks, as it would in a large table.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_dicts(logs.publish_keyed_records(spark, data_dir))
    published_by_id = {row["log_id"]: row for row in rows}
    source_rows = sorted(
        read_rows(data_dir, "mobile_logs"), key=lambda row: row["log_id"]
    )
    assert len(rows) == len(source_rows)
    shard_by_key, key_counts = {}, defaultdict(int)
    for source_row in source_rows:
        record = published_by_id[source_row.pop("log_id")]
        key = "None" if source_row["postal_code"] is None else source_row["postal_code"]
        key_counts[key] += 1
        assert (record["record_key"], record["key_position"]) == (key, key_counts[key])
        assert (
            record["shard"] == shard_by_key.setdefault(key, record["shard"]) in range(8)
        )
        assert json.loads(record["payload"]) == source_row


def test_json_encoding_round_trips(spark, odd_dir):
    decoded = {
        key: json.loads(payload)
        for key, payload in collect_tuples(logs.json_encode_records(spark, odd_dir))
    }
    assert decoded == {
        row.pop("log_id"): row for row in read_rows(odd_dir, "mobile_logs")
    }


def test_second_publish_appends_to_stream_in_order(spark, tmp_path):
    stream_path = str(tmp_path / "stream")
    for start_id in (0, 3):
        df = spark.range(start_id, start_id + 3).selectExpr("id", "'k' AS key")
        publish_rows(df, stream_path, "key", shards=2, order_by="id", fields=["id"])
    actual_df = with_key_position(read_records(spark, stream_path)).select(
        "payload", "key_position"
    )
    assert_rows_equal(actual_df, [(f'{{"id":"{n}"}}', n + 1) for n in range(6)])


def test_failed_write_raises_and_publishes_nothing(spark, tmp_path):
    stream_path = str(tmp_path / "stream")
    df = spark.range(5).selectExpr("id", "1 / (id - 4) AS key")
    with pytest.raises(PublishError, match="publishing to"):
        publish_rows(df, stream_path, "key", shards=2, order_by="id", fields=["id"])
    assert not list(tmp_path.rglob("*.parquet"))


def test_each_file_is_parsed_with_its_own_header(spark, exports):
    columns = ["operator", "postal_code", "signal"]
    assert_rows_equal(
        read_logs(spark, exports, columns, null_marker="NA").select(columns),
        [
            ("A", "08001", "-70"),
            ("", None, "empty_values"),
            ("A", None, "-80"),
            (None, None, "n/a"),
        ],
    )


def test_partition_key_falls_back_to_row_number(spark, exports, tmp_path):
    publish_csv(
        spark, exports, str(tmp_path / "stream"), key_column="postal_code", shards=3
    )
    keys_df = read_records(spark, str(tmp_path / "stream")).select("partition_key")
    assert_rows_equal(keys_df, [("08001",), ("NA",), ("1",), ("2",)])


def test_row_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(1, 2001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        publish_csv(spark, str(tmp_path / "long.csv"), str(tmp_path / "stream"))
    records_df = read_records(spark, str(tmp_path / "stream")).select(
        "partition_key", "payload"
    )
    assert_rows_equal(records_df, [(str(n), f'{{"n":"{n}"}}') for n in range(1, 2001)])


def test_kpi_report_writes_all_four_tables(spark, exports, tmp_path):
    report = report_kpis(spark, exports, str(tmp_path / "report"))
    assert_rows_equal(report["avg_signal"], [("A", -75.0), ("", None), (None, None)])
    assert_rows_equal(report["avg_precision"], [("A", 4.0), ("", None), (None, 2.0)])
    assert_rows_equal(
        report["status_counts"], [("08001", "up", 1), ("NA", None, 1), (None, None, 2)]
    )
    assert_rows_equal(report["operator_kpis"], [("A", -75.0, 4.0), ("", None, None)])
    assert {path.name for path in Path(tmp_path / "report").iterdir()} == set(report)


def test_profile_returns_schema_preview_and_categories(spark, exports, tmp_path):
    report = profile_logs(spark, exports, str(tmp_path / "report"))
    assert_rows_equal(
        report["schema"], [(n, name, "string") for n, name in enumerate(LOG_FIELDS, 1)]
    )
    assert report["preview"].count() == 4
    operator_counts = [("operator", "A", 2), ("operator", "", 1), ("operator", None, 1)]
    assert_rows_equal(
        report["categories"],
        [*operator_counts, ("network", None, 4), ("activity", None, 4)],
    )


def test_every_row_is_either_accepted_or_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    logs_df = load_table(spark, odd_dir, "mobile_logs")
    quarantine_df = validate_logs(
        logs_df, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    )
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert dict(accepted_df.dtypes)["signal"] == "double"
    assert 0 < accepted_df.count() == logs_df.count() - quarantine_df.count()
    assert_rows_equal(
        quarantine_df.drop("reasons"),
        collect_tuples(logs_df.join(accepted_df, "log_id", "left_anti")),
    )


def test_row_numbering_preserves_splits_without_staging_or_shuffle(
    spark, tmp_path, capsys
):
    (tmp_path / "long.csv").write_text(
        "\n" * 3000 + "n\n" + "\n\n".join(map(str, range(1, 2001)))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = add_partition_keys(read_lines(spark, str(tmp_path)))
    numbered_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("parquet", "hashpartitioning", "Sort"))
    assert_rows_equal(
        numbered_df.select("row_number", "line_text"),
        [(n, str(n)) for n in range(1, 2001)],
    )
