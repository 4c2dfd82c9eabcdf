"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re
from types import SimpleNamespace

import pytest

from cellgauge.plans import lake_files, lake_rows, logs, readings, records
from cellgauge.workspace import get_shared_dir


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "scanned", "shuffles"),
    [
        (logs.kpi_avg_signal, "operator signal", 1),
        (logs.kpi_operator_join, "operator signal precission", 1),
        (logs.kpi_status_counts, "postal_code status", 1),
        (logs.distinct_values, "operator network activity", 1),
        (logs.operator_rank_by_area, "operator postal_code signal", 2),
        (logs.cast_measures, "log_id operator postal_code signal precission status", 0),
        (lake_rows.bar_totals, "postal_code avg_signal", 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plan_has_one_column_pruned_scan_and_expected_shuffles(
    plan_of, query, scanned, shuffles
):
    plan = plan_of(query)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == scanned.split()
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_time_region_and_prefix_filters_are_pushed_down(plan_of):
    plan = plan_of(readings.kpi_time_region_filter)
    assert "LessThan(measured_at" in plan and "StringStartsWith(postal_code,08)" in plan
    assert "StringStartsWith(object_key,processed-data/)" in plan_of(
        lake_files.lake_file_listing
    )


def test_payloads_are_parsed_once(plan_of):
    assert plan_of(records.batch_mean_bias).count("from_json(") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(logs.worst_outage_areas))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(mock_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
