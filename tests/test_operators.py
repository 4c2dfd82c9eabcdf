"""Test generic operators on small tables, including the code paths for large inputs."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, spark_partition_id

from cellgauge.operators import charts, joins, kpis, ordering, profile, quantiles
from cellgauge.operators.aggregate import SPARK_AGGREGATES, aggregate
from cellgauge.operators.cleaning import drop_null_rows
from cellgauge.plans import csv_exports, lake_rows, readings
from cellgauge.schema import RecordFieldMapping
from cellgauge.workspace import settings
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_tuples


def quantile(values: np.ndarray, probability: float) -> float:
    ordered = np.sort(values)
    position = Fraction(str(probability)) * (len(values) - 1)
    lower = Fraction(ordered[math.floor(position)])
    upper = Fraction(ordered[math.ceil(position)])
    return float(lower + (upper - lower) * (position % 1))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower thresholds so a few hundred rows count as too large for one task or a broadcast."""
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(quantiles, "SMALL_GROUP", 100)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 100)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_row_numbers_for_skewed_key_are_consecutive_across_partitions(
    spark, as_if_huge, kind
):
    rng = random.Random(1)
    numbers = [
        -(2**63),
        2**63 - 1,
        *range(2**62, 2**62 + 50),
        *rng.sample(range(10**9), 300),
    ]
    sort_keys = (
        numbers
        if kind == "bigint"
        else ["", *(rng.choice("aéＡ😀") + str(n) for n in numbers)]
    )
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), sort_key) for sort_key in sort_keys
    ]
    counts, expected = defaultdict(int), []
    for key, sort_key in sorted(rows, key=lambda row: row[1]):
        counts[key] += 1
        expected.append((key, sort_key, counts[key]))
    df = spark.createDataFrame(rows, f"key string, id {kind}")
    assert_rows_equal(ordering.with_row_number(df, ["key"], "id", "position"), expected)


def test_strings_with_long_common_prefix_are_distributed_across_partitions(
    spark, as_if_huge
):
    keys_df = spark.range(2000).select(
        format_string("folder/" * 20 + "%04d", "id").alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.with_row_number(keys_df, [], "key", "position")
        rows = collect_tuples(numbered_df.withColumn("task", spark_partition_id()))
    assert [position for _, position, _ in sorted(rows)] == list(range(1, 2001))
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 800


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN NULL ELSE id % 7 END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one"), (9, "unused")], "key long, name string"
    )
    expected = collect_tuples(joins.null_safe_join(df, lookup_df, ["key"], how))
    assert_rows_equal(joins.LookupTable(lookup_df, ["key"]).attach(df, how), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (csv_exports.record_partition_key, csv_exports.RECORD_PARTITION_KEY_SQL),
        (lake_rows.box_statistics, lake_rows.BOX_STATISTICS_SQL),
        (lake_rows.column_statistics, lake_rows.COLUMN_STATISTICS_SQL),
        (lake_rows.lake_operator_charts, lake_rows.LAKE_OPERATOR_CHARTS_SQL),
        (readings.signal_anomalies, readings.SIGNAL_ANOMALIES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_large_input_code_paths_match_reference_sql(
    spark, odd_dir, as_if_huge, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(3000).selectExpr("id", "id < 2500 AS key")
    expected = [(n, True, n + 1) for n in range(1200)] + [
        (2500 + n, False, n + 1) for n in range(500)
    ]
    assert_rows_equal(
        ordering.top_n_per_group(df, ["key"], [col("id")], 1200, "rank"), expected
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_quantiles_match_exact_arithmetic(spark, request, sliced):
    if sliced:
        request.getfixturevalue("as_if_huge")
    rng = np.random.default_rng(2)
    groups = {
        "one": np.array([4.0]),
        "few": rng.lognormal(0, 3, 501),
        "medium": rng.normal(0, 1, 2000),
        "just bracketed": rng.normal(0, 1, 20_001),
        "ties": rng.integers(0, 3, 30_000).astype(float),
        "split at the median": np.repeat([-1e9, 1e9], 15_000)
        + rng.normal(0, 1, 30_000),
        "sorted": np.sort(rng.lognormal(0, 3, 150_001)),
    }
    keys = np.repeat(list(groups), [len(values) for values in groups.values()])
    df = spark.createDataFrame(
        pa.table({"key": keys, "value": np.concatenate([*groups.values()])})
    )
    probabilities = {
        "greatest": 1.0,
        "least": 0.0,
        "median": 0.5,
        "next to it": 0.501,
        "high": 0.9,
    }
    expected = [
        (key, len(v), *(quantile(v, p) for p in probabilities.values()))
        for key, v in groups.items()
    ]
    assert_rows_equal(quantiles.exact_quantiles(df, ["key"], probabilities), expected)


def test_box_statistics_and_bar_totals_handle_special_column_names(spark):
    df = spark.createDataFrame([("a", y) for y in (1, 2, 3, 10)], ["value", "y.#0"])
    assert_rows_equal(
        charts.box_statistics(df, "value", "y.#0"),
        [("a", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)],
    )
    assert_rows_equal(charts.bar_totals(df, "value", "y.#0"), [("a", 16.0, 16.0, None)])


def test_aggregates_are_named_by_function_column_and_position(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3)], "key string, `n.b` int")
    result = aggregate(
        df, ["key"], [("n.b", "avg"), ("n.b", "sum_distinct")], naming="indexed"
    )
    assert result.columns == ["key", "avg_n.b_#0", "sum_distinct_n.b_#1"]
    assert_rows_equal(result, [("a", 2.0, 4)])
    assert all(hasattr(F, name) for name in SPARK_AGGREGATES)


def test_median_and_mode_with_and_without_grouping_keys(spark):
    rows = [
        (None, 1),
        (None, 4),
        (None, 4),
        (None, 9),
        ("tie", 8),
        ("tie", 2),
        ("none", None),
    ]
    df = spark.createDataFrame(rows, ["value", "n"])
    aggregations = [("n", "median"), ("n", "mode")]
    expected = [(None, 4.0, 4), ("tie", 5.0, 2), ("none", None, None)]
    assert_rows_equal(aggregate(df, ["value"], aggregations), expected)
    assert_rows_equal(aggregate(df, [], [*aggregations, ("*", "count")]), [(4.0, 4, 7)])


@pytest.mark.parametrize("name", ["averige", "upper", "collect_list"])
def test_rejects_unknown_aggregates(spark, name):
    with pytest.raises(ValueError, match="unknown aggregate"):
        aggregate(spark.range(1), [], [("id", name)])


@pytest.mark.parametrize(
    ("options", "kept"),
    [({}, [3, 4]), ({"how": "any"}, [4]), ({"extended": False}, [2, 3, 4])],
)
def test_drop_null_rows_respects_options(spark, options, kept):
    rows = [
        (1, None, None, None),
        (2, "", [], {}),
        (3, " ", None, {}),
        (4, "x", [0], {"k": 0}),
    ]
    df = spark.createDataFrame(
        rows, "id int, text string, list array<int>, map map<string,int>"
    )
    cleaned_df = drop_null_rows(df, ["text", "list", "map"], **options)
    assert sorted(row.id for row in cleaned_df.collect()) == kept


def test_kpis_support_custom_field_mapping(spark):
    df = spark.createDataFrame(
        [("A", "1", -70, "4", "up"), ("A", "1", -80, "", None)], list("opsgn")
    )
    field_mapping = RecordFieldMapping(
        signal="s", precision="g", status="n", operator="o", postal_code="p"
    )
    assert_rows_equal(kpis.area_kpis(df, field_mapping), [("A", "1", -75.0, 4.0, 1)])
    assert_rows_equal(
        kpis.status_counts(df, field_mapping), [("1", "up", 1), ("1", None, 1)]
    )


def test_schema_report_lists_columns_in_order(spark):
    df = spark.sql("SELECT 'a' AS name, array(1D) AS levels")
    assert_rows_equal(
        profile.schema_report(df),
        [(1, "name", "string"), (2, "levels", "array<double>")],
    )
