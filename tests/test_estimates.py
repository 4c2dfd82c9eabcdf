"""Test sketches, sampling and bootstrap intervals against exact results."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cellgauge.operators import sketches
from cellgauge.operators.bootstrap import bootstrap_intervals
from cellgauge.operators.charts import sample_per_operator
from cellgauge.plans import lake_rows, logs, readings
from cellgauge.schema import INGEST_DAY, LOG_FIELDS
from cellgauge.sources.tables import load_table
from tests.comparison import assert_rows_equal, collect_tuples
from tests.tables import read_rows


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def finite_values(data_dir: str, measure: str) -> dict[str | None, list[float]]:
    groups = defaultdict(list)
    for row in read_rows(data_dir, "kpi_lake"):
        if row[measure] is not None and math.isfinite(row[measure]):
            groups[row["operator"]].append(row[measure])
    return groups


def assert_interval(
    values: list[float], count: int, mean: float, low: float, high: float
) -> None:
    rng = np.random.default_rng(11)
    means = [
        rng.choice(values, len(values)).mean() for values in [np.array(values)] * 8000
    ]
    bounds = (
        np.quantile(means, [0.005, 0.06, 0.94, 0.995]) + np.array([-1, 1, -1, 1]) * 1e-9
    )
    assert (count, mean) == (len(values), pytest.approx(np.mean(values)))
    assert bounds[0] <= low <= bounds[1]
    assert bounds[2] <= high <= bounds[3]


def ks_statistic(sample: list, population: list) -> float:
    def empirical_cdf(values: list) -> np.ndarray:
        non_null = sorted(value for value in values if value is not None)
        return np.searchsorted(
            non_null, sorted(set(population) - {None}), "right"
        ) / len(values)

    return np.abs(empirical_cdf(sample) - empirical_cdf(population)).max(initial=0)


def test_field_cardinalities(spark, data_dir):
    rows = read_rows(data_dir, "mobile_logs")
    estimates = dict(logs.approx_distinct_counts(spark, data_dir).collect())
    assert set(estimates) == set(LOG_FIELDS)
    for name, estimate in estimates.items():
        assert_near(
            estimate,
            len({None if row[name] == "empty_values" else row[name] for row in rows}),
        )


def test_approx_distinct_count_at_high_cardinality(spark):
    assert_near(
        sketches.approx_distinct_counts(spark.range(500_000), ["id"]).first()[1],
        500_000,
    )


def test_approx_quartile_rank_error_is_within_one_percent(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(lake_rows.approx_box_quartiles(spark, data_dir))
    }
    for measure in ("avg_signal", "avg_precission"):
        for operator, values in finite_values(data_dir, measure).items():
            values.sort()
            count, minimum, *quartiles, maximum = actual.pop((operator, measure))
            assert (count, minimum, maximum) == (len(values), values[0], values[-1])
            for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
                min_rank = math.floor((p - 0.01) * count)
                max_rank = math.ceil((p + 0.01) * count) + 1
                assert (
                    values[max(min_rank, 1) - 1]
                    <= estimate
                    <= values[min(max_rank, count) - 1]
                )
    assert not actual


def test_area_reach_per_day_month_and_overall(spark, data_dir):
    postal_codes = defaultdict(list)
    for row in read_rows(data_dir, "kpi_lake"):
        if row["operator"] is not None and row["postal_code"] is not None:
            year, month, day = (row[name] for name in INGEST_DAY)
            for period in [
                ("day", year, month, day),
                ("month", year, month, None),
                ("all", None, None, None),
            ]:
                postal_codes[(row["operator"], *period)].append(row["postal_code"])
    actual = {
        row[:5]: row[5:]
        for row in collect_tuples(lake_rows.approx_area_reach(spark, data_dir))
    }
    assert actual.keys() == postal_codes.keys()
    for key, (count, estimate) in actual.items():
        assert count == len(postal_codes[key])
        assert_near(estimate, len(set(postal_codes[key])))


def test_bootstrap_mean_intervals_per_operator(spark, data_dir):
    groups = finite_values(data_dir, "avg_precission")
    actual = collect_tuples(lake_rows.bootstrap_mean_intervals(spark, data_dir))
    assert {row[0] for row in actual} == {
        k for k, v in groups.items() if k is not None and len(v) >= 30
    }
    for operator, *stats in actual:
        assert_interval(groups[operator], *stats)


def test_bootstrap_handles_skewed_distributions_and_is_deterministic(spark):
    rng = np.random.default_rng(5)
    groups = {
        "constant": [2.5] * 40,
        "one spike": [0.0] * 29 + [1.0],
        "outlier": [*rng.lognormal(2, 1, 2000), 1e7],
        "narrow": list(1e6 + rng.pareto(1.1, 3000) * 1e-3),
    }
    table = pa.Table.from_pylist(
        [{"x": key, "y": value} for key in groups for value in groups[key]]
    )
    df = spark.createDataFrame(table)
    actual = collect_tuples(bootstrap_intervals(df, "x", "y"))
    assert len(actual) == len(groups)
    for key, *stats in actual:
        assert_interval(groups[key], *stats)
    assert_rows_equal(bootstrap_intervals(df.repartition(3), "x", "y"), actual)


def test_samples_are_representative_and_independent_of_partitioning(spark, data_dir):
    population = defaultdict(dict)
    sample = defaultdict(dict)
    for row in read_rows(data_dir, "network_metrics"):
        population[row["operator"]][row["reading_id"]] = row["signal_strength"]
    sampled_rows = collect_tuples(readings.chart_sample_per_operator(spark, data_dir))
    for reading_id, operator, _, signal, _ in sampled_rows:
        sample[operator][reading_id] = signal
    assert len(sampled_rows) == sum(
        min(500, len(group)) for group in population.values()
    )
    for operator, group in population.items():
        assert sample[operator].items() <= group.items()
        assert len(sample[operator]) == min(500, len(group))
        assert ks_statistic([*sample[operator]], [*group]) <= 0.12
        assert ks_statistic([*sample[operator].values()], [*group.values()]) <= 0.12
    assert_rows_equal(
        sample_per_operator(
            load_table(spark, data_dir, "network_metrics").repartition(3)
        ),
        sampled_rows,
    )
