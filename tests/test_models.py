"""Test the signal models using brute-force references, holdout data and injected incidents."""

import itertools
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cellgauge.models import baselines
from cellgauge.models.clusters import FEATURES, cluster_areas
from cellgauge.models.disconnect_risk import score_later_readings
from cellgauge.models.incidents import find_incidents
from cellgauge.plans import readings
from cellgauge.schema import AREA_KEYS
from cellgauge.workspace import materialize
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    collect_tuples,
)
from tests.tables import make_arrow_table, at

TRAIN_CUTOFF = at("2025-05-26 00:00")


def load_deduplicated_readings(data_dir: str, *required_columns: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/network_metrics.parquet")
    return pdf.drop_duplicates("reading_id").dropna(subset=list(required_columns))


def make_readings_df(spark, rows):
    """Build readings from (timestamp, operator, postal code, signal, precision, status) rows."""
    rows_with_ids = [
        (reading_id, ts, ts, *rest) for reading_id, (ts, *rest) in enumerate(rows)
    ]
    return spark.createDataFrame(make_arrow_table("network_metrics", rows_with_ids))


def expected_clipped_baseline(data_dir: str) -> list[tuple]:
    expected = []
    for keys, group in load_deduplicated_readings(data_dir, "signal_strength").groupby(
        list(AREA_KEYS)
    ):
        inliers = group.signal_strength.to_numpy()
        while len(inliers) > 1:
            is_inlier = abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
        stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
        expected.append((*keys, len(group), len(inliers), inliers.mean(), stddev))
    return expected


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_clipped_baselines(spark, data_dir):
    assert_rows_equal(
        readings.signal_clipped_baseline(spark, data_dir),
        expected_clipped_baseline(data_dir),
    )


def test_clipped_baselines_when_areas_exceed_levels_per_row(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(baselines, "LEVELS_PER_ROW", 15)
    assert_rows_equal(
        readings.signal_clipped_baseline(spark, odd_dir),
        expected_clipped_baseline(odd_dir),
    )


def test_area_adjustment(spark, data_dir):
    pdf = load_deduplicated_readings(data_dir, *AREA_KEYS, "signal_strength").assign(
        effect=0.0
    )
    signal = pdf.signal_strength
    for _ in range(10):
        pdf["level"] = (signal - pdf.effect).groupby(pdf.operator).transform("mean")
        pdf["effect"] = (signal - pdf.level).groupby(pdf.postal_code).transform("mean")
    expected = [
        (operator, len(group), group.signal_strength.mean(), group.level.iloc[0])
        for operator, group in pdf.groupby("operator")
    ]
    assert_rows_equal(readings.area_adjusted_operator_signal(spark, data_dir), expected)


def test_forecast_matches_least_squares(spark, data_dir):
    def build_design_matrix(hours: np.ndarray) -> np.ndarray:
        angles = 2 * np.pi * hours / 24
        return np.column_stack(
            [np.ones(len(hours)), hours, np.sin(angles), np.cos(angles)]
        )

    pdf = load_deduplicated_readings(
        data_dir, "operator", "measured_at", "signal_strength"
    )
    origin = at("2025-05-05")
    pdf["hour"] = (pdf.measured_at - origin) // pd.Timedelta(hours=1)
    forecast_hours = pdf.hour.max() + np.arange(1, 25)
    expected = []
    for operator, group in pdf.groupby("operator"):
        hourly_means = group.groupby("hour").signal_strength.mean()
        if len(hourly_means) >= 25 and len(set(hourly_means.index % 24)) >= 3:
            weights = np.linalg.lstsq(
                build_design_matrix(hourly_means.index.to_numpy()),
                hourly_means.to_numpy(),
            )[0]
            for hour, signal in zip(
                forecast_hours, build_design_matrix(forecast_hours) @ weights
            ):
                expected.append(
                    (
                        operator,
                        origin + timedelta(hours=int(hour)),
                        len(hourly_means),
                        signal,
                    )
                )
    assert expected
    assert_rows_equal(readings.signal_forecast(spark, data_dir), expected)


def test_clustering_converges_with_low_inertia(spark, data_dir):
    result = readings.area_quality_clusters(spark, data_dir)
    assert_matches_sql(result.drop("cluster_id"), readings.AREA_FEATURES_SQL, data_dir)
    pdf = pd.DataFrame(collect_dicts(result))
    points = ((pdf[FEATURES] - pdf[FEATURES].mean()) / pdf[FEATURES].std()).to_numpy()
    labels = pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == labels).mean() >= 0.95
    assert within_cluster_sum_of_squares(points, labels) <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("signals", [[-70], [-70, -70, -90]])
def test_fewer_distinct_points_than_clusters(spark, signals):
    rows = [
        (TRAIN_CUTOFF, "A", f"0800{n}", signal, 5.0, "Connected")
        for n, signal in enumerate(signals)
    ]
    actual = (
        cluster_areas(make_readings_df(spark, rows * 5))
        .select("avg_signal", "cluster_id")
        .collect()
    )
    assert len(actual) == len(signals)
    assert (
        len(set(actual)) == len({row.cluster_id for row in actual}) == len(set(signals))
    )


def test_risk_model_auc_and_brier_score_on_holdout(spark, sample_dir):
    pdf = load_deduplicated_readings(
        sample_dir, "measured_at", "signal_strength", "network_status"
    )
    status = pdf.network_status.str.strip(" ").str.lower()
    pdf = pdf.assign(down=status == "disconnected")[status != ""]
    scored = pd.DataFrame(
        collect_dicts(readings.disconnect_risk_model(spark, sample_dir))
    )
    holdout = pdf[pdf.measured_at >= TRAIN_CUTOFF].merge(
        scored, how="outer", validate="1:1"
    )
    assert (holdout.down == holdout.disconnected).all()
    assert holdout.risk.between(0, 1).all()
    baseline_auc = roc_auc(-holdout.signal_strength, holdout.down)
    assert roc_auc(holdout.risk, holdout.down) >= baseline_auc - 0.01
    base_rate = pdf[pdf.measured_at < TRAIN_CUTOFF].down.mean()
    assert ((holdout.risk - holdout.down) ** 2).mean() < 0.8 * (
        (base_rate - holdout.down) ** 2
    ).mean()


def test_risk_model_does_not_train_on_holdout(spark):
    train_rows = [(TRAIN_CUTOFF - timedelta(1), "A", "08001", -70, 1.0, "Connected")]
    holdout_rows = [
        (TRAIN_CUTOFF, None, None, -120, None, "Disconnected"),
        (TRAIN_CUTOFF, "A", "08001", -70, 1.0, " "),
    ]
    assert_rows_equal(
        score_later_readings(
            make_readings_df(spark, train_rows + holdout_rows), TRAIN_CUTOFF
        ),
        [(1, True, 0.0)],
    )


def test_detects_injected_incidents_but_not_low_baselines_or_daily_seasonality(spark):
    rng = np.random.default_rng(4)
    start = at("2025-05-05")
    area_baselines = {"08001": -70, "08002": -105, "28001": -80}
    injected = [("A", ("08001", "08002"), 2000, 2120), ("B", ("28001",), 7150, 7250)]
    rows = []
    for operator, code, minute in itertools.product(
        "AB", area_baselines, range(0, 7 * 1440, 10)
    ):
        signal = (
            area_baselines[code]
            + 8 * np.sin(2 * np.pi * minute / 1440)
            + rng.normal(0, 3)
        )
        if any(
            operator == op and code in codes and first <= minute <= last
            for op, codes, first, last in injected
        ):
            signal -= 28
        rows.append(
            (
                start + timedelta(minutes=minute),
                operator,
                code,
                max(round(signal), -140),
                5.0,
                None,
            )
        )
    incidents_df = find_incidents(make_readings_df(spark, rows))
    summary_df = incidents_df.select(
        "operator",
        "region",
        "started_at",
        "duration_minutes",
        "postal_codes",
        "signal_drop",
    )
    incidents = collect_tuples(summary_df)
    expected = [
        (
            operator,
            codes[0][:2],
            start + timedelta(minutes=first),
            float(last - first),
            len(codes),
        )
        for operator, codes, first, last in injected
    ]
    assert_rows_equal([row[:-1] for row in incidents], expected)
    assert [row[-1] for row in incidents] == pytest.approx([28, 28], abs=3)


def test_signal_based_incidents_have_elevated_disconnect_rate(spark, sample_dir):
    incidents = pd.DataFrame(
        collect_dicts(readings.signal_incident_model(spark, sample_dir))
    )
    base_rate = (
        load_deduplicated_readings(sample_dir).network_status == "Disconnected"
    ).mean()
    assert len(incidents) >= 10
    assert (
        np.average(incidents.disconnected_share, weights=incidents.readings)
        > 4 * base_rate
    )


def make_noisy_week(spark, num_readings: int, drop: int = 0):
    """Generate a week of noisy readings in 200 areas for one operator with two spellings.

    Signal strength is reduced by ``drop`` from 10:00 to 14:00 UTC on 8 May.
    """
    rng = np.random.default_rng(num_readings)
    seconds = rng.integers(0, 7 * 86400, num_readings)
    areas = rng.integers(0, 200, num_readings)
    in_incident = (seconds >= 82 * 3600) & (seconds < 86 * 3600)
    signal = (
        -80
        + rng.normal(0, 4, 200)[areas]
        + rng.normal(0, 5, num_readings)
        - drop * in_incident
    )
    columns = {
        "reading_id": np.arange(num_readings),
        "measured_at": pd.Timestamp("2025-05-05", tz="UTC")
        + pd.to_timedelta(seconds, "s"),
        "operator": rng.choice(["Acme", "Acme", " ACME"], num_readings),
        "postal_code": [f"08{area:03}" for area in areas],
        "signal_strength": signal.round().astype(int),
        "network_status": ["Connected"] * num_readings,
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.mark.parametrize("count", [3_000, 300_000])
def test_noise_produces_no_incidents_regardless_of_sample_size(spark, count):
    assert find_incidents(make_noisy_week(spark, count)).collect() == []


def test_small_regional_signal_drop_is_detected_as_one_incident(spark):
    (incident,) = collect_dicts(find_incidents(make_noisy_week(spark, 60_000, drop=8)))
    assert (incident["operator"], incident["region"]) == ("Acme", "08")
    assert incident["duration_minutes"] == pytest.approx(240, abs=5)
    assert incident["signal_drop"] == pytest.approx(8, abs=0.5)
    assert incident["postal_codes"] >= 195
