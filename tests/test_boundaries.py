"""Boundary tests for each report, using synthetic rows and hand-computed expected results."""

from datetime import timedelta

import pytest

from cellgauge.plans import lake_rows, logs, readings, records
from cellgauge.schema import LOG_FIELDS
from tests.comparison import assert_rows_equal
from tests.tables import at, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_log_rows(field_names: str, rows: list[tuple]) -> list[tuple]:
    """Build log rows with the named fields populated and all other log fields null."""
    row_dicts = [dict(zip(field_names.split(), row)) for row in rows]
    return [(n, *map(fields.get, LOG_FIELDS)) for n, fields in enumerate(row_dicts)]


def make_reading_rows(rows: list[tuple]) -> list[tuple]:
    """Build reading rows from (event time, operator, postal code, signal) tuples."""
    return [
        (n, time, at("2025-06-01"), *rest, None, None)
        for n, (time, *rest) in enumerate(rows)
    ]


def test_rolling_average_spans_24_clock_hours_and_counts_each_reading_once(run):
    first_hour, last_hour, next_day = (
        at("2025-05-01") + timedelta(hours=n) for n in (0, 23, 24)
    )
    rows = make_reading_rows(
        [
            (first_hour, None, "1", -60),
            (at("2025-05-01 00:59:59.999999"), None, "2", -80),
            (last_hour, None, "1", -100),
            (next_day, None, "1", -90),
            (next_day, None, "1", None),
            (None, None, "1", -1),
            (next_day, "A", "1", -50),
        ]
    )
    assert_rows_equal(
        run(readings.signal_hourly_trend, network_metrics=rows + rows[:1]),
        [
            (None, first_hour, 2, -70.0, -70.0, None),
            (None, last_hour, 1, -100.0, -80.0, None),
            (None, next_day, 1, -90.0, -95.0, -70.0),
            ("A", next_day, 1, -50.0, -50.0, None),
        ],
    )


def test_record_and_byte_throughput_can_peak_in_different_seconds(run):
    arrivals = [
        ("09:00:00", ""),
        ("09:00:00.999999", "x"),
        ("09:01:39.999999", "€€€"),
        ("09:01:40", "x"),
        ("10:00:00", "{"),
    ]
    rows = [
        (n, "é", at(f"2025-05-13 {time}"), payload)
        for n, (time, payload) in enumerate(arrivals)
    ]
    assert_rows_equal(
        run(records.ingest_throughput, stream_records=rows),
        [
            (at("2025-05-13 09:00"), 4, 19, 2, 11, 3, 34),
            (at("2025-05-13 10:00"), 1, 3, 1, 3, 1, 35),
        ],
    )


def test_missing_hours_span_leap_day_and_ignore_invalid_partitions(run):
    valid_hours = [
        (2024, 2, 28, 22),
        (2024, 3, 1, 1),
        (2024, 3, 1, 1),
        (2024, 3, 1, 2),
        (2024, 3, 1, 4),
    ]
    invalid_hours = [
        (2024, 2, 30, 0),
        (2024, 2, 29, 24),
        (2024, 3, 1, -1),
        (0, 1, 1, 0),
    ]
    rows = [
        (n, *hour, "A", "1", None, None, 0)
        for n, hour in enumerate(valid_hours + invalid_hours)
    ]
    assert_rows_equal(
        run(lake_rows.lake_missing_hours, kpi_lake=rows),
        [
            (at("2024-02-28 23:00"), at("2024-03-01 01:00"), 26),
            (at("2024-03-01 03:00"), at("2024-03-01 04:00"), 1),
        ],
    )


def test_operators_tied_to_six_decimals_share_a_rank(run):
    rows = [
        ("A", "1", "-60"),
        ("A", "1", " -8e1 "),
        ("a", "1", "-70.0000004"),
        ("B", "1", "-90"),
    ]
    rows += [
        ("B", "1", "NaN"),
        ("", "1", "-1"),
        ("empty_values", "1", "-1"),
        ("B", None, "-1"),
    ]
    area_avg = -75.0000001
    assert_rows_equal(
        run(
            logs.operator_rank_by_area,
            mobile_logs=make_log_rows("operator postal_code signal", rows),
        ),
        [
            ("1", "A", 2, -70.0, area_avg, 1),
            ("1", "a", 1, -70.0000004, area_avg, 1),
            ("1", "B", 1, -90.0, area_avg, 3),
        ],
    )


def test_outage_areas_require_ten_rows_and_break_ties_by_row_count_then_postal_code(
    run,
):
    def make_area_rows(operator, code, num_disconnected, num_connected):
        return [(operator, code, " DISCONNECTED ")] * num_disconnected + [
            (operator, code, "Connected")
        ] * num_connected

    rows = [
        row for n in range(11) for row in make_area_rows("A", str(n), 1, 9)
    ] + make_area_rows("A", "large", 2, 18)
    rows += (
        make_area_rows("B", "small", 9, 0)
        + [("B", "small", "empty_values")]
        + make_area_rows("B", "sound", 0, 10)
    )
    tied_codes = ["0", "1", "10", "2", "3", "4", "5", "6", "7"]
    assert_rows_equal(
        run(
            logs.worst_outage_areas,
            mobile_logs=make_log_rows("operator postal_code status", rows),
        ),
        [("A", "large", 1, 20, 2, 0.1)]
        + [
            ("A", code, rank, 10, 1, 0.1)
            for rank, code in enumerate(tied_codes, start=2)
        ],
    )


def test_anomalies_must_strictly_exceed_five_median_absolute_deviations(run):
    baseline = [-72, -71, -71, -70, -70, -69]
    groups = {
        "": [-79, -78, *baseline, -63, -62],
        "nine readings": [-120, -78, *baseline, -63],
        "no spread": [-70] * 9 + [-120],
        None: [-120, -78, *baseline, -63, -62],
    }
    rows = make_reading_rows(
        [(None, "A", code, dbm) for code in groups for dbm in groups[code]]
    )
    assert_rows_equal(
        run(readings.signal_anomalies, network_metrics=rows + rows[9:11]),
        [(0, "A", "", -79, -70.5, 1.5), (9, "A", "", -62, -70.5, 1.5)],
    )
