"""Hourly signal forecasts per carrier, from a linear trend plus daily seasonality."""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    cos,
    count,
    covar_pop,
    explode,
    lit,
    pmod,
    sequence,
    sin,
    size,
    timestamp_seconds,
    try_divide,
)

from cellgauge.functions.columns import not_null
from cellgauge.functions.time import HOUR
from cellgauge.operators.trends import hourly_signal
from cellgauge.workspace import materialize

# More than 24 hourly points covering three distinct hours of the day guarantee a unique solution.
MIN_POINTS = 25
MIN_HOURS_OF_DAY = 3

_TERMS = ("trend", "sine", "cosine")


def forecast_signal(readings: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Fit each carrier's hourly means by least squares, and forecast ``horizon_hours`` ahead.

    Forecasts start after the latest hour in the data. The fit needs only means and covariances,
    so all carriers are fitted by one aggregation.
    """
    hourly_stats = materialize(hourly_signal(readings.filter(not_null("operator"))))
    latest_hour = hourly_stats.agg(F.max("hour")).first()[0] or 0
    variables = {**_terms(latest_hour), "signal": col("signal_sum") / col("readings")}
    moments = (
        hourly_stats.withColumns(variables)
        .groupBy("operator")
        .agg(
            count("*").alias("point_count"),
            size(collect_set(pmod("hour", lit(24)))).alias("hours_of_day"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(a, b).alias(_covariance_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(
            (col("point_count") >= MIN_POINTS)
            & (col("hours_of_day") >= MIN_HOURS_OF_DAY)
        )
    )
    coefficients = moments.withColumns(
        {f"weight_{term}": _solve_coefficient(term) for term in _TERMS}
    )
    prediction = col("mean_signal")
    for term, value in _terms(latest_hour).items():
        prediction += col(f"weight_{term}") * (value - col(f"mean_{term}"))
    forecast_hours = sequence(
        lit(latest_hour + 1).cast("bigint"), lit(latest_hour + horizon_hours)
    )
    return coefficients.withColumn("hour", explode(forecast_hours)).select(
        "operator",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "point_count",
        prediction.alias("forecast_signal"),
    )


def _terms(origin_hour: int) -> dict[str, Column]:
    angle = pmod("hour", lit(24)) * (2 * math.pi / 24)
    return dict(zip(_TERMS, (col("hour") - float(origin_hour), sin(angle), cos(angle))))


def _covariance_name(first: str, second: str) -> str:
    return "_by_".join(sorted([first, second]))


def _solve_coefficient(term: str) -> Column:
    """Solve the normal equations for a term's coefficient using Cramer's rule."""
    numerator_names = ["signal" if name == term else name for name in _TERMS]
    return try_divide(_determinant(numerator_names), _determinant(list(_TERMS)))


def _determinant(names: list[str]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = (
        [col(_covariance_name(row, name)) for name in names] for row in _TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
