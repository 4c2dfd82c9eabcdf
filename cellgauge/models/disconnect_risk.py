"""Logistic regression of a handset's disconnection risk on its signal strength."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    lit,
    trim,
    when,
)

from cellgauge.functions.columns import not_null
from cellgauge.functions.measures import is_plausible_signal
from cellgauge.functions.text import is_disconnected
from cellgauge.operators.cleaning import deduplicate_readings
from cellgauge.workspace import materialize


@dataclass(frozen=True)
class RiskModel:
    """A logistic curve over plausible signal strengths. Sentinel values get the ``base_rate``."""

    base_rate: float
    intercept: float | None = None
    slope: float | None = None

    def risk(self, signal: Column) -> Column:
        """Return the disconnection probability as a streaming-compatible column expression."""
        if self.slope is None:
            return lit(self.base_rate)
        probability = 1 / (1 + exp(-(signal * self.slope + self.intercept)))
        return when(is_plausible_signal(signal), probability).otherwise(self.base_rate)


def label_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings that have a signal and a status, and add a ``disconnected`` label."""
    status = col("network_status")
    complete_readings = readings.filter(
        not_null("signal_strength") & (trim(status) != "")
    )
    return deduplicate_readings(
        complete_readings,
        "signal_strength",
        is_disconnected(status).alias("disconnected"),
    )


def fit_risk_model(labelled_readings: DataFrame) -> RiskModel:
    """Fit the model in one pass over the readings.

    The regression runs on counts per signal level and label, a few hundred weighted rows that
    give the same likelihood as the readings. If either class is missing, the model is a constant.
    """
    signal = col("signal_strength")
    counts = materialize(
        labelled_readings.groupBy(
            when(is_plausible_signal(signal), signal).alias("signal"),
            col("disconnected").cast("double").alias("label"),
        ).agg(count("*").alias("weight"))
    )
    has_valid_signal = col("signal").isNotNull()
    base_rate, num_classes = counts.agg(
        coalesce(F.sum(col("label") * col("weight")) / F.sum("weight"), lit(0.5)),
        count_distinct(when(has_valid_signal, col("label"))),
    ).first()
    if num_classes < 2:
        return RiskModel(base_rate)
    assembler = VectorAssembler(inputCols=["signal"], outputCol="features")
    training_data = assembler.transform(counts.filter(has_valid_signal))
    model = LogisticRegression(weightCol="weight", regParam=1e-5, tol=1e-5).fit(
        training_data
    )
    return RiskModel(base_rate, model.intercept, float(model.coefficients[0]))


def score_later_readings(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on readings measured before ``cutoff``, and score ``risk`` for those at or after it."""
    is_before_cutoff = col("measured_at") < lit(cutoff)
    model = fit_risk_model(label_readings(readings.filter(is_before_cutoff)))
    risk = model.risk(col("signal_strength")).alias("risk")
    return label_readings(readings.filter(~is_before_cutoff)).select(
        "reading_id", "disconnected", risk
    )
