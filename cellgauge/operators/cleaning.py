"""Cleaning, validating and combining raw telemetry rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, size, when
from pyspark.sql.types import ArrayType, MapType, StringType, StructField

from cellgauge.functions.columns import all_of, any_of, column, not_null
from cellgauge.functions.measures import is_plausible_signal, measure
from cellgauge.functions.text import is_missing, is_postal_code
from cellgauge.schema import AREA_KEYS, LOG_MEASURES, NULL_MARKER


def replace_marker_with_null(df: DataFrame, marker: str = NULL_MARKER) -> DataFrame:
    """Replace the export's missing-value marker with null in every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: when(column(name) != marker, column(name)) for name in string_cols}
    )


def cast_measures(
    df: DataFrame, measure_cols: Sequence[str] = LOG_MEASURES
) -> DataFrame:
    """Cast the given columns to double; invalid and non-finite values become null."""
    return df.withColumns({name: measure(df, name) for name in measure_cols})


def drop_null_rows(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    how: str = "all",
    extended: bool = True,
) -> DataFrame:
    """Drop rows with missing values in ``all`` or ``any`` of the columns; other rows are unchanged.

    With ``extended``, empty strings, arrays and maps also count as missing. Whitespace, 0 and NaN
    do not.
    """
    if how not in ("all", "any"):
        raise ValueError(f"how must be 'all' or 'any', not {how!r}")
    column_names = df.columns if subset is None else subset
    populated_checks = [
        _is_populated(df.schema[name], extended) for name in column_names
    ]
    return df.filter(
        any_of(populated_checks) if how == "all" else all_of(populated_checks)
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_readings(readings: DataFrame, *fields: str | Column) -> DataFrame:
    """Return one row of ``reading_id`` and ``fields`` per reading, dropping duplicate deliveries.

    Duplicates of a reading are identical, so only the required fields are shuffled, and duplicates
    within a partition are removed before the shuffle.
    """
    return readings.select("reading_id", *fields).distinct()


def select_area_signals(readings: DataFrame) -> DataFrame:
    """Select id, operator, postal code and signal where all are present, keeping duplicates."""
    return readings.select("reading_id", *AREA_KEYS, "signal_strength").filter(
        not_null(*AREA_KEYS, "signal_strength")
    )


def failed_checks(logs: DataFrame) -> Column:
    """Return the comma-separated names of the fields that fail validation; empty for valid rows."""
    checks = {
        "operator": ~is_missing(col("operator")),
        "postal_code": is_postal_code(col("postal_code")),
        "signal": is_plausible_signal(measure(logs, "signal")),
        "precission": measure(logs, "precission") >= 0,
        "status": ~is_missing(col("status")),
    }
    return concat_ws(
        ",", *(when(check, None).otherwise(name) for name, check in checks.items())
    )


def _is_populated(field: StructField, extended: bool) -> Column:
    value = column(field.name)
    if extended and isinstance(field.dataType, StringType):
        return value != ""
    if extended and isinstance(field.dataType, (ArrayType, MapType)):
        return size(value) > 0
    return value.isNotNull()
