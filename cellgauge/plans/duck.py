"""Shared SQL fragments for the DuckDB reference queries used in tests."""

from cellgauge.schema import INGEST_COLUMNS, INGEST_DAY, LOG_FIELDS

LOG_FIELDS_SQL = ", ".join(LOG_FIELDS)
HOUR_KEYS = ", ".join(INGEST_COLUMNS)
DAY_KEYS = ", ".join(INGEST_DAY)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_measure(expr: str) -> str:
    """Return SQL that parses an ASCII decimal string as a finite double, or null if invalid."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number_expr = finite_or_null(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN {number_expr} END"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its time bucket, in UTC."""
    micros = seconds * 1_000_000
    return f"make_timestamp(epoch_us({timestamp}) - (epoch_us({timestamp}) % {micros} + {micros}) % {micros})"


def to_utc_timestamp(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def is_disconnected(status: str) -> str:
    """Whether a status is Disconnected, ignoring case and outer spaces."""
    return f"lower(trim({status}, ' ')) = 'disconnected'"


def build_select_list(template: str) -> str:
    """Build a select list applying ``template`` to each log field, with ``{0}`` as its name."""
    return ", ".join(f"{template.format(name)} AS {name}" for name in LOG_FIELDS)


def cells(table: str, columns_sql: str = LOG_FIELDS_SQL) -> str:
    """Return SQL that unpivots the given columns into ``column_name`` and ``column_value``."""
    return (
        f"(FROM (SELECT {columns_sql} FROM {table}) "
        f"UNPIVOT INCLUDE NULLS (column_value FOR column_name IN ({columns_sql})))"
    )


def text_profile(table: str) -> str:
    """Return SQL for the counts, cardinality, text range, mean and stddev of each log field."""
    return f"""
SELECT column_name, count(*) AS row_count, count(column_value) AS non_null_count,
       count(DISTINCT [column_value]) AS distinct_count,
       min(column_value) AS min_text, max(column_value) AS max_text,
       avg({parse_measure("column_value")}) AS mean_value,
       stddev_samp({parse_measure("column_value")}) AS stddev_value
FROM {cells(table)} GROUP BY column_name
"""


NULL_NORMALIZED_LOGS = f"""(SELECT log_id, {build_select_list("nullif({0}, 'empty_values')")} FROM mobile_logs)"""
READINGS = "(SELECT DISTINCT * FROM network_metrics)"
READING_KPIS = f"""
    avg(signal_strength) AS avg_signal_strength,
    avg({finite_or_null("gps_precision")}) AS avg_gps_precision, count(network_status) AS count_status
"""

JSON_OBJECTS = """(
    SELECT * FROM stream_records
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
)"""
JSON_FIELD = "CASE WHEN json_valid(payload) THEN payload ->> '$.{0}' END"
NON_EMPTY_RECORDS = f"""(
    SELECT arrived_at, payload, {build_select_list(JSON_FIELD)} FROM {JSON_OBJECTS}
    WHERE CASE WHEN json_valid(payload) THEN len(list_filter(
        json_extract(payload, '$.*'), lambda v: v::VARCHAR NOT IN ('null', '""', '[]', '{{}}')
    )) > 0 END
)"""
BATCH_ROWS = f"""(
    SELECT {time_bucket("arrived_at", 100)} AS batch_start, operator, postal_code,
           avg({parse_measure("signal")}) AS avg_signal, avg({parse_measure("precission")}) AS avg_precission,
           count(status) AS count_status
    FROM {NON_EMPTY_RECORDS} GROUP BY ALL
)"""
