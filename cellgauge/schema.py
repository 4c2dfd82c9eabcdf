"""Field names, record schemas and table layouts of the telemetry data."""

from dataclasses import dataclass

# Log export field names, spelled as in the source, and the export's null marker.
LOG_FIELDS = (
    "operator",
    "postal_code",
    "signal",
    "precission",
    "status",
    "network",
    "activity",
    "description",
)
LOG_MEASURES = ("signal", "precission")
LOG_CATEGORICAL_FIELDS = ("network", "operator", "activity")
NULL_MARKER = "empty_values"

# Fields of the second record schema: typed readings sent by handsets.
READING_FIELDS = (
    "timestamp",
    "operator",
    "signal_strength",
    "gps_precision",
    "network_status",
    "postal_code",
)

# A carrier within a postal area: the grain of the lake and of most models.
AREA_KEYS = ("operator", "postal_code")

# The lake's partition columns, outermost first, and the batch interval that each row aggregates.
INGEST_COLUMNS = ("ingest_year", "ingest_month", "ingest_day", "ingest_hour")
INGEST_DAY = INGEST_COLUMNS[:3]
BATCH_SECONDS = 100

# The lake's measures: logical names used in reports, and physical names and types in the files.
LAKE_MEASURES = ("avg_signal", "avg_precission", "count_status")
STORED_COLUMNS = {
    "operator": ("operator", "string"),
    "postal_code": ("postal_code", "string"),
    "avg_signal": ("avg_signal_#0", "double"),
    "avg_precission": ("avg_precission_#1", "double"),
    "count_status": ("count_status_#2", "bigint"),
    "min_signal": ("min_signal_#3", "double"),
}

RECORD_SCHEMA = (
    "seq_no bigint, partition_key string, arrived_at timestamp, payload string"
)
READING_SCHEMA = (
    "reading_id bigint, measured_at timestamp, received_at timestamp, operator string, "
    "postal_code string, signal_strength bigint, gps_precision double, network_status string"
)


@dataclass(frozen=True)
class RecordFieldMapping:
    """Source column names for the five fields used to compute the KPIs."""

    signal: str
    precision: str
    status: str
    operator: str = "operator"
    postal_code: str = "postal_code"


LOG_FIELD_MAPPING = RecordFieldMapping("signal", "precission", "status")
READING_FIELD_MAPPING = RecordFieldMapping(
    "signal_strength", "gps_precision", "network_status"
)
