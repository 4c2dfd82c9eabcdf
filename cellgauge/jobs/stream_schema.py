"""Schema inference for stream payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators.records import infer_field_types, schema_from_report
from cellgauge.schema import LOG_FIELDS, READING_FIELDS
from cellgauge.sources import files
from cellgauge.sources.record_stream import read_records
from cellgauge.sources.tables import write_and_reload


def infer_stream_schema(
    spark: SparkSession,
    stream_path: str,
    output_path: str,
    field_names: Sequence[str] = (),
) -> DataFrame:
    """Infer the payload schema with a full scan, so fields that occur only once are included.

    Writes a report of all fields to the ``fields`` table under ``output_path`` and returns it. Also
    writes ``schema.json``, the ``from_json`` schema for ``field_names`` (by default, the log and
    reading fields). Use :func:`schema_from_report` to build a schema for other fields.
    """
    report_df = write_and_reload(
        infer_field_types(read_records(spark, stream_path)),
        files.join(output_path, "fields"),
    )
    schema = schema_from_report(
        report_df, field_names or (*LOG_FIELDS, *READING_FIELDS)
    )
    files.write_text(spark, files.join(output_path, "schema.json"), schema.json())
    return report_df
