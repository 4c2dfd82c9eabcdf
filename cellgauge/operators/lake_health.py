"""Data lake checks and summaries: data quality, ingest gaps, duplicate files and daily history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    xxhash64,
)

from cellgauge.functions.columns import not_null
from cellgauge.functions.measures import to_finite_double, is_plausible_signal
from cellgauge.functions.text import is_missing, is_postal_code
from cellgauge.functions.time import HOUR, ingest_hour_start, time_bucket_index
from cellgauge.operators.joins import LookupTable
from cellgauge.schema import AREA_KEYS, INGEST_COLUMNS, INGEST_DAY, LAKE_MEASURES
from cellgauge.workspace import materialize

_CONTENT = (*AREA_KEYS, *LAKE_MEASURES)


def daily_history(lake: DataFrame) -> DataFrame:
    """Aggregate by ingest day, operator and postal code, using unweighted means of the batches."""
    signal = to_finite_double(col("avg_signal"))
    return lake.groupBy(*INGEST_DAY, *AREA_KEYS).agg(
        count("*").alias("lake_rows"),
        count_distinct("ingest_hour").alias("active_hours"),
        avg(signal).alias("avg_signal"),
        avg(to_finite_double(col("avg_precission"))).alias("avg_precission"),
        F.min(signal).alias("worst_signal"),
        F.sum("count_status").alias("count_status"),
    )


def audit_lake_quality(lake: DataFrame) -> DataFrame:
    """Count the rows, files and violations of each data quality rule per ingest day."""
    signal = to_finite_double(col("avg_signal"))
    precision = to_finite_double(col("avg_precission"))
    violations = {
        "missing_operator": is_missing(col("operator")),
        "bad_postal_code": ~is_postal_code(col("postal_code")),
        "missing_measure": signal.isNull() | precision.isNull(),
        "bad_signal": ~is_plausible_signal(signal),
        "bad_precission": precision < 0,
        "no_status": col("count_status") <= 0,
    }
    return lake.groupBy(*INGEST_DAY).agg(
        count("*").alias("lake_rows"),
        count_distinct("file_id").alias("file_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )


def missing_hours(lake: DataFrame) -> DataFrame:
    """Return each range of consecutive empty hours between the lake's first and last ingest hour.

    Gaps are detected within each year (at most 8,784 hours), and then between years.
    """
    hour = time_bucket_index(ingest_hour_start(), HOUR)
    ingest_hours = (
        lake.select(*INGEST_COLUMNS)
        .distinct()
        .select("ingest_year", hour.alias("hour"))
    )
    hours_by_year = (
        ingest_hours.dropna()
        .groupBy("ingest_year")
        .agg(_collect_sorted_ranges(col("hour"), col("hour")))
    )
    year_ranges = hours_by_year.agg(
        _collect_sorted_ranges(
            element_at("spans", 1)["first"], element_at("spans", -1)["last"]
        )
    )
    spans = col("spans")
    candidate_gaps = transform(
        spans,
        lambda span, index: struct(
            (span["last"] + 1).alias("start"),
            get(spans, index + 1)["first"].alias("end"),
        ),
    )
    gaps = hours_by_year.select(spans).union(year_ranges).select(inline(candidate_gaps))
    return gaps.filter(col("end") > col("start")).select(
        timestamp_seconds(col("start") * HOUR).alias("gap_start"),
        timestamp_seconds(col("end") * HOUR).alias("gap_end"),
        (col("end") - col("start")).alias("missing_hours"),
    )


def find_duplicate_files(lake: DataFrame) -> DataFrame:
    """Map each file to the lowest ``file_id`` with the same rows, and flag duplicates as replays.

    Files are matched by sums of their row hashes, and the matches are then verified row by row.
    Neither step needs all of a file's rows, or all copies of a batch, in one task.
    """
    files = materialize(
        lake.groupBy("file_id").agg(
            count("*").alias("lake_rows"), _fingerprint().alias("content")
        )
    )
    duplicate_groups = (
        files.groupBy("content")
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined_df = LookupTable(duplicate_groups, ["content"]).attach(files, "left")
    _verify_duplicate_files(
        lake,
        joined_df.filter(not_null("original")).select("file_id", "original", "copies"),
    )
    canonical_file_id = coalesce("original", "file_id")
    is_replay = (canonical_file_id != col("file_id")).alias("is_replay")
    return joined_df.select(
        "file_id", "lake_rows", canonical_file_id.alias("kept_file_id"), is_replay
    )


def _fingerprint() -> Column:
    """Return an order-independent 128-bit fingerprint of a group's rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*_CONTENT, *(isnull(name) for name in _CONTENT)]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    )
    return concat_ws(":", *hash_sums)


def _verify_duplicate_files(lake: DataFrame, duplicate_files: DataFrame) -> None:
    """Raise if any row of a duplicate group is missing from one of the group's files."""
    rows = LookupTable(duplicate_files, ["file_id"]).attach(lake)
    file_counts = rows.groupBy("original", "copies", *_CONTENT).agg(
        count_distinct("file_id").alias("files")
    )
    if mismatch := file_counts.filter(col("files") != col("copies")).first():
        raise RuntimeError(
            f"file {mismatch.original} shares its fingerprint with a different file"
        )


def _collect_sorted_ranges(first: Column, last: Column) -> Column:
    span = struct(first.alias("first"), last.alias("last"))
    return sort_array(collect_list(span)).alias("spans")
