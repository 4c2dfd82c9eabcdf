"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables,
including ``labels`` and ``benchmark``. All stages but the last return the retained documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    size,
    struct,
    when,
)

from cellgauge.llm.decontamination import drop_contaminated, split_items
from cellgauge.llm.jaccard_join import drop_near_duplicates
from cellgauge.llm.line_dedup import deduplicate_lines
from cellgauge.llm.packing import pack_documents
from cellgauge.llm.staging import staged
from cellgauge.llm.toxicity import fit_toxicity
from cellgauge.sources.tables import load_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop all documents predicted to be toxic."""
    return fit_toxicity(docs, load_table(spark, sf_dir, "labels")).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop documents that become blank as a result."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("others")
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", metadata))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    row = col("others").withField("text", col("text"))
    row = row.withField("n_chars", coalesce(length("text"), lit(0)).cast("bigint"))
    # A filter would inline a copy of the cleanup expression, re-splitting the text for every line.
    return deduped_df.select(
        explode(when(should_keep, array(row))).alias("row")
    ).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, split_items(load_table(spark, sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
