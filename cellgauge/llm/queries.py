"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from cellgauge.llm.chat import render_perspectives
from cellgauge.llm.decontamination import contamination_report, split_items
from cellgauge.llm.jaccard_join import jaccard_join
from cellgauge.llm.language_id import fit_language_model
from cellgauge.llm.line_dedup import deduplicate_lines
from cellgauge.llm.packing import pack_documents
from cellgauge.llm.sharding import assign_shards
from cellgauge.llm.style_tree import extract_main_text
from cellgauge.llm.toxicity import fit_toxicity
from cellgauge.sources.tables import load_table

SHARDS = 256


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(load_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token training sequences."""
    return pack_documents(load_table(spark, data_dir, "documents"), keep_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = fit_toxicity(
        documents, load_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score_columns = ["score", "predicted", "toxic_ll", "ordinary_ll"]
    scored = model.score(documents, keep=["doc_id"])
    return scored.select("doc_id", is_held_out.alias("held_out"), *score_columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = fit_language_model(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(load_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned shard."""
    return assign_shards(load_table(spark, data_dir, "documents"), SHARDS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item."""
    items = split_items(load_table(spark, data_dir, "benchmark"))
    return contamination_report(load_table(spark, data_dir, "documents"), items)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = deduplicate_lines(load_table(spark, data_dir, "documents"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return deduplicated.select("doc_id", "text", n_chars, "removed_lines")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return render_perspectives(load_table(spark, data_dir, "conversations"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
