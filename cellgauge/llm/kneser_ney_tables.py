"""Distributed ``kneser_ney`` models for n-gram sets that are too large to broadcast.

Large orders are estimated in Spark, kept as DataFrames and looked up with joins.
No n-grams are pruned, so the probabilities match those of ``kneser_ney.estimate_levels``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    nullif,
    shiftright,
    sort_array,
    struct,
    when,
)

from cellgauge.llm import kneser_ney
from cellgauge.llm.batches import Batches
from cellgauge.llm.kneser_ney import BITS, DISCOUNT, ORDER
from cellgauge.llm.staging import staged
from cellgauge.workspace import materialize, settings

CLASSES = ("ordinary", "toxic")
CLASS_NGRAM_SCHEMA = "ngram bigint, ordinary double, toxic double"

_SHARED_NGRAM_SCHEMA = "ngram bigint, shared double"


@dataclass(frozen=True)
class ModelTables:
    """Broadcast levels for the low orders, and a context table for each higher order."""

    low_levels: Broadcast
    tables: dict[int, DataFrame]

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``ngram``, seen or unseen, with one probability column per class.

        Each order needs one join, whose input is just the n-gram and its lower-order probability.
        """
        scored = ngrams.select("ngram").mapInArrow(
            partial(_score_low_orders, self.low_levels), _SHARED_NGRAM_SCHEMA
        )
        for order, table in sorted(self.tables.items()):
            scored = scored.join(
                table, shiftright(_suffix(order), BITS) == col("context"), "left"
            )
            scored = scored.select(
                "ngram", *_interpolate_probabilities(_columns_for_order(order))
            )
        return scored


def estimate_tables(counts: DataFrame, max_ngrams: int) -> ModelTables:
    """Estimate the models from one row per ``ngram`` with one count column per class.

    Lower orders with at most ``max_ngrams`` n-grams are broadcast in full.
    """
    tables = {ORDER: _materialize_by_context(_group_by_context(counts, CLASSES))}
    low_levels = []
    for order in range(ORDER - 1, 0, -1):
        counts = counts.groupBy(_suffix(order).alias("ngram")).agg(
            F.count("*").alias("shared")
        )
        counts = staged(counts, "continuations")
        if counts.count() <= max_ngrams:
            ngrams, continuations = (
                column.to_numpy() for column in counts.toArrow().columns
            )
            low_levels = kneser_ney.estimate_levels(
                ngrams, continuations[:, None], order
            )
            break
        tables[order] = staged(
            _group_by_context(counts, _columns_for_order(order)), "level"
        )
    return ModelTables(counts.sparkSession.sparkContext.broadcast(low_levels), tables)


def _columns_for_order(order: int) -> tuple[str, ...]:
    """Return the value column names for an order. Only the highest order is class-specific."""
    return CLASSES if order == ORDER else ("shared",)


def _group_by_context(counts: DataFrame, count_cols: tuple[str, ...]) -> DataFrame:
    """Return one row per ``context`` with its next ``letters`` and per-class counts and totals.

    Row size is bounded by the alphabet size. Counts are cheaper to shuffle than probabilities.
    """
    by_context = counts.repartition(shiftright("ngram", BITS))
    by_context = by_context.withColumn("context", shiftright("ngram", BITS)).groupBy(
        "context"
    )
    # Sort so that the sums are deterministic regardless of input row order.
    by_context = by_context.agg(
        sort_array(collect_list(struct(_last_letter(), *count_cols))).alias("next")
    )

    def sum_over_letters(term: Callable[[Column], Column]) -> Column:
        return aggregate("next", lit(0.0), lambda acc, row: acc + term(row))

    return by_context.select(
        "context",
        col("next.letter").alias("letters"),
        sum_over_letters(lambda row: sum(row[name] for name in count_cols)).alias(
            "seen"
        ),
        *[col("next")[name].alias(f"{name}_counts") for name in count_cols],
        *[
            sum_over_letters(lambda row: _discounted_count(row[name])).alias(
                f"{name}_kept"
            )
            for name in count_cols
        ],
    )


def _materialize_by_context(table: DataFrame) -> DataFrame:
    """Materialize the highest-order (largest) table so that lookup joins do not reshuffle it.

    Spark cannot split skewed partitions in such a join. This is safe only for the highest order,
    where the number of distinct n-grams per context is bounded by the alphabet size.
    """
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with settings(table.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(table)


def _score_low_orders(levels: Broadcast, batches: Batches) -> Batches:
    models = kneser_ney.KneserNeyModels(levels.value)
    for batch in batches:
        suffixes = kneser_ney.suffix(batch["ngram"].to_numpy(), len(levels.value))
        shared_probs = models.probabilities(suffixes)[:, 0].astype(np.float64)
        yield pa.record_batch({"ngram": batch["ngram"], "shared": shared_probs})


def _interpolate_probabilities(count_cols: tuple[str, ...]) -> Iterator[Column]:
    """Yield probability columns that interpolate context counts, if any, with the lower order."""
    position = nullif(array_position("letters", _last_letter()), lit(0)).cast("int")
    totals = {name: col(f"{name}_kept") for name in count_cols}
    retained_mass = sum(totals.values()) / (col("seen") + len(count_cols) * DISCOUNT)
    lower_order_prob = col("shared")
    for name, total in totals.items():
        count = coalesce(element_at(f"{name}_counts", position), lit(0))
        interpolated = (
            _discounted_count(count) * retained_mass / total
            + (1 - retained_mass) * lower_order_prob
        )
        yield when(total > 0, interpolated).otherwise(lower_order_prob).alias(name)


def _discounted_count(count: Column) -> Column:
    return greatest(count - DISCOUNT, lit(0.0))


def _last_letter() -> Column:
    return _suffix(1).cast("smallint").alias("letter")


def _suffix(order: int) -> Column:
    return col("ngram").bitwiseAND((1 << (BITS * order)) - 1)
