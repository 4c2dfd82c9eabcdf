"""Applying a model to the texts of a table, while its other columns stay in the JVM."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from cellgauge.llm.batches import slice_text_batches


def with_scores(
    documents: DataFrame,
    schema: str,
    load: Callable[[], object],
    score: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns of ``schema``, in place of any with the same names.

    ``load()`` prepares the model once per task. ``score(model, texts)`` gets a bounded slice of
    the column ``text`` and returns one array for each new column.
    """
    fields = StructType.fromDDL(schema)
    names = fields.names

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load()
        for texts in columns:
            slices = slice_text_batches(iter([pa.record_batch({"text": texts})]))
            parts = [
                pa.StructArray.from_arrays(score(model, s["text"]), names)
                for s in slices
            ]
            yield pa.concat_arrays(parts)

    # Marked as nondeterministic only so that a later filter does not get a second copy of the call.
    scored = arrow_udf(scores, fields).asNondeterministic()(col("text").cast("string"))
    result = f"scores_{uuid.uuid4().hex}"
    columns = {name: col(result)[name] for name in names}
    return documents.withColumn(result, scored).withColumns(columns).drop(result)
