"""Helpers that build small DataFrames for corpus operator tests. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "x" * 300_000,
    "日本語のテキスト 😀",
    "a\r\nb\x00c",
]


def table(spark, rows, schema):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    result = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        new_words = [f"e{rng.randrange(10**6)}"]
        result[index : index + 1] = rng.choice(
            [new_words, [result[index], *new_words], new_words[: len(result) < 2]]
        )
    return result


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
