import random

import corpus_pipeline
from tests.llm.corpus import table, generate_words

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "score int, removed_lines int, row int",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table(spark, tables.get(name, []), schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    # "grumbler" is a placeholder for a toxic term.
    rng = random.Random(8)
    texts = {
        n: " ".join(generate_words(rng, 80) + ["grumbler"] * 2 * (n < 30))
        for n in range(120)
    }
    benchmark_item = " ".join(generate_words(rng, 30))
    words_to_rewrap = texts[51].split()
    texts[200] = texts[50]
    texts[201] = f"{texts[50]}\nA line of its own"
    texts[202] = "\n".join(
        " ".join(words_to_rewrap[i : i + 20]) for i in range(0, 80, 20)
    )
    texts[203] = f"Seen before: {benchmark_item}"
    texts[204] = None
    rows = [
        (n, text, None, "web", len(text or ""), 1, 2, 3) for n, text in texts.items()
    ]
    labels = [(n, int(n < 30)) for n in range(5, 110)]
    data_dir = write(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_item)]
    )

    docs, remaining_ids, dropped_ids = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        set(texts),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.schema == docs.schema
        docs, dropped_ids[name] = output_df, remaining_ids - {
            row.doc_id for row in output_df.collect()
        }
        remaining_ids -= dropped_ids[name]
    assert list(dropped_ids.values()) == [set(range(30)), {200}, {202}, {203}]
    assert docs.filter("doc_id = 201").first()[1:] == (
        "A line of its own",
        None,
        "web",
        17,
        1,
        2,
        3,
    )
    assert {
        row.doc_id for row in corpus_pipeline.packing(spark, docs, data_dir).collect()
    } == remaining_ids


def test_line_dedup_splits_large_document_only_once(spark, capsys):
    lines = [f"line{n}" for n in range(20_000)]
    rows = [(1, "\n".join(lines + lines[:1]), 0)]
    docs = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    deduped_df = corpus_pipeline.line_dedup(spark, docs, "")
    deduped_df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    text = "\n".join(lines)
    assert deduped_df.collect() == [(1, text, len(text))]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path)).collect() == []
