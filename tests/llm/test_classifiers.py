import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, udf

from cellgauge.llm import kneser_ney, toxicity
from cellgauge.llm.kneser_ney_tables import CLASS_NGRAM_SCHEMA, estimate_tables
from cellgauge.llm.language_id import fit_language_model
from cellgauge.llm.queries import document_languages, toxicity_scores
from cellgauge.llm.toxicity import fit_toxicity
from cellgauge.llm.words import Words
from cellgauge.operators import joins
from cellgauge.sources.tables import load_table
from cellgauge.workspace import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    table,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
NAME_COLLISION_SCHEMA = "text string, score string, row int"
LABELLED_TEXT_SCHEMA = "text string, lang string"


def test_word_tokenization_matches_regex():
    texts = [*EDGE_CASE_TEXTS, "Größe, GRÖßE; größe l'été 42x", "été"]
    actual = Words(pa.array(texts))
    expected = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(actual.hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_kneser_ney_distributions_sum_to_one_in_seen_and_unseen_contexts():
    def encode_ngrams(text):
        return kneser_ney.encode_char_ngrams(*Words(pa.array([text])).spellings()[1:])

    train_ngrams = np.unique(encode_ngrams("banana bandana cabana ban"))
    counts = np.random.default_rng(0).integers(0, 4, (len(train_ngrams), 2))
    models = kneser_ney.KneserNeyModels(
        kneser_ney.estimate_levels(train_ngrams, counts)
    )
    for ngram in encode_ngrams("bandanas xyz"):
        continuations = (ngram >> 10 << 10) + np.arange(1, 1023)
        assert models.probabilities(continuations).sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )


@pytest.mark.parametrize("max_ngrams", [500_000, 300])
def test_toxicity_detects_unseen_word_forms_and_handles_edge_cases(spark, max_ngrams):
    # "grumbl" with any suffix is a made-up insult.
    rng = random.Random(2)
    texts = [
        generate_words(rng, 60) + [f"grumbl{n % 7}"] * (n % 4 == 0) for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(302)] + [(None, 1), (1, None), (4, 0)]
    train_df = make_documents_df(spark, [*map(" ".join, texts), None, ""])
    model = fit_toxicity(train_df, table(spark, labels, LABEL_SCHEMA), max_ngrams)
    assert len(model.levels.value[-1][0]) <= max_ngrams

    clean_text = " ".join(generate_words(rng, 3000))
    toxic_texts = ["w1 w2 GRUMBLERS!", clean_text + " grumbling" * 60]
    rows = [
        (text, "old", 7)
        for text in [*EDGE_CASE_TEXTS, clean_text, clean_text, *toxic_texts]
    ]
    scored = model.score(table(spark, rows, NAME_COLLISION_SCHEMA)).collect()
    assert [row.text for row in scored if row.predicted] == toxic_texts
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.row == 7
        for r in scored
    )
    assert [row.score for row in scored[:4]] == [0] * 4
    assert (
        list(
            map(
                tuple,
                model.drop_toxic(table(spark, rows, NAME_COLLISION_SCHEMA)).collect(),
            )
        )
        == rows[:-2]
    )


@pytest.mark.parametrize("max_ngrams", [300, 0])
def test_toxicity_detects_rare_insult_regardless_of_broadcast_limit(spark, max_ngrams):
    # "grumbler" and the rare "zyxquav" are made-up insults.
    rng = random.Random(3)
    insults = ["grumbler"] * 24 + ["zyxquav"] * 6 + [""] * 270
    train_df = make_documents_df(
        spark, [" ".join([*generate_words(rng, 60), insult]) for insult in insults]
    )
    labels_df = table(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABEL_SCHEMA,
    )
    texts = ["w1 w2 zyxquav"] * 2 + [
        " ".join(generate_words(rng, 500)),
        "unseen zyx zyx",
        *EDGE_CASE_TEXTS,
    ]

    broadcast_scores, join_scores = (
        fit_toxicity(train_df, labels_df, limit)
        .score(make_documents_df(spark, texts))
        .sort("doc_id")
        .collect()
        for limit in (10**6, max_ngrams)
    )
    assert [row.predicted for row in join_scores[:3]] == [1, 1, 0]
    for actual, expected in zip(join_scores, broadcast_scores, strict=True):
        assert actual[2:] == pytest.approx(expected[2:], rel=1e-4)


def make_labelled_examples(spark):
    # "grumbler" is a made-up insult.
    rng = random.Random(7)
    texts = [
        " ".join(generate_words(rng, 30) + ["grumbler"] * (n % 4 == 0))
        for n in range(100)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100)]
    return make_documents_df(spark, texts), table(spark, labels, LABEL_SCHEMA)


def test_large_model_scans_texts_once_each_for_counting_calibration_and_scoring(spark):
    read_count = spark.sparkContext.accumulator(0)

    def track_read(text):
        read_count.add(1)
        return text

    train_df, labels_df = make_labelled_examples(spark)
    tracked_df = train_df.withColumn("text", udf(track_read)("text"))
    model = fit_toxicity(tracked_df, labels_df, 1000)
    assert model.tables
    assert read_count.value == 200
    assert len(model.score(tracked_df, keep=["doc_id"]).collect()) == 100
    assert read_count.value == 300


@pytest.mark.parametrize("max_ngrams", [500_000, 1000])
def test_column_pruning_preserves_scores_for_edge_case_and_duplicate_rows(
    spark, max_ngrams
):
    model = fit_toxicity(*make_labelled_examples(spark), max_ngrams)
    # "grumbler" is a made-up insult.
    duplicates = [
        (1, "w1 grumbler"),
        (1, "w1 grumbler"),
        (1, "unseen"),
        (None, "unseen"),
    ]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS), *duplicates, (None, None)]
    df = table(spark, edge_case_rows, "number bigint, text string")
    actual = model.score(df, keep=["number"])
    expected = model.score(df).drop("text")
    assert actual.dtypes == expected.dtypes
    assert Counter(actual.collect()) == Counter(expected.collect())
    assert model.score(df.limit(0), keep=["number"]).collect() == []


def test_model_tables_match_in_memory_probabilities_with_one_join_per_order(spark):
    def generate_ngrams(seed):
        text = pa.array([" ".join(generate_words(random.Random(seed), 400))])
        return np.unique(kneser_ney.encode_char_ngrams(*Words(text).spellings()[1:]))

    train_ngrams = generate_ngrams(4)
    query_ngrams = generate_ngrams(5)
    counts = np.random.default_rng(0).integers(0, 4, (len(train_ngrams), 2)) * 0.6
    counts_df = table(
        spark, zip(train_ngrams.tolist(), *counts.T.tolist()), CLASS_NGRAM_SCHEMA
    )
    model = estimate_tables(counts_df, 200)
    actual = model.probabilities(
        table(spark, zip(query_ngrams.tolist()), "ngram bigint")
    )
    assert get_physical_plan(actual).count("Join") == len(model.tables) > 1

    expected = kneser_ney.KneserNeyModels(
        kneser_ney.estimate_levels(train_ngrams, counts)
    ).probabilities(query_ngrams)
    assert np.array([row[1:] for row in sorted(actual.collect())]) == pytest.approx(
        expected
    )


def test_lookup_shuffles_query_ngrams_but_not_highest_order_table(spark):
    train_ngrams = np.unique(
        kneser_ney.encode_char_ngrams(*Words(pa.array(["banana band"])).spellings()[1:])
    )
    counts_df = table(
        spark,
        [(ngram, 2.0, 1.0) for ngram in train_ngrams.tolist()],
        CLASS_NGRAM_SCHEMA,
    )
    model = estimate_tables(counts_df, len(train_ngrams))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(model.probabilities(counts_df)).count("Exchange") == 1


def test_ngram_counting_coalesces_input_partitions(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    task_count = spark.sparkContext.accumulator(0)
    count_ngrams = toxicity._count_ngrams

    def count_ngrams_spy(batches):
        task_count.add(1)
        return count_ngrams(batches)

    monkeypatch.setattr(toxicity, "_count_ngrams", count_ngrams_spy)
    ids_df = spark.range(0, 100, 1, 3 * cores).toDF("doc_id")
    fit_toxicity(
        ids_df.withColumn("text", lit("same words")), ids_df.withColumn("toxic", lit(0))
    )
    assert task_count.value == cores


@pytest.mark.parametrize(("id_type", "joined"), [("bigint", 101), ("int", 401)])
def test_joins_texts_once_when_labels_exceed_broadcast_threshold(
    spark, monkeypatch, id_type, joined
):
    # "grumbler" is a made-up insult.
    rng = random.Random(6)
    texts = [
        (n, " ".join(generate_words(rng, 30) + ["grumbler"] * (n % 4 == 0)))
        for n in range(-50, 350)
    ]
    docs_df = table(spark, [*texts, texts[2]], "doc_id bigint, text string")
    labels = [(n, int(n % 4 == 0)) for n in range(-50, 50)] + [
        (None, 1),
        (60, None),
        (4, 0),
    ]
    labels_df = table(spark, labels, f"doc_id {id_type}, toxic int")
    expected = sorted(fit_toxicity(docs_df, labels_df).score(docs_df).collect())

    read_count = spark.sparkContext.accumulator(0)
    join_input_counts = []
    attach = joins.LookupTable.attach

    def track_read(text):
        read_count.add(1)
        return text

    def attach_spy(lookup, df):
        join_input_counts.append(df.count())
        return attach(lookup, df)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins.LookupTable, "attach", attach_spy)
    model = fit_toxicity(docs_df.withColumn("text", udf(track_read)("text")), labels_df)
    assert read_count.value <= docs_df.count()
    assert join_input_counts == [joined]
    assert sorted(model.score(docs_df).collect()) == expected


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_toxicity_flags_nothing_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, ["one text", "another"])
    model = fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert model.drop_toxic(docs_df).count() == 2
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_toxicity_f1_on_held_out_documents(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(load_table(spark, sample_dir, "labels"), "doc_id").collect()
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_language_posterior_matches_reference_naive_bayes(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        ends = [(word, end) for word in padded for end in range(2, len(word) + 1)]
        return Counter(
            word[end - n : end] for word, end in ends for n in range(1, min(end, 4) + 1)
        )

    rows = [("the cat", "en"), ("the cat", "en"), ("le chat", "fr"), ("zzz", None)]
    model = fit_language_model(table(spark, rows, LABELLED_TEXT_SCHEMA), smoothing=2.0)
    counts = {"en": count_ngrams("the cat the cat"), "fr": count_ngrams("le chat")}
    known_ngrams = [
        g
        for g in count_ngrams("chat he").elements()
        if g in counts["en"] + counts["fr"]
    ]
    joint = {
        lang: prior
        * math.prod(
            (lang_counts[g] + 2) / (lang_counts.total() + 2**17) for g in known_ngrams
        )
        for (lang, lang_counts), prior in zip(counts.items(), (2, 1))
    }
    row = model.predict(make_documents_df(spark, ["Chat, he!"])).first()
    assert row.lang_pred == max(joint, key=joint.get)
    assert row.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), abs=1e-4
    )


def test_language_id_handles_edge_cases_and_ties(spark):
    rows = [("same", "zu"), ("same", "af"), (None, "af"), ("", "zu")]
    model = fit_language_model(table(spark, rows, LABELLED_TEXT_SCHEMA))
    edge_case_df = table(
        spark,
        [(text, "old", 7) for text in [*EDGE_CASE_TEXTS, "123", "same"]],
        NAME_COLLISION_SCHEMA,
    )
    expected = [("und", 0)] * 4 + [("af", 0.5)] * 3 + [("und", 0), ("af", 0.5)]
    assert [
        (row.lang_pred, row.score) for row in model.predict(edge_case_df).collect()
    ] == expected
    assert model.predict(make_documents_df(spark, [])).collect() == []
    untrained_model = fit_language_model(table(spark, [], LABELLED_TEXT_SCHEMA))
    assert {
        row.lang_pred for row in untrained_model.predict(edge_case_df).collect()
    } == {"und"}
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(table(spark, rows, LABELLED_TEXT_SCHEMA), max_languages=1)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(
        load_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
