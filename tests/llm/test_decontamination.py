import random

import numpy as np
import pytest

from cellgauge.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_items,
)
from cellgauge.llm.queries import benchmark_contamination
from cellgauge.llm.wand import BlockMaxIndex
from cellgauge.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    table,
    generate_words,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 1.0, 2.5, 4.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(5)
    weights = rng.random((60, 400)) ** 4 * (
        rng.random((60, 400)) < rng.random((60, 1)) ** 3
    )
    weights[:, 0] = 0.01
    query_terms = rng.random((80, 60)) < rng.random((80, 1))
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex(terms, entries, weights[terms, entries])
    hits = index.search(*np.nonzero(query_terms), threshold)
    scores = query_terms @ weights
    expected = {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold))}
    assert len(hits) == len(expected) > 0
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [10**6, 4000])
def test_detects_leaks_at_any_offset(spark, index_bytes):
    rng = random.Random(6)
    items = [(generate_words(rng, 30), generate_words(rng, 6)) for _ in range(30)] + [
        (generate_words(rng, 300), ["yes"])
    ]
    injected = [(n, sum(items[n], [])) for n in range(20)] + [(30, sum(items[30], []))]
    injected += [
        (21, apply_random_edits(rng, sum(items[21], []), 2)),
        (22, items[22][0]),
    ]
    word_lists = [
        generate_words(rng, 13 * n) + leak + generate_words(rng, n % 3)
        for n, (_, leak) in enumerate(injected)
    ]
    word_lists[1] = generate_words(rng, 50_000) + word_lists[1]
    word_lists += [
        items[23][1],
        sorted(items[24][0]),
        items[25][0][:9],
        generate_words(rng, 500),
    ]
    texts = [" ".join(words).upper() for words in word_lists] + EDGE_CASE_TEXTS
    rows = [(n, " ".join(q) + "?", " ".join(a)) for n, (q, a) in enumerate(items)]
    rows += [rows[0], (None, *rows[2][1:]), (40, None, None), (41, "w1", "")]

    leaks = find_leaks(
        make_documents_df(spark, texts),
        table(spark, rows, ITEM_SCHEMA),
        index_bytes=index_bytes,
    )
    leaks = {(row.doc_id, row.item_id): row for row in leaks.collect()}
    assert set(leaks) == {
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(injected)
    } | {(2, None)}
    for n in range(20):
        assert leaks[n, n][3:] == pytest.approx((1, 1, 1))
    assert (leaks[22, 22].question_overlap, leaks[22, 22].answer_overlap) == (1, 0)


def find_contaminated_pairs(spark, items, word_lists, **options):
    rows = [
        (n, " ".join(question), " ".join(answer))
        for n, (question, answer) in enumerate(items)
    ]
    leaks = find_leaks(
        make_documents_df(spark, map(" ".join, word_lists)),
        table(spark, rows, ITEM_SCHEMA),
        **options,
    )
    return {(row.doc_id, row.item_id) for row in leaks.collect()}


def test_detects_partial_item_leaks(spark):
    sizes = [(8, 50), (50, 8), (200, 30)]
    items = [
        (
            [f"q{n}x{i}" for i in range(question_len)],
            [f"a{n}x{i}" for i in range(answer_len)],
        )
        for n, (question_len, answer_len) in enumerate(sizes)
    ]
    long_item = sum(items[2], [])
    word_lists = [
        items[0][0],
        items[1][1],
        long_item[44:57],
        long_item[193:206],
        long_item[44:56],
        items[1][1][:7],
    ]
    assert find_contaminated_pairs(spark, items, word_lists) == {
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
    }


@pytest.mark.parametrize("min_overlap", [0.2, 0.5])
def test_retrieval_matches_exhaustive_passage_scan(spark, min_overlap):
    def ngrams(words, size):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    def count_matched_words(part, text, size):
        text_ngrams = set(ngrams(text, size))
        starts = [
            i for i, ngram in enumerate(ngrams(part, size)) if ngram in text_ngrams
        ]
        return len({i + offset for i in starts for offset in range(size)})

    def is_leaked(item, text, start):
        item_words = sum(item, [])
        window = text[max(start - len(item_words), 0) : start + 128 + len(item_words)]
        counts = [
            (count_matched_words(part, window, min(4, len(part))), len(part))
            for part in item
        ]
        qualifying = [count for count, size in counts if count >= min_overlap * size]
        return (
            len(qualifying) == 2
            or max(qualifying, default=0) >= 8
            or count_matched_words(item_words, window, 13)
        )

    rng = random.Random(7)
    sizes = [(q, a) for q in (1, 3, 9, 30, 150) for a in (0, 1, 5, 16) if q + a > 1]
    items = [
        (generate_words(rng, q, 300), generate_words(rng, a, 300)) for q, a in sizes
    ]
    word_lists = []
    for item in items * 6:
        item_words, text = sum(item, []), []
        for i in rng.choices(range(len(item_words)), k=len(item_words) // 6 + 1):
            text += (
                generate_words(rng, rng.randrange(40))
                + item_words[i : i + rng.choice([4, 4, 5, 8, 13])]
            )
        word_lists.append(text)
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(word_lists)
        for item_id, item in enumerate(items)
        if any(is_leaked(item, text, start) for start in range(0, len(text), 64))
    }
    assert (
        find_contaminated_pairs(spark, items, word_lists, min_overlap=min_overlap)
        == expected
        != set()
    )


def test_large_benchmark_is_not_collected_and_documents_are_scanned_once(
    spark, monkeypatch
):
    texts = [" ".join(f"w{n}x{i}" for i in range(10)) for n in range(6)]
    items = table(
        spark, [(n, text, None) for n, text in enumerate([*texts, "w1"])], ITEM_SCHEMA
    )
    docs = make_documents_df(spark, texts)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        type(items), "toArrow", lambda _: pytest.fail("a table was collected")
    )
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), items, index_bytes=40
    ).collect()
    assert sorted(row[:2] for row in leaks) == [(n, n) for n in range(6)]
    assert rows_read.value == len(texts)


def test_indexes_are_broadcast_if_arrow_cannot_open_shared_directory(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "cellgauge.llm.decontamination.qualified", lambda *_: "unknown://shared"
    )
    word_lists = [[f"w{n}x{i}" for i in range(10)] for n in range(6)]
    pairs = find_contaminated_pairs(
        spark, [(words, []) for words in word_lists], word_lists, index_bytes=200
    )
    assert pairs == {(n, n) for n in range(6)}


def test_items_split_before_their_last_sentence(spark):
    texts = ["A b. Which? C d. ", "One line", "Q\nA", None]
    items = split_items(
        table(spark, enumerate(texts), "item_id int, text string")
    ).collect()
    expected = [("A b. Which? ", "C d. "), ("One line", ""), ("Q\n", "A"), (None, None)]
    assert [(item.question, item.answer) for item in items] == expected


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, "so what is two and two? four", 0),
        (None, "clean", 1),
        (2, None, 2),
        (2, None, 2),
    ]
    docs = table(spark, rows, "doc_id int, text string, item_id int")
    clean_df = drop_contaminated(
        docs, table(spark, [(0, "What is two and two?", "Four")], ITEM_SCHEMA)
    )
    assert sorted(map(tuple, clean_df.collect()), key=lambda row: row[2]) == rows[1:]


def test_empty_tables(spark):
    report = contamination_report(
        make_documents_df(spark, ["a b"]), table(spark, [], ITEM_SCHEMA)
    )
    assert list(map(tuple, report.collect())) == [(0, False, 0, 0, 0, 0)]
    assert (
        find_leaks(
            make_documents_df(spark, []), table(spark, [(0, "a b", "c")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_sample_flags_exactly_the_documents_that_contain_an_item(spark, sample_dir):
    items = [
        " ".join(r.text.split())
        for r in load_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = load_table(spark, sample_dir, "documents").collect()
    expected_ids = {
        d.doc_id
        for d in docs
        if any(item in " ".join(d.text.split()) for item in items)
    }
    report = benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(docs)
    assert {row.doc_id for row in report if row.contaminated} == expected_ids != set()
