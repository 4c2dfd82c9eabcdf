import random

import pytest

from cellgauge.llm import line_dedup
from cellgauge.llm.line_dedup import deduplicate_lines
from cellgauge.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    table,
    generate_words,
)


def brute_force(texts, threshold):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if words and any(
                len(words & other) / len(words | other) >= threshold for other in seen
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.append(words)
        results.append((doc_id, text and "\n".join(retained_lines), removed_indices))
    return results


@pytest.mark.parametrize("threshold, broadcast_bytes", [(0.8, 2**26), (0.55, 0)])
def test_removed_lines_match_brute_force(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng, lines = random.Random(7), ["", " ", "Tab\tand  CASE\r", "case and tab"]
    for size in [1, 2, 4, 5, 9, 10, 20, 45, 70, 90, 140, 400] * 2:
        original = generate_words(rng, size, 10**5)
        lines += [
            " ".join(apply_random_edits(rng, original, rng.randrange(size // 4 + 2)))
            for _ in range(20)
        ]
    for size in (5, 10, 80, 160, 320):
        boundary_case = [f"b{size}.{n}" for n in range(size)]
        lines += map(
            " ".join,
            [
                boundary_case,
                boundary_case[size // 5 :],
                boundary_case[: -size // 5 - 1],
            ],
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts += EDGE_CASE_TEXTS * 2 + texts[:2]
    result = deduplicate_lines(make_documents_df(spark, texts), threshold).collect()
    assert sorted(map(tuple, result)) == brute_force(texts, threshold)


def test_skewed_near_duplicate_group_is_salted_and_matches_brute_force(
    spark, monkeypatch
):
    staged_tables = {}
    original_staged = line_dedup.staged
    monkeypatch.setattr(line_dedup, "LINES_PER_SALT", 10)
    monkeypatch.setattr(
        line_dedup,
        "staged",
        lambda df, purpose: staged_tables.setdefault(
            purpose, original_staged(df, purpose)
        ),
    )
    rng = random.Random(9)
    original = generate_words(rng, 30, 10**5)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(6)))
        for _ in range(200)
    ]
    texts += [" ".join(generate_words(rng, 5, 9)) for _ in range(200)]
    texts += [" ".join(generate_words(rng, 30, 10**5)) for _ in range(200)]
    rng.shuffle(texts)
    result = deduplicate_lines(make_documents_df(spark, texts)).collect()
    assert sorted(map(tuple, result)) == brute_force(texts, 0.8)
    assert staged_tables["suspect-lines"].groupBy().max("salts").first()[0] > 10


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [("v", 1, "a\nb\nb", "x"), ("v", 1, "a\nb\nb", "x"), ("w", None, "a", "x")]
    docs = table(
        spark, rows, "version string, doc_id int, text string, removed_lines string"
    )
    result = sorted(map(tuple, deduplicate_lines(docs).collect()))
    assert result == [
        ("v", 1, "b", [0, 2]),
        ("v", 1, "b", [0, 2]),
        ("w", None, "a", []),
    ]


def test_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []
