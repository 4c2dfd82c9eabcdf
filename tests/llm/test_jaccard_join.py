import random
import re
from itertools import combinations

import numpy as np

from cellgauge.llm import jaccard_join as joins
from cellgauge.llm.components import find_connected_components
from cellgauge.llm.minhash import NUM_HASHES, HASHES_PER_STEP, Pruning
from cellgauge.operators import joins as lookups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    table,
    generate_words,
)


def brute_force(texts):
    shingles = []
    for text in texts:
        words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
        shingles.append(
            {words[i : i + 5] for i in range(len(words) - 4)} or {words or text or ""}
        )
    class_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([class_ids[a], class_ids[b]])
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, degrees))


def test_classes_and_degrees_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_TEXTS", 24)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    rng = random.Random(3)
    original = generate_words(rng, 150)
    edit_chain = [generate_words(rng, 100)]
    shared_prefix = generate_words(rng, 60)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    boundary_case = [f"b{n}" for n in range(24)]
    word_lists = [
        apply_random_edits(rng, original, rng.randrange(4)) for _ in range(120)
    ] + edit_chain
    word_lists += [shared_prefix + generate_words(rng, 25) for _ in range(30)] + [
        boundary_case,
        boundary_case[:20],
        boundary_case[:19],
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["Two words", "two, words!"]
    )
    rng.shuffle(texts)
    result = joins.jaccard_join(make_documents_df(spark, texts)).collect()
    assert sorted(map(tuple, result)) == brute_force(texts)


def test_drop_near_duplicates_keeps_one_document_per_class(spark):
    rows = [
        (5, "a b", 1),
        (2, "A b.", 2),
        (2, "A b.", 2),
        (None, "a b", 3),
        (9, "c", 4),
    ]
    deduped_df = joins.drop_near_duplicates(
        table(spark, rows, "doc_id int, text string, class_id int")
    )
    assert sorted(map(tuple, deduped_df.collect()), key=lambda row: row[2]) == rows[1:]


def test_empty_input(spark):
    assert joins.jaccard_join(make_documents_df(spark, [])).collect() == []


def test_pruning_thresholds_match_posterior_probability():
    pruning = Pruning.at(0.8, 1e-3)
    grid = np.linspace(0, 1, 200_001)
    for step, min_matches in enumerate(pruning.least_matches, start=1):
        num_compared = step * HASHES_PER_STEP
        densities = [
            grid**m * (1 - grid) ** (num_compared - m)
            for m in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < 1e-3 <= retained_posterior

    signatures = np.zeros((3, NUM_HASHES), np.uint16)
    signatures[1, 8::10] = signatures[2, 8::2] = 1
    pairs = np.array([0, 0]), np.array([1, 2])
    assert pruning.survivors(signatures, np.zeros(3, int), *pairs)[1].tolist() == [1]
    assert pruning.survivors(signatures, np.ones(3, int), *pairs)[1].tolist() == []


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    roots = dict(
        find_connected_components(
            table(spark, edges, "node bigint, root bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | {51: 50}
