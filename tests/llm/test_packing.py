import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellgauge.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_bins,
)
from cellgauge.llm.queries import packed_pieces
from cellgauge.llm.tokens import CachingEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, table

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "a",
    "é",
    "'s",
    "12",
    ".",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def assert_contiguous(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer_ids(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = CachingEncoder(read_tokenizer_definition(name))

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    totals = {
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    }
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_plan_beats_greedy_packing_and_does_not_grow_with_the_corpus():
    # Best-fit decreasing would pair the length-3 items and need a third more bins.
    assert list(plan_bins({3: 2 * 10**12, 2: 4 * 10**12}, 7)) == [
        ({3: 1, 2: 2}, 2 * 10**12)
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31] + [
        " b" * (n % 9) for n in range(60)
    ]
    rows = [(n, text, "x") for n, text in enumerate(texts)] + [
        (None, "no id", "x"),
        (3, "?!", "x"),
    ]
    pieces = pack_documents(
        table(spark, rows, "doc_id int, text string, length string"), None, 16
    )
    sequences = {
        s.sequence_id: s.input_ids for s in assemble_sequences(pieces).collect()
    }
    pieces = pieces.collect()

    assert_contiguous(pieces, 16)
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert piece.piece == 0 or (piece.length, piece.start) == (
            16,
            len(reconstructed[piece.doc_id]),
        )
        reconstructed[piece.doc_id] += ids
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text, _ in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert reconstructed == expected


def test_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_sample_sequence_count_is_near_optimal(spark, sample_dir):
    sequence_lengths = assert_contiguous(
        packed_pieces(spark, sample_dir).collect(), 2048
    )
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 2048 + 1
