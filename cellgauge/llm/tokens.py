"""Batch tokenization of texts into token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cellgauge.llm.batches import from_binary, sizes_to_offsets, concat_ranges

# An encoder clears its cache when the cached words exceed this many bytes.
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 20_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class CachingEncoder:
    """Produces the ids of ``Tokenizer.encode`` without special tokens, caching them per word.

    A byte-level BPE never merges across the space before a word, so texts are split there. With
    any other kind of tokenizer, each text is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_leads = _word_leads(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Null texts have no tokens."""
        data, text_offsets = from_binary(texts.fill_null(""), np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        # Skip a space that ends a text, since the following byte belongs to the next text.
        spaces = spaces[
            self._word_leads[data[spaces + 1]] & ~np.isin(spaces + 1, text_offsets)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._numbers(words.dictionary)[words.indices.to_numpy()]
        token_counts = self._sizes[cache_indices]
        token_ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return (
            token_ids,
            sizes_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = (
                new_words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            self._ids = np.concatenate([self._ids, np.array(encoded.ids, np.int32)])
            self._sizes = np.concatenate([self._sizes, token_counts])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.int32)
        self._sizes = np.zeros(0, np.int64)


def _word_leads(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values whose preceding space is a safe split point."""
    is_word_start = np.zeros(256, bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    ):
        is_word_start[ord("!") :] = True
        is_word_start[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
    return is_word_start
