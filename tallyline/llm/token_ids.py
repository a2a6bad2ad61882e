"""Encode batches of text as token ids using a ``tokenizers`` vocabulary file."""

import sys
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyline.llm.arrow_words import sizes_to_offsets, split_words
from tallyline.llm.text import WHITESPACE

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 512
_MARKER = "~"


def pack_token_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive groups of ``sizes`` token ids into a binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def get_worker_encoder(tokenizer_json: str, by_word: bool) -> "TextEncoder":
    """Return this Python worker's cached encoder, so its word cache is reused across tasks.

    Each process caches at most one encoder. This module is shipped again with every task, so its
    globals would not persist; the encoder is stored on a synthetic ``sys.modules`` entry instead.
    """
    worker_state = sys.modules.setdefault(
        "tallyline_worker", ModuleType("tallyline_worker")
    )
    if getattr(worker_state, "settings", None) != (tokenizer_json, by_word):
        worker_state.encoder = (WordEncoder if by_word else TextEncoder)(tokenizer_json)
        worker_state.settings = (tokenizer_json, by_word)
    return worker_state.encoder


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return self._encode(texts.to_pylist())

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, for tokenizers that split on whitespace and discard it.

    Produces the same ids as encoding the whole text, at a fraction of the cost.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        whole_text = self._encode([" one  \n\ntwo\t"])
        per_word = self._encode(["one", "two"])
        if not np.array_equal(whole_text[0], per_word[0]):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot go word by word."
            )
        self._marker = self._encode([_MARKER])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITESPACE)
        cache_indices = self._learn(words.vocabulary)
        encoded_words = self._ids.take(cache_indices[words.codes])
        sizes = pc.binary_length(encoded_words).to_numpy()
        offsets = sizes_to_offsets(sizes)[words.bounds] // ID_TYPE.itemsize
        return np.frombuffer(encoded_words.buffers()[2], ID_TYPE, offsets[-1]), np.diff(
            offsets
        )

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's index in the cache."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        matches = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(word_list), _WORDS_PER_CALL)
        encoded = (
            self._encode_each(word_list[i : i + _WORDS_PER_CALL]) for i in starts
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _encode_each(self, words: list[str]) -> pa.Array:
        """Return the packed token ids of each word.

        A single tokenizer call is cheapest, so the words are joined with a delimiter and the ids
        are split on it. Falls back to one call per word if that split is ambiguous.
        """
        ids, _ = self._encode([f" {_MARKER} ".join([*words, ""])])
        marker_indices = (
            np.flatnonzero(ids == self._marker) if len(self._marker) == 1 else ()
        )
        if len(marker_indices) == len(words):
            ids = np.delete(ids, marker_indices)
            sizes = np.diff(marker_indices, prepend=-1) - 1
        else:
            ids, sizes = self._encode(words)
        return pack_token_ids(ids, sizes)
