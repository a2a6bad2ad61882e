"""Tokenize Arrow batches of text into words without allocating a Python object per word."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyline.session import temporary_defaults

# Approximate amount of text a task processes at a time, which bounds the size of its arrays.
MAX_BATCH_BYTES = 4 * 2**20


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` starts at word index ``bounds[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    byte_spans: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def span(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word ranges within their texts, in code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuation_offsets, byte_offset)

        text_offset = to_char_offset(
            self.text_starts[np.searchsorted(self.bounds, first_word, "right") - 1]
        )
        start = self.byte_spans[first_word, 0]
        end = self.byte_spans[last_word, 1]
        return to_char_offset(start) - text_offset, to_char_offset(end) - text_offset


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that defaults the Arrow batch size limit to ``MAX_BATCH_BYTES``."""
    spark_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}
    return temporary_defaults(spark, spark_conf)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``MAX_BATCH_BYTES`` of non-null ``text``, or one larger row."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), MAX_BATCH_BYTES
        ):
            yield batch[row_slice]


def split_words(texts: pa.Array, separators: str) -> TokenizedTexts:
    """Split non-null texts on runs of ``separators``, which must be ASCII and include a space."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    text_starts = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    buffer = padded.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_starts[-1])

    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators.encode("ascii"))] = False
    word_boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))

    # The boundaries split the buffer into alternating word and separator segments.
    offsets = pa.py_buffer(np.append(word_boundaries, len(data)))
    segments = pa.Array.from_buffers(
        pa.large_string(), len(word_boundaries), [None, offsets, buffer]
    )
    encoded = segments.take(np.arange(0, len(word_boundaries), 2)).dictionary_encode()
    spans = word_boundaries.reshape(-1, 2)
    bounds = np.searchsorted(spans[:, 0], text_starts)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, data, text_starts, spans
    )
