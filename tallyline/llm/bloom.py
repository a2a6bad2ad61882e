"""A pair of Bloom filters for detecting hashes that may occur more than once.

Each hash is added to the *seen* filter, and also to the *duplicate* filter if it was already seen.
The duplicate filter therefore contains every repeated hash plus a few false positives. Hashes are
sharded, with one bounded-size filter pair per shard, and all bits of a hash lie in one 64-bit word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.session import get_shuffle_partitions
from tallyline.storage import materialise

_HASHES_PER_SHARD = 2**20
_HASHES_PER_WORD = 4
# The low 24 bits of a hash select four bits within a word; the higher bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
# The duplicate filter is halved repeatedly as long as its fill ratio would not exceed this value.
_MAX_FILL = 0.2


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Sharded duplicate filters, as a table of ``shard`` and ``words``, and their size in bytes."""

    table: DataFrame
    shards: int
    size_bytes: int

    def shard_of(self, hash_col: Column) -> Column:
        """Return the shard that a hash belongs to."""
        return F.pmod(hash_col, F.lit(self.shards))

    def may_repeat(self, hash_col: Column) -> Column:
        """Test a hash against its shard's joined ``words``; false means it is not a duplicate."""
        words = F.col("words")
        word_index = F.shiftrightunsigned(hash_col, _WORD_SHIFT).bitwiseAND(
            F.size(words) - 1
        )
        word = F.get(words, word_index.cast("int"))
        bits = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        return reduce(Column.__and__, (F.getbit(word, bit) == 1 for bit in bits))


def build_duplicate_filter(hashes: DataFrame, num_hashes: int) -> DuplicateBloomFilter:
    """Build a duplicate Bloom filter from a column of about ``num_hashes`` 64-bit hashes.

    Each batch emits a hash at most twice, packed into one row per shard, so frequent hashes do not
    cause skew. A shard's task holds only its two filters and one batch in memory.
    """
    # An odd shard count keeps sharding independent of the hash bits that select the word and mask.
    num_shards = (
        max(
            math.ceil(num_hashes / _HASHES_PER_SHARD),
            get_shuffle_partitions(hashes.sparkSession),
        )
        | 1
    )
    num_words = 1 << math.ceil(num_hashes / num_shards / _HASHES_PER_WORD).bit_length()

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))
            values = values[np.argsort(values % num_shards, kind="stable")]
            shard_ids, offsets = np.unique(values % num_shards, return_index=True)
            packed = pa.ListArray.from_arrays(np.append(offsets, len(values)), values)
            yield pa.record_batch({"shard": shard_ids, "hashes": packed})

    def build_shard_filter(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_filter, duplicate_filter = np.zeros((2, num_words), np.uint64)
        for batch in batches:
            values, counts = np.unique(
                batch["hashes"].flatten().to_numpy(), return_counts=True
            )
            word_indexes, masks = _word_indexes_and_masks(
                values.view(np.uint64), num_words
            )
            is_duplicate = (counts > 1) | (seen_filter[word_indexes] & masks == masks)
            np.bitwise_or.at(
                duplicate_filter, word_indexes[is_duplicate], masks[is_duplicate]
            )
            np.bitwise_or.at(seen_filter, word_indexes, masks)
        compacted = pa.array([_compact_filter(duplicate_filter).view(np.int64)])
        yield pa.record_batch({"shard": [key[0].as_py()], "words": compacted})

    packed = hashes.mapInArrow(pack_by_shard, "shard bigint, hashes array<bigint>")
    filters = packed.groupBy("shard").applyInArrow(
        build_shard_filter, "shard bigint, words array<bigint>"
    )
    filters = materialise(filters, "repeat-filter")
    return DuplicateBloomFilter(
        filters, num_shards, 8 * (filters.agg(F.sum(F.size("words"))).first()[0] or 0)
    )


def _word_indexes_and_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    bits = (
        np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        for shift in _BIT_SHIFTS
    )
    return hashes >> np.uint64(_WORD_SHIFT) & np.uint64(num_words - 1), reduce(
        np.bitwise_or, bits
    )


def _compact_filter(words: np.ndarray) -> np.ndarray:
    """Shrink the filter by OR-ing its halves. Duplicates are rare, so the filter is sparse."""
    while len(words) > 1 and 2 * np.bitwise_count(words).mean() <= 64 * _MAX_FILL:
        words = np.bitwise_or(*np.split(words, 2))
    return words
