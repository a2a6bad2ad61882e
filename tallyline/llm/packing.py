"""Build training sequences by power-of-two decomposition.

Each document is split according to the binary representation of its length, longest piece first.
Each piece is its own sequence, so none crosses a document boundary or needs padding. Sequences are
bucketed by length, and each bucket is divided into batches of equal token count (Pouransari et al.,
"Dataset Decomposition", NeurIPS 2024).
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.arrow_words import sizes_to_offsets, split_text_batches
from tallyline.llm.text import null_to_empty
from tallyline.llm.token_ids import pack_token_ids, get_worker_encoder
from tallyline.session import get_shuffle_partitions
from tallyline.storage import materialise

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_MAX_SHARD_BITS = 16


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and split the token ids into pieces.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, encoded as
    little-endian uint32. A long document starts with as many ``max_length`` pieces as fit. Null or
    empty text yields only the EOS token. Duplicate rows and rows with a null id are processed too.

    ``tokenizer_file`` only needs to be readable on the driver. Set ``by_word`` for a tokenizer
    that discards whitespace: it produces the same ids several times faster.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("The greatest sequence length must be a power of two.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = get_worker_encoder(tokenizer_broadcast.value, by_word)
        for batch in split_text_batches(batches):
            token_ids, doc_lengths = encoder.encode(batch["text"])
            ids_with_eos = np.insert(token_ids, np.cumsum(doc_lengths), eos_token_id)
            yield _pieces(batch["doc_id"], ids_with_eos, doc_lengths + 1, max_length)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def bucket_sequences(
    pieces: DataFrame, batch_tokens: int = 2**19, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``batch_id`` to pieces, keeping their other columns.

    Sequence ids are consecutive from 0, ordered by descending bucket length and then by a seeded
    hash within each bucket. ``offset``, the position of a piece in its sequence, is always 0. Each
    batch holds ``batch_tokens`` tokens from one bucket; only a bucket's last batch may hold fewer.

    Each bucket is numbered in shards, which are ranges of the hash. This avoids processing a whole
    bucket in one task and keeps the ids independent of the input partitioning.
    """
    if batch_tokens < 1 or batch_tokens & (batch_tokens - 1):
        raise ValueError("The number of tokens in a batch must be a power of two.")
    pieces = materialise(pieces, "pieces")
    shard_bits = min(
        (4 * get_shuffle_partitions(pieces.sparkSession)).bit_length(), _MAX_SHARD_BITS
    )
    sort_hash = F.xxhash64("doc_id", "start", F.lit(seed))
    sharded = pieces.withColumn("_shard", F.shiftright(sort_hash, 64 - shard_bits))
    batch_size = F.greatest(F.expr(f"{batch_tokens} div length"), F.lit(1))

    # One row per (length, shard): at most 2 ** 16 rows for each power-of-two length.
    shard_counts = sharded.groupBy("length", "_shard").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    row_count = F.col("_rows")
    batch_count = F.ceil(row_count / batch_size)
    length_window = Window.partitionBy(F.col("length") > 0).orderBy(F.desc("length"))
    buckets = shard_counts.groupBy("length").agg(F.sum(row_count).alias("_rows"))
    buckets = buckets.select(
        "length",
        (F.sum(row_count).over(length_window) - row_count).alias("_first_sequence"),
        (F.sum(batch_count).over(length_window) - batch_count).alias("_first_batch"),
    )
    preceding_rows = (
        F.sum(row_count).over(Window.partitionBy("length").orderBy("_shard"))
        - row_count
    )
    shard_offsets = shard_counts.select(
        "length", "_shard", preceding_rows.alias("_earlier")
    ).join(buckets, "length")

    shard_window = Window.partitionBy("length", "_shard").orderBy(
        sort_hash, "doc_id", "start", "doc_tokens"
    )
    ranked = sharded.withColumn("_rank", F.row_number().over(shard_window) - 1)
    ranked = ranked.join(F.broadcast(shard_offsets), ["length", "_shard"])
    index_in_bucket = F.col("_earlier") + F.col("_rank")
    return ranked.select(
        *pieces.columns,
        (F.col("_first_sequence") + index_in_bucket).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        (F.col("_first_batch") + F.floor(index_in_bucket / batch_size)).alias(
            "batch_id"
        ),
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split the concatenated token ids of a batch of documents into power-of-two pieces."""
    powers = max_length >> np.arange(max_length.bit_length(), dtype=np.int64)
    piece_counts = doc_lengths[:, None] // powers
    piece_counts[:, 1:] &= 1
    piece_lengths = np.repeat(np.tile(powers, len(doc_lengths)), piece_counts.ravel())
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts.sum(axis=1))
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": sizes_to_offsets(piece_lengths)[:-1]
        - sizes_to_offsets(doc_lengths)[doc_indices],
        "length": piece_lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "ids": pack_token_ids(token_ids, piece_lengths).cast(pa.binary()),
    }
    return pa.record_batch(columns)
