"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a pivot-based similarity join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.arrow_words import (
    sizes_to_offsets,
    chunk_by_size,
    limit_arrow_batch_size,
)
from tallyline.llm.joins import document_key, unique_column_name, join_lookup
from tallyline.llm.pivot_join import BITS, find_similarity_edges
from tallyline.llm.text import ascii_lower, null_to_empty, shingle_hashes
from tallyline.operators.components import with_connected_component
from tallyline.operators.group_totals import with_group_totals
from tallyline.storage import materialise

_HASH_BATCH_SIZE = 2**19
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``document`` key and SimHash ``fingerprint``.

    The fingerprint is the bitwise majority of the shingle hashes, computed after lowercasing ASCII
    letters. It is zero for text that is null or has no words.
    """

    def compute_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["hashes"].value_lengths().to_numpy()
            for chunk in chunk_by_size(sizes, _HASH_BATCH_SIZE):
                bits = _majority_bits(
                    batch["hashes"][chunk].flatten().to_numpy(), sizes[chunk]
                )
                yield pa.record_batch(
                    {"document": batch["document"][chunk], "fingerprint": bits}
                )

    hashes = shingle_hashes(ascii_lower(null_to_empty("text")), shingle_words)
    hashed_df = documents.select(
        document_key().alias("document"), hashes.alias("hashes")
    )
    key_type = hashed_df.schema["document"].dataType.simpleString()
    simhash_df = hashed_df.mapInArrow(
        compute_simhash, f"document {key_type}, fingerprint bigint"
    )
    with limit_arrow_batch_size(documents.sparkSession):
        return materialise(simhash_df, "fingerprints")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its smallest document id. Texts
    without words are matched like any others. Duplicate rows are preserved and each is counted.
    Rows with a null id are matched too, but ``component_id`` is null only if all its ids are.
    """
    simhash_df = fingerprints(documents, shingle_words)
    groups_df = join_lookup(
        simhash_df,
        _find_components(simhash_df, max_distance),
        ["fingerprint"],
        "document",
    )
    component_id = F.col("keeper.doc_id").alias("component_id")
    return groups_df.select(
        "document.doc_id", "fingerprint", component_id, "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    key_col = unique_column_name(documents, "document")
    rank_col = unique_column_name(documents, "place")
    simhash_df = fingerprints(documents, shingle_words)
    canonical_df = _find_components(simhash_df, max_distance).filter(
        F.col("first.document") == F.col("keeper")
    )
    keyed_df = documents.withColumn(key_col, document_key())
    matched_df = keyed_df.join(
        canonical_df.select(F.col("keeper").alias(key_col)), key_col, "left_semi"
    )
    ranked_df = matched_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(key_col, rank_col)


def _find_components(simhash_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``first`` document, ``keeper`` and ``component_size`` per distinct fingerprint.

    ``keeper`` is the component's canonical document. Fingerprints are deduplicated before any
    join, so exact duplicates do not add to the join cost.
    """
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("lacks_id"), "document")
    distinct_df = simhash_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    distinct_df = materialise(distinct_df, "distinct-fingerprints")
    edges = find_similarity_edges(distinct_df.select("fingerprint"), max_distance)
    aggs = {"keeper": F.min("first")["document"], "component_size": F.sum("copies")}
    components_df = with_connected_component(distinct_df, "fingerprint", edges)
    with_totals_df = with_group_totals(components_df, "component", "fingerprint", aggs)
    return with_totals_df.select("fingerprint", "first", *aggs)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each consecutive group of ``sizes`` hashes; ties give 0."""
    counts = np.zeros((len(sizes), BITS), np.int64)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    if len(starts):
        # Each addition updates eight one-byte counters, so cap blocks at 255 to avoid overflow.
        block_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
        first_blocks = np.searchsorted(block_starts, starts)
        for bit in range(8):
            lanes = hashes.view(np.uint64) >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE
            sums = (
                np.add.reduceat(lanes, block_starts)
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)
            )
            counts[sizes > 0, bit::8] = np.add.reduceat(
                sums, first_blocks, dtype=np.int64
            )
    return (
        np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
