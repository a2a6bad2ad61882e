"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID
(the ``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in the same way,
halving each document until one ID remains. Two texts are equal if and only if they reduce to the
same ID at the same level. Hashes only control partitioning, so collisions cannot merge texts.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.joins import document_key
from tallyline.llm.text import WHITESPACE, bind_once, null_to_empty
from tallyline.operators.group_totals import with_group_totals
from tallyline.operators.hot_keys import HotKeys, find_hot_keys
from tallyline.storage import materialise

# Number of sort buckets. A value ID encodes a bucket and a rank within that bucket.
_BUCKETS = 2**24
_MIN_HOT_ROWS = 512
_SAMPLING_MODULUS = 16
_EXPLODE_CHUNK_SIZE = 1024


def remove_whitespace(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes with all whitespace removed. Null becomes empty bytes."""
    stripped = null_to_empty(text)
    for character in WHITESPACE:
        stripped = F.replace(stripped, F.lit(character))
    return stripped.cast("binary")


def assign_content_ids(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Assign each distinct ``document`` a content ID, ``identity``, shared only by equal texts.

    IDs are only comparable within one call. Long texts are distributed across tasks. ``length``
    and ``text_sha256`` are attached to a document's first block to avoid rereading the text, as is
    ``copies``, the number of rows with the same id and text.
    """
    if block_bytes < 1:
        raise ValueError("A block must have at least one byte.")
    # Hot key detection only affects partitioning, so a sample is sufficient.
    sample = _split_into_blocks(
        documents.sample(1 / _SAMPLING_MODULUS, seed=0), block_bytes
    )
    hot_keys = find_hot_keys(sample, "value", _MIN_HOT_ROWS // _SAMPLING_MODULUS)
    blocks = _split_into_blocks(documents, block_bytes)
    level_results = []
    for level in count():
        value_ids = _assign_value_ids(blocks, hot_keys)
        content_id = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        resolved = value_ids.filter(F.col("last") == 0)
        level_results.append(
            resolved.select("document", content_id, "facts.*", "copies")
        )
        unresolved = value_ids.filter(F.col("last") > 0)
        if unresolved.isEmpty():
            combined = reduce(DataFrame.union, level_results)
            return combined.groupBy(combined.drop("copies").columns).agg(
                F.sum("copies").alias("copies")
            )
        blocks = _pair_adjacent_ids(unresolved)
        hot_keys = find_hot_keys(blocks, "value", _MIN_HOT_ROWS)


def exact_duplicates(documents: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match ignoring whitespace; null is treated as empty. Each group
    keeps the text with the most code points, breaking ties by smallest id, with null ids last.
    Duplicate rows are all returned and counted, and exactly one row per group is marked as kept.
    ``text_sha256`` is the digest of the text without whitespace, for comparison across runs; it is
    not used for grouping.
    """
    content_ids = assign_content_ids(documents, block_bytes)
    has_null_id = F.col("document.doc_id").isNull()
    sort_key = F.struct(-F.col("length"), has_null_id, "document")
    aggregates = {"keeper": F.min(sort_key)["document"], "group_size": F.sum("copies")}
    grouped = with_group_totals(
        materialise(content_ids, "identities"), "identity", "document", aggregates
    )
    return _explode_copies(grouped).select(
        "document.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("document") == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def _explode_copies(documents: DataFrame) -> DataFrame:
    """Emit one row per ``copy`` from 1 to ``copies``, exploding in chunks to keep arrays small."""
    chunk_starts = F.explode(F.sequence(F.lit(1), "copies", F.lit(_EXPLODE_CHUNK_SIZE)))
    chunk = F.sequence(
        "copy", F.least(F.col("copy") + _EXPLODE_CHUNK_SIZE - 1, "copies")
    )
    return documents.withColumn("copy", chunk_starts).withColumn(
        "copy", F.explode(chunk)
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's ``value`` and ``position``, and the ``last`` position in its document."""

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        blocks = F.transform(
            starts, lambda start: F.substr(data, start, F.lit(block_bytes))
        )
        metadata = F.struct(
            length.alias("length"), F.sha2(data, 256).alias("text_sha256")
        )
        return F.array(F.struct(blocks.alias("blocks"), metadata.alias("facts")))

    length = F.length(null_to_empty("text"))
    texts = documents.select(document_key().alias("document"), "text")
    block_arrays = texts.select(
        "document", F.inline_outer(bind_once(remove_whitespace("text"), split_bytes))
    )
    block_arrays = block_arrays.withColumn("last", F.size("blocks") - 1)
    exploded_blocks = F.posexplode("blocks").alias("position", "value")
    block_rows = block_arrays.select("document", "last", "facts", exploded_blocks)
    is_first = F.col("position") == 0
    return block_rows.withColumns(
        {"facts": F.when(is_first, F.col("facts")), "copies": is_first.cast("long")}
    )


def _assign_value_ids(blocks: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Replace each block's ``value`` with an ID, ``name``, shared only by equal values.

    Equal values hash to the same bucket. Hot values are spread across buckets to avoid skew, so
    each initially gets several IDs, which are then replaced by their minimum.
    """
    is_hot = hot_keys.is_hot if hot_keys else F.lit(False)
    bucket_hash = F.when(is_hot, F.xxhash64("document", "position")).otherwise(
        F.xxhash64("value")
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy("value"))
        .cast("bigint")
    )
    ranked = blocks.withColumn("bucket", F.pmod(bucket_hash, F.lit(_BUCKETS))).select(
        "document",
        "position",
        "last",
        "facts",
        "copies",
        (rank * _BUCKETS + F.col("bucket")).alias("name"),
        F.when(is_hot, F.col("value")).alias("hot_value"),
    )
    ranked = materialise(ranked, "names")
    if not hot_keys:
        return ranked.drop("hot_value")
    # Safe to broadcast: there are fewer hot values than shuffle partitions, each at most one block.
    min_ids = (
        ranked.dropna(subset="hot_value")
        .groupBy("hot_value")
        .agg(F.min("name").alias("least"))
    )
    joined = ranked.join(F.broadcast(min_ids), "hot_value", "left")
    return joined.withColumn("name", F.coalesce("least", "name")).drop(
        "hot_value", "least"
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing each even-position ID with the next ID, or 0 at the end."""
    is_even = F.col("position") % 2 == 0
    left = F.max(F.when(is_even, F.col("name"))).alias("left")
    right = F.max(F.when(is_even, 0).otherwise(F.col("name"))).alias("right")
    parent_positions = (
        F.shiftright(name, 1).alias(name) for name in ("position", "last")
    )
    pairs = value_ids.groupBy("document", *parent_positions)
    metadata_aggregates = (
        F.max("facts").alias("facts"),
        F.sum("copies").alias("copies"),
    )
    return pairs.agg(*metadata_aggregates, F.struct(left, right).alias("value"))
