"""Line-level deduplication across documents, for boilerplate such as menus, footers and notices.

Most lines are unique. Two Bloom filters over the line hashes find candidate duplicates, and only
those lines are shuffled and compared by full text. False positives add a little work but never
change the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.bloom import build_duplicate_filter
from tallyline.llm.joins import document_key, unique_column_name
from tallyline.llm.text import (
    WHITESPACE,
    ascii_lower,
    bind_once,
    index_range,
    split_lines,
)
from tallyline.operators.columns import computed_once
from tallyline.operators.hot_keys import find_hot_keys
from tallyline.storage import materialise

# A filter too large to broadcast is replicated across this many salts to reduce hot-line skew.
_FILTER_COPIES = 16
_MIN_HOT_LINES = 256


def deduplicate_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep: str = "first",
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text``.

    A line's *key* is the line trimmed of whitespace and ASCII-lowercased. If a key of at least
    ``min_length`` code points occurs in at least ``min_documents`` documents, its lines are kept
    only in the document with the smallest id (``keep="first"``) or the largest (``"last"``).

    Null or empty text counts as one empty line. Rows sharing an id count as one document but are
    all returned. Rows with a null id also count as one document, which never keeps such a line.
    The Bloom filters are broadcast if they fit in ``max_broadcast_bytes``, or else shuffle joined.
    """
    lines_to_drop = _find_lines_to_drop(
        documents, min_length, min_documents, keep, max_broadcast_bytes
    )
    texts = documents.select(document_key().alias("document"), "doc_id", "text")
    dropped = F.col("dropped")
    return texts.join(lines_to_drop, "document", "left").select(
        "doc_id",
        F.size(split_lines("text")).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce(_remove_lines(dropped), F.lit("")).alias("text"),
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep: str = "first",
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines`, keeping all rows, columns and nulls."""
    key_col = unique_column_name(documents, "document")
    dropped_col = unique_column_name(documents, "dropped")
    lines_to_drop = _find_lines_to_drop(
        documents, min_length, min_documents, keep, max_broadcast_bytes
    )
    joined = documents.withColumn(key_col, document_key()).join(
        lines_to_drop.toDF(key_col, dropped_col), key_col, "left"
    )
    return joined.withColumn("text", _remove_lines(F.col(dropped_col))).drop(
        key_col, dropped_col
    )


def find_candidate_lines(
    documents: DataFrame, min_length: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return ``document``, ``line_no`` and ``key`` for lines that may occur in other documents."""
    texts = documents.select(document_key().alias("document"), "text")

    def hash_line(line: Column) -> Column:
        # Full lowercasing is faster than ASCII-only lowercasing and can only add candidates.
        return F.when(F.length(line) >= min_length, F.xxhash64(F.lower(line)))

    hashes = texts.select(
        "document", F.transform(_trimmed_lines(), hash_line).alias("hashes")
    )
    hashes = materialise(hashes, "line-hashes")
    per_doc_hashes = hashes.select(F.explode(F.array_distinct("hashes"))).dropna()
    bloom_filter = build_duplicate_filter(per_doc_hashes, per_doc_hashes.count())
    hash_col = F.col("hash")

    if bloom_filter.size_bytes <= max_broadcast_bytes:
        candidates = (
            texts.select(
                "document", F.posexplode(_trimmed_lines()).alias("line_no", "line")
            )
            .withColumn("hash", hash_line(F.col("line")))
            .transform(computed_once, ["hash"])
            .withColumn("shard", bloom_filter.shard_of(hash_col))
            .join(F.broadcast(bloom_filter.table), "shard")
            .filter(bloom_filter.may_repeat(hash_col))
        )
    else:
        salted_filters = bloom_filter.table.withColumn(
            "copy", F.explode(index_range(F.lit(_FILTER_COPIES)))
        )
        salt = F.pmod(F.hash("document"), F.lit(_FILTER_COPIES))
        hits = (
            hashes.select("document", F.posexplode("hashes").alias("line_no", "hash"))
            .withColumns({"shard": bloom_filter.shard_of(hash_col), "copy": salt})
            .join(salted_filters.hint("shuffle_hash"), ["shard", "copy"])
            .filter(bloom_filter.may_repeat(hash_col))
            .groupBy("document")
            .agg(F.collect_set("line_no").alias("line_no"))
        )
        matched_lines = bind_once(
            _trimmed_lines(),
            lambda lines: F.transform("line_no", lambda index: lines[index]),
        )
        candidates = texts.join(hits, "document").withColumn("line", matched_lines)
        candidates = candidates.select(
            "document", F.inline(F.arrays_zip("line_no", "line"))
        )
    return candidates.select(
        "document", "line_no", ascii_lower(F.col("line")).alias("key")
    )


def _find_lines_to_drop(
    documents: DataFrame,
    min_length: int,
    min_documents: int,
    keep: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return each affected ``document`` with the line numbers to remove in ``dropped``."""
    if keep not in ("first", "last") or min_documents < 2:
        raise ValueError("Keep the 'first' or 'last' of at least two documents.")
    candidates = materialise(
        find_candidate_lines(documents, min_length, max_broadcast_bytes), "suspects"
    )
    with_frequency = _with_document_frequency(
        candidates, F.min if keep == "first" else F.max
    )
    is_canonical = F.col("document.doc_id").eqNullSafe(F.col("keeper"))
    duplicates = with_frequency.filter(
        (F.col("holders") >= min_documents) & ~is_canonical
    )
    lines_to_drop = duplicates.groupBy("document").agg(
        F.collect_set("line_no").alias("dropped")
    )
    return materialise(lines_to_drop, "drops")


def _with_document_frequency(
    candidates: DataFrame, select_canonical: Callable[[str], Column]
) -> DataFrame:
    """Add each line key's document frequency (``holders``) and canonical document id (``keeper``).

    Lines with regular keys are shuffled once. Hot keys are aggregated separately and broadcast
    back, so their lines are not shuffled.
    """
    hot_keys = find_hot_keys(candidates, "key", _MIN_HOT_LINES)
    key_window = Window.partitionBy("key")
    doc_rank = F.dense_rank().over(key_window.orderBy("document.doc_id"))
    aggregates = {
        "holders": F.max("holder_no"),
        "keeper": select_canonical("document.doc_id"),
    }
    regular_lines = (
        (candidates.filter(~hot_keys.is_hot) if hot_keys else candidates)
        .withColumn("holder_no", doc_rank)
        .withColumns(
            {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
        )
        .drop("holder_no")
    )
    if not hot_keys:
        return regular_lines
    hot_lines = candidates.filter(hot_keys.is_hot).withColumn("key", F.sha2("key", 256))
    docs_by_key = hot_lines.select("key", "document.doc_id").distinct().groupBy("key")
    key_stats = docs_by_key.agg(
        F.count(F.lit(1)).alias("holders"), select_canonical("doc_id").alias("keeper")
    )
    # Safe to broadcast: there are fewer hot keys than shuffle partitions, each a fixed-size digest.
    return regular_lines.unionByName(hot_lines.join(F.broadcast(key_stats), "key"))


def _trimmed_lines() -> Column:
    return F.transform(
        split_lines("text"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return the text without the given lines, or unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indexes = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(
            F.transform(remaining_indexes, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        bind_once(split_lines("text"), join_remaining_lines)
    )
