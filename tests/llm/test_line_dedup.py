"""Tests for line deduplication: Bloom filters miss no duplicates and output matches a reference."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyline.llm.bloom import build_duplicate_filter
from tallyline.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    find_candidate_lines,
)
from tallyline.llm.queries import (
    TEXTS_WITHOUT_REPEATED_LINES_SQL,
    texts_without_repeated_lines,
)
from tests.llm.corpus import (
    WHITESPACE_CHARS,
    ascii_lower,
    edge_case_texts,
    generate_prose,
    make_texts_df,
)
from tests.support import assert_same_rows

FOOTER = "Subscribe to our newsletter"


def reference_line_dedup(rows, select_owner) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(WHITESPACE_CHARS))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        k: select_owner(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(TEXTS_WITHOUT_REPEATED_LINES_SQL).fetchall()
    assert_same_rows(texts_without_repeated_lines(spark, corpus_dir), expected)


@pytest.mark.parametrize("keep, max_broadcast_bytes", [("first", 2**20), ("last", 0)])
def test_edge_cases_with_broadcast_and_joined_filters(spark, keep, max_broadcast_bytes):
    rows = edge_case_texts() + [
        (n, f"{generate_prose(100 + n, 20)}\n{FOOTER}") for n in range(1, 60)
    ]
    rows += [(0, f"\t{FOOTER.upper()} \r\n\n{FOOTER}"), (60, f"{FOOTER}\n" * 20_000)]
    rows += [(70 + n, "😀" * 19 + "\n" + "😀" * 20) for n in range(3)]
    rows += [(80, "É" * 20), (81, "É" * 20), (82, "é" * 20), (83, "é" * 20 + "\u00a0")]
    rows += [
        (90, "only in two documents\n" * 5),
        *[(91, f"only in two documents\n{FOOTER}")] * 3,
    ]
    result = deduplicate_lines(
        make_texts_df(spark, rows), 20, 3, keep, max_broadcast_bytes
    )
    assert_same_rows(
        result, reference_line_dedup(rows, min if keep == "first" else max)
    )


def test_preserves_columns_and_drops_duplicate_lines_from_null_ids(spark):
    rows = [
        (None, f"a\n{FOOTER}"),
        (2, FOOTER),
        (2, f"b\n{FOOTER}"),
        (3, f"{FOOTER}\nc"),
    ]
    documents = make_texts_df(spark, [*rows, (3, "d\ne"), (4, None)])
    cleaned = drop_repeated_lines(documents)
    assert cleaned.columns == documents.columns
    expected = [
        (None, "a"),
        (2, FOOTER),
        (2, f"b\n{FOOTER}"),
        (3, "c"),
        (3, "d\ne"),
        (4, None),
    ]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    id_hash = F.xxhash64("id")
    ids = spark.range(200_000, numPartitions=5).union(spark.range(0, 200_000, 50))
    bloom_filter = build_duplicate_filter(ids.select(id_hash.alias("hash")), 204_000)
    probes = spark.range(200_000).withColumn("shard", bloom_filter.shard_of(id_hash))
    grouped = probes.join(bloom_filter.table, "shard").groupBy(F.col("id") % 50 == 0)
    hit_rates = dict(
        grouped.agg(F.avg(bloom_filter.may_repeat(id_hash).cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.01
    assert bloom_filter.size_bytes < 10 * 4000


def test_unique_lines_are_not_shuffled(spark):
    documents = make_texts_df(
        spark, [(n, f"{generate_prose(n)}\n{FOOTER}") for n in range(500)]
    )
    assert 500 <= find_candidate_lines(documents, 20, 2**20).count() < 500 + 0.02 * 5000
