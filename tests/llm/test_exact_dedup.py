"""Tests for exact deduplication: texts share a content ID only when they are duplicates."""

from collections import defaultdict
from itertools import product

import duckdb

from tallyline.llm import exact_dedup
from tallyline.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import write_data_dir, generate_prose, make_texts_df
from tests.support import assert_same_rows


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(exact_duplicate_groups(spark, corpus_dir), expected)


def test_duplicate_rows_are_preserved_and_match_reference_sql(spark, tmp_path):
    long_text = generate_prose(1, 400)
    rows = (
        [(1, long_text)] * 3 + [(2, long_text)] * 2 + [(1, "a b")] * 2500 + [(3, "ab")]
    )
    rows += [(None, None)] * 1024 + [(None, "")]
    data_dir = write_data_dir(tmp_path, documents=make_texts_df(spark, rows))
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert len(expected) == len(rows)
    assert_same_rows(exact_duplicate_groups(spark, data_dir), expected)


def test_content_ids_are_exact_with_hash_collisions_and_hot_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 3)
    texts = [
        "".join(letters) for size in range(8) for letters in product("aé", repeat=size)
    ]
    rows = list(
        enumerate(texts + [" ".join(text) for text in texts] + ["aaaaaaaaaaaaa"] * 1500)
    )
    texts_by_content_id = defaultdict(set)
    result = exact_dedup.assign_content_ids(
        make_texts_df(spark, rows), block_bytes=3
    ).collect()
    for document, content_id, *_ in result:
        texts_by_content_id[content_id].add(rows[document.doc_id][1].replace(" ", ""))
    assert len(result) == len(rows)
    assert [len(group) for group in texts_by_content_id.values()] == [1] * (
        len(texts) + 1
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (5, "a b"),
        (3, "ab"),
        (9, "a\tb"),
        (None, "ab "),
        (1, None),
        (2, ""),
        (4, "\n"),
    ]
    rows += [(6, "Ab"), (6, "Ab"), (7, "a\u00a0b")]
    result = exact_dedup.exact_duplicates(make_texts_df(spark, rows)).drop(
        "text_sha256"
    )
    expected = [
        (5, 5, 4, True),
        (3, 5, 4, False),
        (9, 5, 4, False),
        (None, 5, 4, False),
    ]
    expected += [(1, 4, 3, False), (2, 4, 3, False), (4, 4, 3, True)]
    assert_same_rows(
        result, [*expected, (6, 6, 2, True), (6, 6, 2, False), (7, 7, 1, True)]
    )
