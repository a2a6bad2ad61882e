"""Test SimHash fingerprints and near-duplicate components against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from tallyline.llm import pivot_join
from tallyline.llm.queries import near_duplicate_components
from tallyline.llm.simhash import drop_near_duplicates
from tests.llm.corpus import ascii_lower, generate_prose, make_texts_df, split_words
from tests.support import assert_same_rows, frame


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {
                id(component): component for component in component_by_node.values()
            }.values(),
        )
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pairs = np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)
    return [(fingerprints[i], fingerprints[j]) for i, j in pairs]


def test_near_duplicate_components_match_brute_force(spark, corpus, corpus_dir):
    fingerprints = {doc_id: simhash(text) for doc_id, text in corpus}
    distinct = list(set(fingerprints.values()))
    expected = []
    for component in find_components(distinct, find_close_pairs(distinct, 3)):
        ids = [doc_id for doc_id, value in fingerprints.items() if value in component]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids), len(ids))
            for doc_id in ids
        ]
    assert_same_rows(near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "distance, max_cell_rows", [(3, 2048), (3, 40), (0, 2048), (6, 300)]
)
def test_similarity_edges_preserve_connectivity_in_dense_clusters_and_chains(
    spark, distance, max_cell_rows
):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(300)} | {0, 1, 2**63, 2**64 - 1}
    centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), 18)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 5))
        for _ in range(900)
    }
    for _ in range(300):
        centre ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([2, 3, 3, 4, 7]))
        )
        fingerprints.add(centre)
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]

    df = frame(spark, [(value,) for value in signed], "fingerprint bigint")
    edges = pivot_join.find_similarity_edges(
        df, distance, max_cell_rows=max_cell_rows
    ).collect()
    assert find_components(signed, edges) == find_components(
        signed, find_close_pairs(signed, distance)
    )


def test_pivot_filter_prunes_nearly_all_distant_pairs():
    fingerprints = np.random.default_rng(1).integers(0, 2**48, 1000, dtype=np.uint64)
    pivot_distances = pivot_join.compute_pivot_distances(
        fingerprints, pivot_join.generate_pivots(32)
    )
    candidate_count = sum(
        len(left)
        for left, _ in pivot_join.find_candidate_pairs(
            pivot_distances, np.array([1000]), 3
        )
    )
    assert candidate_count < 5


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(1, 3000)
    rows = [
        (9, text),
        (4, text + " tail"),
        (None, text),
        (7, None),
        (8, ""),
        (None, generate_prose(3)),
    ]
    rows += (
        [(5, generate_prose(2))] * 3
        + [(5, generate_prose(4))]
        + [(100 + i, text) for i in range(50)]
    )
    documents = make_texts_df(spark, rows)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    expected = [
        (4, text + " tail"),
        (7, None),
        (None, generate_prose(3)),
        (5, generate_prose(2)),
        (5, generate_prose(4)),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
