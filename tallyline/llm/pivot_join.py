"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot distance tables.

Each table row holds one fingerprint's distances to a set of *pivot* fingerprints. By the triangle
inequality, the difference between two rows in any coordinate is a lower bound on the distance
between their fingerprints. Pairs whose lower bound is too large are pruned, and only the remaining
candidates are compared exactly (Mico, Oncina and Vidal, Pattern Recognition Letters, 1994).

A table of all fingerprints would not fit in one task, so one is built per *cell*. If the bits are
split into ``max_distance + 1`` bands, two fingerprints within that distance agree on at least one
band and so share its cell. Oversized cells are split recursively on the bits that still vary within
them, until every cell is small. No matching pair is lost at any step.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrow_words import chunk_by_size
from tallyline.llm.text import bind_once
from tallyline.operators.group_totals import with_group_totals
from tallyline.storage import materialise

BITS = 64
_MAX_SUPPORTED_DISTANCE = 15
_DISTANCE_BATCH_ROWS = 2**16


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = 32,
    max_cell_rows: int = 2048,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all matching pairs.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. Each cell emits a
    spanning forest of its pairs within ``max_distance``, so even a dense cell has fewer edges than
    rows. ``num_pivots`` and ``max_cell_rows`` affect performance, not the connected components.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE or num_pivots < 1:
        raise ValueError(
            f"Give a distance from 0 to {_MAX_SUPPORTED_DISTANCE} and at least one pivot."
        )
    pivots = generate_pivots(num_pivots)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in chunk_by_size(cell_sizes, _DISTANCE_BATCH_ROWS):
                members = batch["members"][chunk].flatten().to_numpy()
                roots = _find_component_roots(
                    members.view(np.uint64), cell_sizes[chunk], pivots, max_distance
                )
                is_non_root = roots != np.arange(len(members))
                yield pa.record_batch(
                    {"one": members[is_non_root], "other": members[roots[is_non_root]]}
                )

    cells = _partition_into_cells(fingerprints, max_distance + 1, max_cell_rows)
    members = cells.groupBy("cell").agg(F.collect_set("fingerprint").alias("members"))
    return members.select("members").mapInArrow(build_edges, "one bigint, other bigint")


def generate_pivots(count: int) -> np.ndarray:
    """Generate ``count`` random fingerprints, using a fixed seed for reproducibility."""
    return np.random.default_rng(0).integers(0, 2**BITS, count, dtype=np.uint64)


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_candidate_pairs(
    distances: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs in the same cell whose pivot distances differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot. Each is compared with successive rows until that
    distance alone rules out the rest. Each iteration yields at most one pair per row.
    """
    sort_key = (
        np.repeat(np.arange(len(cell_sizes)), cell_sizes) * 2 * BITS + distances[:, 0]
    )
    order = np.argsort(sort_key, kind="stable")
    sort_key = np.append(sort_key[order], np.iinfo(np.int64).max)
    distances = distances[order]
    rows, offset = np.arange(len(order)), 1
    while len(rows := rows[sort_key[rows + offset] - sort_key[rows] <= max_distance]):
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield order[candidates], order[candidates + offset]
        offset += 1


def _find_component_roots(
    members: np.ndarray, cell_sizes: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each member's connected component, using union-find per cell."""
    roots = np.arange(len(members))
    for left, right in find_candidate_pairs(
        compute_pivot_distances(members, pivots), cell_sizes, max_distance
    ):
        is_match = np.bitwise_count(members[left] ^ members[right]) <= max_distance
        left, right = left[is_match], right[is_match]
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots


def _partition_into_cells(
    fingerprints: DataFrame, num_bands: int, max_cell_rows: int
) -> DataFrame:
    """Return (``fingerprint``, ``cell``) rows, splitting large cells and dropping singletons."""
    aggregations = {
        "size": F.count(F.lit(1)),
        "varying": F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")),
    }
    needs_split = (F.col("size") > max_cell_rows) & (
        F.bit_count("varying") >= num_bands
    )
    masks = F.array(
        *(
            F.lit(_strided_bit_mask(band, num_bands)).cast("bigint")
            for band in range(num_bands)
        )
    )
    pending, leaf_cells = fingerprints, []
    while True:
        cell = F.struct(
            "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
        )
        assignments = pending.select("fingerprint", F.explode(masks).alias("mask"))
        assignments = assignments.select("fingerprint", cell.alias("cell"))
        if leaf_cells:
            assignments = assignments.distinct()
        with_stats = with_group_totals(assignments, "cell", "fingerprint", aggregations)
        with_stats = materialise(with_stats.filter(F.col("size") > 1), "cells")
        leaf_cells.append(with_stats.filter(~needs_split).select("fingerprint", "cell"))
        pending = with_stats.filter(needs_split)
        masks = _refine_masks(F.col("varying"), num_bands)
        if pending.isEmpty():
            return reduce(DataFrame.union, leaf_cells)


def _strided_bit_mask(start: int, step: int) -> int:
    mask = sum(1 << bit for bit in range(start, BITS, step))
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def _refine_masks(varying_bits: Column, num_bands: int) -> Column:
    """Return one mask per band, covering all constant bits and its share of ``varying_bits``."""
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(BITS))
    )

    def build_mask(bits: Column, band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return bind_once(
        F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0),
        lambda bits: F.array(*(build_mask(bits, band) for band in range(num_bands))),
    )
