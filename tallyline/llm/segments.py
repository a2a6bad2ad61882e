"""All maximal-scoring segments of a sequence of scores (Ruzzo and Tompa, ISMB 1999)."""

from collections.abc import Iterator, Sequence

import numpy as np


def find_maximal_segments(scores: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return (start, end, score) for every maximal-scoring segment, in one linear-time pass.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either
    side of it. Every non-empty prefix and suffix of a segment has a positive score.
    """
    # Each entry holds the start, the end, the cumulative sums before and after the segment, and
    # the index of the nearest earlier entry that starts at a lower cumulative sum.
    segments: list[tuple[int, int, int, int, int]] = []
    total = 0
    for index, score in enumerate(scores):
        start, before, total = index, total, total + score
        if score <= 0:
            continue
        predecessor = len(segments) - 1
        while True:
            while predecessor >= 0 and segments[predecessor][2] >= before:
                predecessor = segments[predecessor][4]
            if predecessor < 0 or segments[predecessor][3] >= total:
                break
            start, _, before, _, next_predecessor = segments[predecessor]
            del segments[predecessor:]
            predecessor = next_predecessor
        segments.append((start, index + 1, before, total, predecessor))
    return [(start, end, after - before) for start, end, before, after, _ in segments]


def find_high_scoring_segments(
    scores: np.ndarray, offsets: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (sequence, start, end, score) for maximal segments meeting their sequence's threshold.

    Sequence ``i`` is ``scores[offsets[i]:offsets[i + 1]]``. A maximal segment lies within a region
    where the best score ending at each position stays positive, and cannot exceed that region's
    peak. Only the few regions that reach the threshold therefore need an element-wise scan.
    """
    starts, ends, peaks, seq_ids = _find_positive_regions(scores, offsets)
    is_candidate = peaks >= thresholds[seq_ids]
    for seq_id, start, end in zip(
        *(column[is_candidate].tolist() for column in (seq_ids, starts, ends))
    ):
        for rel_start, rel_end, score in find_maximal_segments(
            scores[start:end].tolist()
        ):
            if score >= thresholds[seq_id]:
                yield seq_id, start + rel_start, start + rel_end, score


def max_segment_scores(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each sequence's maximum segment score (possibly negative), or 0 if it is empty."""
    max_scores = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    max_scores[non_empty] = np.maximum.reduceat(scores, offsets[:-1][non_empty])
    _, _, peaks, seq_ids = _find_positive_regions(scores, offsets)
    np.maximum.at(max_scores, seq_ids, peaks)
    return max_scores


def _find_positive_regions(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, end, peak score and sequence index of each positive region.

    A positive region is a run of positions at each of which a positive-scoring segment ends.
    """
    # Isolate the sequences by inserting a negative sentinel, which outweighs all positive scores
    # combined, before each sequence and at the end.
    sentinel = -1 - int(np.maximum(scores, 0).sum())
    prefix_sums = np.cumsum(np.insert(scores.astype(np.int64), offsets, sentinel))
    max_ending_here = prefix_sums - np.minimum.accumulate(prefix_sums)
    starts, ends = (np.flatnonzero(np.diff(max_ending_here > 0)) + 1).reshape(-1, 2).T
    peaks = (
        np.maximum.reduceat(max_ending_here, starts)
        if len(starts)
        else max_ending_here[:0]
    )
    sentinel_counts = np.searchsorted(offsets + np.arange(len(offsets)), starts)
    return starts - sentinel_counts, ends - sentinel_counts, peaks, sentinel_counts - 1
