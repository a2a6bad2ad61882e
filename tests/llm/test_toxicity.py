"""Tests for maximal-scoring segments and the toxicity model's recall and false positive rate."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.queries import is_held_out, toxicity_scores
from tallyline.llm.segments import (
    max_segment_scores,
    find_high_scoring_segments,
    find_maximal_segments,
)
from tallyline.llm.toxicity import (
    _score_tokens,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    write_data_dir,
    edge_case_texts,
    generate_prose,
    make_texts_df,
)
from tests.support import assert_same_rows, frame

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["grumbok", "snarfle", "blarghest", "zonkwit"]
RARE_FORMS = [insult + suffix for insult in INSULTS[:2] for suffix in "abcdefghij"]
SCORES = st.lists(st.integers(-4, 4), max_size=25)


def reference_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    prefix_sums = [0, *accumulate(scores)]
    spans = [(start, end) for end in range(len(prefix_sums)) for start in range(end)]
    score, _, start, end = max(
        (
            (prefix_sums[end] - prefix_sums[start], start - end, start, end)
            for start, end in spans
        ),
        default=(0, 0, 0, 0),
    )
    if score <= 0:
        return []
    before = reference_segments(scores[:start], offset)
    after = reference_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, score), *after]


@given(st.lists(SCORES, min_size=1, max_size=4), st.integers(1, 6))
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_scan_finds_all_maximal_segments(sequences, min_score):
    offsets = np.array([0, *accumulate(map(len, sequences))])
    expected_segments = [
        reference_segments(scores, start) for scores, start in zip(sequences, offsets)
    ]
    assert find_maximal_segments(sequences[0]) == expected_segments[0]

    scores = np.array([score for sequence in sequences for score in sequence], np.int64)
    expected_high_scoring = [
        (index, *segment)
        for index, segments in enumerate(expected_segments)
        for segment in segments
        if segment[2] >= min_score
    ]
    assert (
        list(
            find_high_scoring_segments(
                scores, offsets, np.full(len(sequences), min_score)
            )
        )
        == expected_high_scoring
    )
    expected_max_scores = [
        max([*sequence, *(s for *_, s in segments)], default=0)
        for sequence, segments in zip(sequences, expected_segments)
    ]
    assert max_segment_scores(scores, offsets).tolist() == expected_max_scores


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_prose(doc_id), 0) for doc_id in range(1000)]
    for doc_id in range(1000, 1120):
        text_parts = [
            generate_prose(doc_id),
            *rng.sample(INSULTS, 2),
            rng.choice(RARE_FORMS),
        ]
        rows.append((doc_id, " ba ".join(text_parts), 1))
    # Many near-duplicates of one toxic document, containing a benign word that appears nowhere else.
    rows += [
        (2000 + n, f"{generate_prose(1001, 400)} tulip grumbok {n}", 1)
        for n in range(500)
    ]
    labelled_df = frame(spark, rows, "doc_id bigint, text string, toxic int")
    return fit_toxicity(labelled_df, labelled_df)


def test_locates_all_toxic_passages_in_long_document(spark, model):
    first = "Grumbok, snarfle 😀 zonkwit"
    second = "“blarghest” ba GRUMBOK"
    text = f"{generate_prose(5000, 20_000)} {first}! {generate_prose(5001, 20_000)} {second}"
    (result,) = score_toxicity(make_texts_df(spark, [(1, text)]), model).collect()
    assert result.score > 0.99
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]


def test_stems_generalise_and_near_duplicates_do_not_bias_benign_words(spark, model):
    rows = [
        (1, f"{generate_prose(6000)} grumbokish snarfling"),
        (2, f"tulip {generate_prose(6001)} tulip ba tulip"),
    ]
    documents = make_texts_df(spark, rows + edge_case_texts())
    filtered_df = drop_toxic_documents(documents, model)
    assert filtered_df.columns == documents.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[1:] + edge_case_texts())


def test_false_positive_rate_is_consistent_with_significance_level(spark, model):
    clean_df = make_texts_df(
        spark, [(n, generate_prose(n, 20 + n % 500)) for n in range(10_000, 12_000)]
    )
    assert (
        score_toxicity(clean_df, model, significance=0.02)
        .filter("score >= 0.5")
        .count()
        <= 60
    )


def test_short_toxic_examples_do_not_bias_common_words(spark):
    rows = [(n, generate_prose(n, 2000), 0) for n in range(300)]
    rows += [
        (n, f"{generate_prose(n, 8)} {INSULTS[n % 4]}", 1) for n in range(300, 600)
    ]
    labelled_df = frame(spark, rows, "doc_id bigint, text string, toxic int")
    unseen_rows = [
        (n, generate_prose(n, 300) + " zonkwit" * (n % 2)) for n in range(1000, 1200)
    ]
    filtered_rows = drop_toxic_documents(
        make_texts_df(spark, unseen_rows), fit_toxicity(labelled_df, labelled_df)
    ).collect()
    assert len(filtered_rows) > 95 and not any(row.doc_id % 2 for row in filtered_rows)


def test_large_vocabulary_is_not_truncated(spark):
    # Synthetic words in several Unicode scripts.
    texts = [[f"{'wéж日😀'[k % 5]}{n}x{k}" for k in range(1100)] for n in range(100)]
    rows = [(n, " ".join(text), 1) for n, text in enumerate(texts)]
    rows += [(n, generate_prose(n), 0) for n in range(100, 150)]
    labelled_df = frame(spark, rows, "doc_id bigint, text string, toxic int")
    lexicon = fit_toxicity(labelled_df, labelled_df).lexicon
    log_odds = {
        row["term"]: row["log_odds"]
        for row in lexicon.to_pylist()
        if not row["is_stem"]
    }
    assert sum(word not in log_odds for text in texts for word in text) == 0

    *_, scores = _score_tokens(pa.array([*log_odds, "0", "qq", "🙂"]), lexicon, drift=0)
    assert scores.tolist() == [round(1000 * value) for value in log_odds.values()] + [
        0,
        0,
        0,
    ]


def test_held_out_accuracy(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    eval_df = scored_df.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    positive_rate_by_label = dict(
        eval_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_dir = write_data_dir(
        tmp_path,
        documents=spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(3),
        labels=labels.withColumn("toxic", flipped_label),
    )
    scores = toxicity_scores(spark, corpus_dir).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert_same_rows(toxicity_scores(spark, flipped_dir), scores)
