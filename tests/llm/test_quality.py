"""Tests for text quality metrics and the false rejection bound of certified cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.llm.binomial import lower_tail_p_value
from tallyline.llm.quality import apply_cutoffs, certify_cutoffs
from tallyline.llm.queries import quality_verdicts
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, frame

METRICS_SCHEMA = (
    "doc_id bigint, stratum string, severity double, base_failed boolean, quality int"
)


def reference_text_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_verdicts_match_reference_metrics_and_labels(spark, corpus, corpus_dir):
    rows = quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(i, *reference_text_metrics(text)) for i, text in corpus],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(
        spark.read.parquet(f"{corpus_dir}/labels.parquet").drop("toxic").collect()
    )
    eval_rows = [
        r for r in rows if r.cutoff and not r.base_failed and r.doc_id in labels
    ]
    assert sum(row.kept != labels[row.doc_id] for row in eval_rows) < 0.02 * len(
        eval_rows
    )


def test_lower_tail_p_value_matches_binomial_cdf(spark):
    def reference_cdf(successes: int, trials: int) -> float:
        def log_pmf(k: int) -> float:
            log_coefficient = (
                math.lgamma(trials + 1)
                - math.lgamma(k + 1)
                - math.lgamma(trials - k + 1)
            )
            return log_coefficient + k * math.log(0.05) + (trials - k) * math.log(0.95)

        return math.fsum(math.exp(log_pmf(k)) for k in range(successes + 1))

    cases = [(0, 1), (0, 59), (1, 21), (3, 100), (21, 500), (49, 1000), (49_600, 10**6)]
    df = frame(spark, [*cases, (5, 100), (0, 0), (7, 7)], "hits bigint, trials bigint")
    actual = [
        row[0]
        for row in df.select(lower_tail_p_value(df.hits, df.trials, 0.05)).collect()
    ]
    assert actual == pytest.approx(
        [*(reference_cdf(*case) for case in cases), 1, 1, 1], rel=1e-7
    )


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    rng, rows = random.Random(0), []
    # In stratum n, good documents have severities up to n. Many more bad documents overlap that
    # range, so the bound must hold even though a lower cutoff would catch more of them.
    for max_good_severity in range(1, 21):
        severities = [(max_good_severity * rng.random(), 1) for _ in range(600)]
        severities += [
            (max_good_severity * rng.uniform(0.5, 1.5), 0) for _ in range(3000)
        ]
        rows += [
            (len(rows) + n, str(max_good_severity), severity, False, label)
            for n, (severity, label) in enumerate(severities)
        ]
    metrics_df = frame(spark, rows, METRICS_SCHEMA)
    cutoffs = certify_cutoffs(metrics_df, metrics_df, max_false_rejection=0.2).collect()
    true_rates = [1 - row.cutoff / int(row.stratum) for row in cutoffs]
    assert (
        len(true_rates) == 20 and max(true_rates) <= 0.2 and sum(true_rates) > 20 * 0.08
    )
    assert all(row.p_value <= 0.05 / 20 for row in cutoffs)
    assert all(
        row.thresholds.symbols == pytest.approx(0.1 * row.cutoff) for row in cutoffs
    )


def test_no_cutoff_is_applied_to_stratum_with_too_few_labels(spark):
    # 59 examples with no false rejections would certify one stratum, but two strata need 72 each.
    rows = [(n, "few", 0.1, False, 1) for n in range(71)] * 2
    rows += [(100 + n, None, 0.1, False, 1) for n in range(72)]
    rows += [(200, "few", 50.0, False, 0), (201, None, 50.0, False, 0)]
    rows += [(202, "new", 50.0, False, None), (203, "few", 0.0, True, 1)]
    metrics_df = frame(spark, rows, METRICS_SCHEMA)
    verdicts_df = apply_cutoffs(metrics_df, certify_cutoffs(metrics_df, metrics_df))
    assert_same_rows(
        verdicts_df.filter(~F.col("kept")).select("doc_id"), [(201,), (203,)]
    )
