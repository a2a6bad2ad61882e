"""Tests for data mixing: raked rates match the target margins, and samples match the rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.mixing import (
    Margin,
    draw_copy_counts,
    fit_mixture,
    infer_keyword_topic,
    sample_mixture,
)
from tallyline.llm.queries import mixture_draws
from tests.llm.corpus import make_texts_df, with_conflicting_columns
from tests.support import assert_same_rows, frame

METADATA_SCHEMA = (
    "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
)
TARGET_SHARES = {
    "source": {"web": 5, "books": 3, "code": 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 1, "1": 1},
}


def sum_tokens_by(rows, group_column: str, weight_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += (row.n_tokens or 0) * row[weight_column]
    return totals


@pytest.fixture(scope="module")
def facts(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices([0, 1], [2 if lang == "en" else 1, 1])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return frame(spark, rows, METADATA_SCHEMA)


def test_rates_match_reference_raking_and_samples_match_rates(facts):
    margins = [Margin(column, shares) for column, shares in TARGET_SHARES.items()]
    mixture = fit_mixture(facts, margins, budget=0.2, tolerance=1e-8)
    rows = draw_copy_counts(facts, mixture).collect()

    def cell_index(row) -> tuple:
        return tuple(
            list(shares).index(str(row[column]))
            for column, shares in TARGET_SHARES.items()
        )

    tokens = np.zeros((3, 2, 2))
    for row in rows:
        tokens[cell_index(row)] += row.n_tokens
    raked = tokens.copy()
    for axis, shares in [*enumerate(TARGET_SHARES.values())] * 100:
        marginals = raked.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        targets = np.reshape(list(shares.values()), marginals.shape) / sum(
            shares.values()
        )
        raked *= 0.2 * tokens.sum() * targets / marginals
    assert np.allclose(
        [row.rate for row in rows], [(raked / tokens)[cell_index(row)] for row in rows]
    )
    for column in TARGET_SHARES:
        sampled = sum_tokens_by(rows, column, "copies")
        expected = sum_tokens_by(rows, column, "rate")
        assert sampled == pytest.approx(expected, rel=0.1)
    assert_same_rows(draw_copy_counts(facts.repartition(5), mixture), rows)


def test_caps_small_level_at_max_epochs_and_redistributes_budget(facts):
    mixture = fit_mixture(facts, [Margin("source", exponent=0)], budget=1, max_epochs=2)
    allocated = sum_tokens_by(
        draw_copy_counts(facts, mixture).collect(), "source", "rate"
    )
    token_counts = dict(facts.groupBy("source").sum("n_tokens").collect())
    uncapped_quota = (sum(token_counts.values()) - 2 * token_counts["code"]) / 2
    assert allocated["code"] == pytest.approx(2 * token_counts["code"])
    assert allocated["web"] + allocated["books"] == pytest.approx(2 * uncapped_quota)
    sample = sample_mixture(facts.withColumn("rate", F.lit("own")), mixture)
    assert sample.columns == [*facts.columns, "rate"]
    assert (
        sample.filter("source = 'code'").count()
        == 2 * facts.filter("source = 'code'").count()
    )


def test_nulls_and_unlisted_values_share_a_level(spark):
    rows = [
        (1, "web", 100),
        (2, "blog", 50),
        (3, None, 50),
        (4, "wiki", None),
        (5, "web", -9),
    ]
    metadata = frame(spark, rows, "doc_id bigint, source string, n_tokens bigint")

    def fit_rates(margin: Margin) -> list[float]:
        draws = draw_copy_counts(metadata, fit_mixture(metadata, [margin], budget=0.4))
        return [row.rate for row in draws.orderBy("doc_id").collect()]

    assert fit_rates(Margin("source", {"web": 1})) == pytest.approx([0.8, 0, 0, 0, 0.8])
    assert fit_rates(Margin("source", {"web": 1, None: 3})) == pytest.approx(
        [0.2, 0.6, 0.6, 0.6, 0.2]
    )
    web_rate, other_rate = 0.8 / 3, 1.6 / 3
    assert fit_rates(Margin("source", None, 0, 1)) == pytest.approx(
        [web_rate, *[other_rate] * 3, web_rate]
    )


def test_assigns_per_source_quotas_at_high_cardinality(spark):
    token_counts = np.array([10**6 // rank for rank in range(1, 3001)])
    rows = [
        (n, f"host{n}" if n else None, "en", 0, int(size))
        for n, size in enumerate(token_counts)
    ]
    metadata = frame(spark, rows, METADATA_SCHEMA)
    mixture = fit_mixture(metadata, [Margin("source", exponent=0.3)], budget=0.5)

    low, high = 0.0, 1e9
    for _ in range(100):
        quotas = np.minimum(
            token_counts, (scale := (low + high) / 2) * token_counts**0.3
        )
        low, high = (
            (scale, high) if quotas.sum() < token_counts.sum() / 2 else (low, scale)
        )
    rates = [
        row.rate
        for row in draw_copy_counts(metadata, mixture).orderBy("doc_id").collect()
    ]
    assert 0 < rates.count(1) < len(rates)
    assert np.allclose(rates, quotas / token_counts)


def test_distributed_and_single_task_fits_produce_same_sample(spark, facts):
    edge_cases = frame(
        spark,
        [(None,) * 5, (-1, None, "en", 0, 900), (-2, "web", None, None, 900)],
        METADATA_SCHEMA,
    )
    documents = with_conflicting_columns(
        facts.union(edge_cases).toDF("doc_id", "source", "lang", "theme", "size")
    )
    margins = [Margin("source", exponent=0.5), Margin("lang", exponent=0.7)]
    small, large = (
        fit_mixture(documents, margins, "size", max_sweeps=4, max_broadcast_bytes=limit)
        for limit in (2**20, 0)
    )
    assert small.is_small and not large.is_small
    rates = [
        {tuple(row.cell): row.rate for row in m.cells.collect()} for m in (small, large)
    ]
    assert rates[1] == pytest.approx(rates[0]) and large.error == pytest.approx(
        small.error
    )
    assert sample_mixture(documents, large).columns == documents.columns
    assert_same_rows(sample_mixture(documents, large), sample_mixture(documents, small))


def test_reports_fit_error_for_contradictory_margins(spark):
    metadata = frame(
        spark, [(1, "web", "en", 0, 100), (2, "books", "de", 0, 100)], METADATA_SCHEMA
    )
    margins = [
        Margin("source", {"web": 9, "books": 1}),
        Margin("lang", {"en": 1, "de": 9}),
    ]
    assert fit_mixture(
        metadata, margins, budget=0.3, max_sweeps=8
    ).error == pytest.approx(0.8)


def test_infers_topic_from_most_frequent_long_word(spark):
    texts = [
        "Harvest, harvest, zeppelin",
        "a a a harvest",
        "zeppelin harvest",
        "zeppelin",
        "a b",
    ]
    documents = make_texts_df(spark, [*enumerate(texts), (9, None)]).orderBy("doc_id")
    topics = [
        row[0]
        for row in documents.select(infer_keyword_topic("text", topics=1000)).collect()
    ]
    assert topics[0] == topics[1] != topics[2] == topics[3] and topics[4:] == [
        None,
        None,
    ]


def test_query_matches_temperature_scaled_targets(spark, sample_dir):
    rows = mixture_draws(spark, sample_dir).withColumn("one", F.lit(1)).collect()
    assert all(0 < row.probability <= 1 for row in rows)
    for column, exponent in {"source": 0.5, "lang": 0.7}.items():
        token_counts = sum_tokens_by(rows, column, "one")
        scale = (
            0.6
            * token_counts.total()
            / sum(tokens**exponent for tokens in token_counts.values())
        )
        expected = {
            level: scale * tokens**exponent for level, tokens in token_counts.items()
        }
        assert sum_tokens_by(rows, column, "probability") == pytest.approx(
            expected, rel=0.01
        )
