"""Tests for URL filtering: rules take precedence, and reputation is pooled across related hosts.

All hosts in this file are synthetic.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.beta import lower_quantile
from tallyline.llm.queries import URL_RULES, label_pages, url_verdicts
from tallyline.llm.url_filter import UrlRule, filter_urls, compute_host_reputation
from tests.llm.corpus import write_data_dir, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, frame

OUTCOME_SCHEMA = "url string, bad boolean"


def make_outcomes(host: str, bad_count: int, page_count: int) -> list[tuple]:
    return [(f"https://{host}/{i}", i < bad_count) for i in range(page_count)]


def test_url_parsing_and_rule_matching(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/1#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "a://x.example.com/de/b://c",
            "x.example.com",
            "/de/b://c",
            "example.com/de/",
            "block",
        ),
        ("http://u@É.org:80/fr/", "u@É.org:80", "/fr/", None, "allow"),
        ("http://x.org/fr/\nmore", "x.org", "/fr/\nmore", "org/fr/", "allow"),
        ("http://abc.org/fr/", "abc.org", "/fr/", "abc.org", "block"),
        ("example.net/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    pages = with_conflicting_columns(frame(spark, urls, "page_id bigint, url string"))
    rules = [*URL_RULES, UrlRule("block", "abc.org")]
    actual = filter_urls(pages, frame(spark, [], OUTCOME_SCHEMA), rules).collect()
    assert_same_rows(
        [row[:5] for row in actual], [(n, *case[1:]) for n, case in enumerate(cases)]
    )


def test_reputation_is_pooled_within_domain_but_not_across_suffix(spark):
    outcomes = [
        row
        for n in range(40)
        for row in make_outcomes(f"h{n % 2}.ok{n // 2}.co.uk", 1, 20)
    ]
    outcomes += [
        row for n in range(8) for row in make_outcomes(f"h{n}.farm.co.uk", 19, 20)
    ]
    outcomes += make_outcomes("giant.test", 5000, 5000) + make_outcomes(
        "unlucky.ok1.co.uk", 1, 1
    )
    outcomes += [
        row for n in range(10) for row in make_outcomes(f"fine{n}.test", 0, 10)
    ]
    expected = {
        "h0.ok3.co.uk": "allow",
        "unlucky.ok1.co.uk": "allow",
        "h1.farm.co.uk": "block",
        "user@new.farm.co.uk.:8080": "block",
        "new.co.uk": "allow",
        "giant.test": "block",
        "newcomer.test": "allow",
        "192.0.2.1": "allow",
    }
    urls = [(page_id, f"http://{host}") for page_id, host in enumerate(expected)]
    pages = frame(spark, urls, "page_id bigint, url string")
    verdicts_df = filter_urls(pages, frame(spark, outcomes, OUTCOME_SCHEMA))
    assert dict(verdicts_df.select("host", "verdict").collect()) == expected


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng = random.Random(0)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(150):
        domain_rate = rng.betavariate(2, 5)
        for host in (f"h{i}.d{domain}.test" for i in range(6)):
            true_rates[host] = rng.betavariate(30 * domain_rate, 30 * (1 - domain_rate))
            page_count = rng.randint(1, 12)
            bad_count = sum(rng.random() < true_rates[host] for _ in range(page_count))
            raw_rates[host] = bad_count / page_count
            outcomes += make_outcomes(host, bad_count, page_count)
    reputations = compute_host_reputation(
        frame(spark, outcomes, OUTCOME_SCHEMA)
    ).collect()
    squared_error = sum(
        (row.bad_rate - true_rates[row.host]) ** 2 for row in reputations
    )
    assert squared_error < 0.3 * sum(
        (raw_rates[host] - true_rates[host]) ** 2 for host in true_rates
    )
    assert (
        0.9
        < np.mean([row.bad_rate_low <= true_rates[row.host] for row in reputations])
        < 0.99
    )


@pytest.mark.parametrize("chance", [0.001, 0.05, 0.25])
def test_lower_quantile_matches_beta_distribution(spark, chance):
    shape_values = [1e-6, 1e-3, 0.02, 0.5, 1.0, 7.5, 1e3, 1e7]
    closed_forms = {(a, 1.0): chance ** (1 / a) for a in shape_values}
    closed_forms |= {(1.0, b): 1 - (1 - chance) ** (1 / b) for b in shape_values}
    closed_forms[0.5, 0.5] = np.sin(chance * np.pi / 2) ** 2
    simulated_shapes = [
        (3, 3),
        (20, 2),
        (8, 40),
        (500, 480),
        (0.3, 0.1),
        (1e9, 3e9),
        (1e9, 1e-6),
    ]
    rng = np.random.default_rng(0)
    simulated = {
        shapes: np.quantile(rng.beta(*shapes, 10**6), chance)
        for shapes in simulated_shapes
    }

    df = frame(spark, [*closed_forms, *simulated], "a double, b double")
    df = df.withColumn("low", lower_quantile(F.col("a"), F.col("b"), chance))
    actual = {(a, b): low for a, b, low in df.collect()}
    for expected, tolerance in [(closed_forms, 1e-7), (simulated, 3e-3)]:
        assert {shapes: actual[shapes] for shapes in expected} == pytest.approx(
            expected, abs=tolerance
        )


def test_url_verdicts_block_host_with_low_quality_pages(spark, tmp_path):
    good_html = f"<style>p > a {{}}</style><script>'</p>' && 1</script><!-- $$$ --><p>{generate_prose(1)}</p>"
    rows = [(n, f"http://site{n % 10}.test/", good_html) for n in range(100)]
    rows += [
        (100 + n, "http://junk.test/", generate_prose(n).replace(" ", " &amp; "))
        for n in range(20)
    ]
    rows.append((200, "http://junk.test/", "<p>"))
    pages = frame(spark, rows, "page_id bigint, url string, html string")
    label_counts = label_pages(pages).groupBy("bad").count()
    assert_same_rows(label_counts, [(False, 100), (True, 20), (None, 1)])
    blocked_df = url_verdicts(spark, write_data_dir(tmp_path, pages=pages)).filter(
        "verdict = 'block'"
    )
    assert_same_rows(blocked_df.select("host"), [("junk.test",)] * 21)
