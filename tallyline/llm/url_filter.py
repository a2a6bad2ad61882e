"""URL filtering by explicit rules and host reputation.

A host's bad-page rate is estimated by empirical Bayes. Each level of the hierarchy (host,
registered domain, suffix) is a beta-binomial model centred on its parent, with overdispersion
estimated by the method of moments. Hosts with few or no labelled pages are therefore shrunk towards
related hosts, and a host is blocked only if its posterior lower bound exceeds the threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.beta import lower_quantile
from tallyline.llm.joins import join_lookup
from tallyline.llm.text import ascii_lower, null_to_empty
from tallyline.operators.columns import computed_once
from tallyline.operators.group_totals import with_group_totals
from tallyline.storage import materialise

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List if coverage matters.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "ne.jp",
    "or.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.tr",
    "co.za",
    "blogspot.com",
    "github.io",
    "wordpress.com",
)

# Bounds and prior for overdispersion: the correlation of two pages under one node, beyond that of
# its parent. The prior's weight is given in pages, so it dominates when data is sparse.
_LEAST_SPREAD, _GREATEST_SPREAD = 0.005, 0.5
_ASSUMED_SPREAD, _ASSUMED_PAGES = 0.1, 4
# Rounding could otherwise reduce a shape parameter of the posterior to zero.
_MIN_BETA_SHAPE = 1e-6

_LEVELS = ("host", "domain", "suffix", "web")


class UrlRule(NamedTuple):
    """Allow or block the paths that start with ``path`` on ``host`` and on all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://``, if any, up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased.
    """
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, without query or fragment; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``domain``, ``labelled_pages``, ``bad_rate`` and ``bad_rate_low`` for each ``host``.

    ``outcomes`` has a ``url`` and a boolean ``bad``, which is null for unlabelled pages. Rows are
    not deduplicated. Hosts are stripped of user info, port and trailing dot. ``bad_rate`` is the
    mean of the beta posterior, and ``bad_rate_low`` is its one-sided lower credible bound at level
    ``confidence``, which must be at least 0.75.
    """
    counts = [
        F.count_if("bad").cast("double").alias("bad"),
        F.count("bad").alias("pages"),
    ]
    hosts_df = outcomes.groupBy(_normalise_host(extract_host("url")).alias("host")).agg(
        *counts
    )
    nodes_df = _with_domain_hierarchy(hosts_df, multi_label_suffixes)
    levels = []

    # Bottom-up pass: pages under one node are correlated, so their counts are discounted when
    # rolled up to the parent. This stops one very large host from dominating its suffix.
    for index, level in enumerate(_LEVELS[:-1]):
        nodes_df = materialise(nodes_df, f"{level}-outcomes")
        dispersion = _estimate_overdispersion(nodes_df, level, _LEVELS[index + 1])
        extra_pages = F.greatest(F.col("pages") - 1, F.lit(0))
        nodes_df = nodes_df.withColumn("discount", 1 / (1 + extra_pages * dispersion))
        levels.append((level, _LEVELS[index + 1], nodes_df, dispersion))
        sums = (
            F.sum(F.col(name) * F.col("discount")).alias(name)
            for name in ("bad", "pages")
        )
        nodes_df = nodes_df.groupBy(*_LEVELS[index + 1 :]).agg(*sums)

    # Top-down pass: a node's prior is its parent's posterior excluding the node's own counts,
    # widened by the overdispersion between siblings. The root level uses a uniform prior.
    bad = F.col("bad")
    pages = F.col("pages")
    discount = F.col("discount")
    posterior_df = nodes_df.withColumns({"hits": bad + 1, "trials": pages + 2})
    for level, parent, nodes_df, dispersion in reversed(levels):
        nodes_df = join_lookup(
            nodes_df, posterior_df.select(parent, "hits", "trials"), [parent], level
        )
        other_trials = F.col("trials") - discount * pages
        prior_mean = (F.col("hits") - discount * bad) / other_trials
        prior_count = 1 / (dispersion + (1 - dispersion) / (other_trials + 1)) - 1
        posterior_df = nodes_df.withColumns(
            {"hits": prior_mean * prior_count + bad, "trials": prior_count + pages}
        )

    alpha = F.col("hits")
    beta = F.col("trials") - F.col("hits")
    shapes = {"a": alpha, "b": beta}
    shapes = {
        name: F.greatest(shape, F.lit(_MIN_BETA_SHAPE))
        for name, shape in shapes.items()
    }
    return posterior_df.withColumns(shapes).select(
        "host",
        "domain",
        pages.alias("labelled_pages"),
        F.round(alpha / F.col("trials"), 9).alias("bad_rate"),
        F.round(lower_quantile(F.col("a"), F.col("b"), 1 - confidence), 9).alias(
            "bad_rate_low"
        ),
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation.

    The longest matching rule applies, with block rules winning ties. If no rule matches, ``rule``
    is null and the page is blocked when its host's ``bad_rate_low`` exceeds ``max_bad_rate``. A
    host missing from ``outcomes`` inherits its reputation from the domain hierarchy. URLs that are
    null or lack ``://`` share the empty host. Duplicate rows are preserved.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    unlabelled_df = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    all_outcomes_df = outcomes.select("url", F.col("bad").cast("boolean")).union(
        unlabelled_df
    )
    reputation_df = compute_host_reputation(
        all_outcomes_df, confidence, multi_label_suffixes
    )
    reputation_df = materialise(
        reputation_df.withColumnRenamed("host", "name"), "reputation"
    )

    parsed_df = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    parsed_df = computed_once(parsed_df, ["host", "path"]).withColumn(
        "name", _normalise_host(F.col("host"))
    )
    enriched_df = join_lookup(parsed_df, reputation_df, ["name"], "page_id").withColumn(
        "fit", _longest_matching_rule(rules)
    )
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return enriched_df.select(
        "page_id", "host", "path", "fit.rule", verdict, *reputation_df.columns[1:]
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.col("host")
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("rule"), verdict.alias("verdict"))
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*match_exprs, no_match)


def _normalise_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_domain_hierarchy(
    hosts_df: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``web``. An IP address is its own domain, with no suffix."""
    host, suffix_depth = F.col("host"), F.lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        suffixes = [
            suffix for suffix in multi_label_suffixes if suffix.count(".") + 1 == depth
        ]
        suffix_depth = F.when(
            F.substring_index(host, ".", -depth).isin(suffixes), depth
        ).otherwise(suffix_depth)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -count)

    is_ip_address = host.rlike(r"^(\[.*\]|[0-9.]+)$")
    return hosts_df.withColumns(
        {
            "domain": F.when(is_ip_address, host).otherwise(
                take_last_labels(suffix_depth + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                take_last_labels(suffix_depth)
            ),
            "web": F.lit(""),
        }
    )


def _estimate_overdispersion(nodes_df: DataFrame, level: str, parent: str) -> float:
    """Estimate the overdispersion of sibling nodes' bad-page rates as an intraclass correlation."""
    aggs = {"family_bad": F.sum("bad"), "family_pages": F.sum("pages")}
    siblings_df = with_group_totals(
        nodes_df.filter(F.col("pages") > 0), parent, level, aggs
    )
    pages = F.col("pages")
    parent_rate = F.col("family_bad") / F.col("family_pages")
    binomial_variance = (
        parent_rate * (1 - parent_rate) * (1 - pages / F.col("family_pages"))
    )
    excess_variance = F.sum(
        (F.col("bad") - pages * parent_rate) ** 2 / pages - binomial_variance
    )
    observed_excess, max_excess = siblings_df.agg(
        excess_variance, F.sum((pages - 1) * binomial_variance)
    ).first()
    prior_weight = _ASSUMED_PAGES / 4
    dispersion = ((observed_excess or 0) + _ASSUMED_SPREAD * prior_weight) / (
        (max_excess or 0) + prior_weight
    )
    return round(min(max(dispersion, _LEAST_SPREAD), _GREATEST_SPREAD), 9)
