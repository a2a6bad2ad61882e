"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule scores one defect on a scale from an ideal value (severity 0) to a conventional limit
(severity 1). A document's *severity* is the maximum over all rules. Each stratum gets one severity
cutoff, which determines a threshold for every rule.

Cutoffs are selected by hypothesis testing (Angelopoulos et al., "Learn then Test", 2021). A cutoff
is certified if an exact binomial test on labelled good documents rejects the hypothesis that its
false rejection rate is too high. Cutoffs are nested, so fixed-sequence testing applies within a
stratum with no further correction, and a Bonferroni correction splits the error rate across strata.
The scales are fixed before any label is seen, so all labels are held out for these tests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.binomial import lower_tail_p_value
from tallyline.llm.joins import join_lookup
from tallyline.llm.text import (
    bind_once,
    index_range,
    split_lines,
    null_to_empty,
    word_window,
    words,
)
from tallyline.storage import materialise

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Candidate cutoffs are 2 ** (step / 8) over this range of steps, i.e. from 0.25 to 64.
_STEPS_PER_DOUBLING = 8
_STRICTEST_STEP, _MILDEST_STEP = -16, 48
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two :func:`text_counts` fields, with its ideal value and conventional limit."""

    name: str
    count: str
    per: str
    ideal: float
    limit: float

    def severity(self) -> Column:
        """Scale the ratio so that the ideal is 0 and the limit is 1. An undefined ratio gives 0."""
        ratio = F.coalesce(F.try_divide(self.count, self.per), F.lit(self.ideal))
        return (ratio - self.ideal) / (self.limit - self.ideal)

    def threshold(self, cutoff: Column) -> Column:
        """Convert a severity cutoff to a threshold on this rule's ratio."""
        return self.ideal + cutoff * (self.limit - self.ideal)


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.0, 0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.0, 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.0, 0.2),
    QualityRule("long_words", "word_chars", "n_words", 5.0, 10.0),
    QualityRule("short_words", "word_chars", "n_words", 5.0, 3.0),
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of text statistics, all 0 for null or empty text.

    The fields are ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters from
    ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
    ``n_repeat_words``, words in trigrams that occur more than once; ``n_capitals``; and
    ``n_lines``, non-blank lines.
    """
    text = null_to_empty(text)

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(r"\S"))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_counts(tokens, lines)
        ),
    )


def worst_rule(rules: Sequence[QualityRule] = RULES) -> Column:
    """Return the highest ``severity`` and its ``rule`` for a row of counts. Ties break by name."""
    severities = (
        F.struct(r.severity().alias("severity"), F.lit(r.name).alias("rule"))
        for r in rules
    )
    return F.array_max(F.array(*severities))


def compute_quality_metrics(
    documents: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, counts, ``base_failed``, ``severity`` and worst ``rule``.

    The base rules need no labels: a document fails if it has fewer than 50 words, or if more than
    half of its words are in repeated trigrams.
    """
    columns = [
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        text_counts("text").alias("counts"),
    ]
    counts = documents.select(*columns).select("doc_id", "stratum", "counts.*")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    worst = worst_rule(rules)
    return materialise(counts, "text-counts").withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "severity": worst["severity"],
            "rule": worst["rule"],
        }
    )


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return a certified ``cutoff`` and its test statistics for each ``stratum`` that has one.

    With probability ``1 - error_rate``, simultaneously across strata, the cutoff rejects at most
    ``max_false_rejection`` of the good documents that pass the base rules. Every certified cutoff
    meets this guarantee, so the one that misclassifies the fewest labelled documents is selected,
    taking the middle one on ties. ``thresholds`` holds the resulting threshold for each rule.

    ``labels`` has ``doc_id`` and ``quality`` (1 means good). Null labels are ignored, duplicate ids
    count once, and an id with conflicting labels is treated as good.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_rate < 0.5):
        raise ValueError(
            "The rejection rate must lie in (0, 1) and the error rate in (0, 0.5)."
        )
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    holdout = metrics.filter(~F.col("base_failed")).join(valid_labels, "doc_id")
    holdout = holdout.groupBy("doc_id", "stratum").agg(
        F.max("good").alias("good"), F.max("severity").alias("severity")
    )

    # Count documents by the lowest step at which they pass, reducing each stratum to a few rows.
    min_step = F.ceil(F.log2(F.greatest("severity", F.lit(1e-9))) * _STEPS_PER_DOUBLING)
    min_step = F.least(
        F.greatest(min_step, F.lit(_STRICTEST_STEP)), F.lit(_MILDEST_STEP + 1)
    )
    histogram = holdout.groupBy(
        "stratum", "good", min_step.alias("passes_from")
    ).count()
    histogram = materialise(histogram, "severities")
    num_strata = histogram.select("stratum").distinct().count()

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_good = F.col("good")
    is_rejected = F.col("step") < F.col("passes_from")
    steps = F.explode(F.sequence(F.lit(_STRICTEST_STEP), F.lit(_MILDEST_STEP)))
    candidates = (
        histogram.withColumn("step", steps)
        .groupBy("stratum", "step")
        .agg(
            count_documents(is_good).alias("good_examples"),
            count_documents(is_good & is_rejected).alias("false_rejections"),
            count_documents(~is_good & ~is_rejected).alias("missed"),
        )
        .withColumn(
            "p_value",
            lower_tail_p_value(
                F.col("false_rejections"), F.col("good_examples"), max_false_rejection
            ),
        )
    )
    certified = candidates.filter(F.col("p_value") <= error_rate / max(num_strata, 1))
    error_window = Window.partitionBy("stratum").orderBy(
        F.col("false_rejections") + F.col("missed")
    )
    best = certified.withColumn("place", F.rank().over(error_window)).filter(
        F.col("place") == 1
    )
    stat_cols = ["good_examples", "false_rejections", "missed", "p_value"]
    ties = F.sort_array(F.collect_list(F.struct("step", *stat_cols)))
    chosen = best.groupBy("stratum").agg(
        ties[F.shiftright(F.size(ties), 1)].alias("chosen")
    )
    cutoff = F.pow(2.0, F.col("chosen.step") / _STEPS_PER_DOUBLING)
    thresholds = F.struct(*(rule.threshold(cutoff).alias(rule.name) for rule in rules))
    return chosen.select(
        "stratum",
        cutoff.alias("cutoff"),
        thresholds.alias("thresholds"),
        *(f"chosen.{name}" for name in stat_cols),
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the stratum's ``cutoff`` and a ``kept`` flag (base rules pass and severity <= cutoff).

    Null is treated as its own stratum. If a stratum had too few labels to certify a cutoff, its
    cutoff is null and only the base rules apply, which preserves the false rejection guarantee.
    """
    joined = join_lookup(
        metrics, cutoffs.select("stratum", "cutoff"), ["stratum"], "doc_id"
    )
    within_cutoff = F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & within_cutoff)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            return sorted_ngrams[index]["window"] == sorted_ngrams[index + 1]["window"]

        def get_word_positions(index: Column) -> Column:
            starts = (sorted_ngrams[index]["start"], sorted_ngrams[index + 1]["start"])
            return F.array(
                *(start + offset for start in starts for offset in range(_WINDOW_WORDS))
            )

        duplicate_indices = F.filter(
            index_range(F.size(sorted_ngrams) - 1), equals_next
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    def build_ngram(start: Column) -> Column:
        text = word_window(tokens, start, _WINDOW_WORDS)
        return F.struct(text.alias("window"), start.alias("start"))

    ngrams = F.transform(index_range(F.size(tokens) - _WINDOW_WORDS + 1), build_ngram)
    return bind_once(F.sort_array(ngrams), count_covered_words)
