"""Detect personal data (PII) by bootstrapping (Agichtein and Gravano, "Snowball", 2000).

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the *seeds*. Their
surrounding words give context *patterns*, such as "reach me at _". Patterns and the identifier-like
strings they match form a bipartite graph. A pattern is trusted if nearly all its distinct instances
are PII, and an instance is trusted if trusted patterns match it. Each pass uses the newly trusted
instances as evidence for more patterns. Dates, amounts and values with failed checksums are
negative examples: they lower the scores of their patterns, which prevents semantic drift.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.joins import document_key, unique_column_name, join_lookup
from tallyline.llm.text import bind_once
from tallyline.storage import materialise

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARS = 64
# An instance inherits at most this fraction of a pattern's confidence, so it decays with each hop.
_INHERITED_WEIGHT = 0.95
# An unknown instance penalises a pattern as much as it would after inheriting its confidence. So a
# pattern cannot reinforce itself, and no discovery lowers a trusted pattern's score.
_UNKNOWN_WEIGHT = 1 - _INHERITED_WEIGHT
# Confidences never decrease and have fixed precision, which guarantees convergence.
_CONFIDENCE_TYPE = "decimal(5, 4)"
_CHUNK_CHARS = 256


@dataclass(frozen=True)
class SeedRule:
    """A detection rule for one kind of PII: a regex and a validator for its matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^(?>{octet}\.){{3}}{octet}$")


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
SEED_RULES = (
    SeedRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    SeedRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    SeedRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SeedRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)

# Candidate identifiers: groups of digits, or a token containing a digit, an @ or an underscore.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}@_./-])"
    r"(?:(?:\([0-9]++\)|[0-9]++)(?:[ -][0-9]{2,}+)++(?![\p{L}@_]|[./][0-9])"
    r"|(?=[\p{L}./-]*+[0-9@_])[\p{L}0-9@_]++(?:[./-][\p{L}0-9@_]++)*+)"
)
_MIN_CANDIDATE_CHARS = 6

# Candidates that are known not to be personal data.
_NON_PII_PATTERNS = (
    r"[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}(?:T[0-9]+)?",
    r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}",
    r"[0-9]{4}[ /-](?:19|20)[0-9]{2}",
    r"v?[0-9]++(?:\.[0-9]{1,2}+)++",
    r"[0-9]++(?:\.[0-9]++)?+-?\p{Ll}++(?:-\p{Ll}++)*+",
    r"[0-9]++\.[0-9]++(?:\.[0-9]++\.[0-9]++)?",
    r"[0-9](?:[ -]?[0-9]){15,}+",
)


def find_personal_data(
    documents: DataFrame,
    passes: int | None = None,
    min_support: int = 3,
    min_pattern_confidence: float = 0.8,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by rule order and then by start.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive) and ``confidence``.
    Seeds are each rule's leftmost non-overlapping matches, excluding those that fail validation;
    they have confidence 1. Discovered spans have the kind ``identifier``, come last and never
    overlap a seed. See :func:`bootstrap` for the parameters.

    Null or empty text has no spans. Duplicate rows and null ids are handled like any other row.
    Only distinct instances are counted, so duplicate documents add no evidence.
    """
    detected = _detect_spans(
        documents, passes, min_support, min_pattern_confidence, min_confidence
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("rule", "start", "end", "confidence"))
    )

    def label_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "confidence"))
        return F.struct(_kind_for_rule(span["rule"]).alias("kind"), *fields)

    spans = detected.groupBy("document").agg(
        F.transform(sorted_spans, label_span).alias("spans")
    )
    joined = documents.select(document_key().alias("document")).join(
        spans, "document", "left"
    )
    return joined.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def mask_personal_data(
    documents: DataFrame,
    passes: int | None = None,
    min_support: int = 3,
    min_pattern_confidence: float = 0.8,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Mask the spans from :func:`find_personal_data` in ``text``, keeping all rows and columns.

    A mask is the uppercase kind in brackets, such as ``[EMAIL]``. Overlapping spans are merged and
    take the mask of the first. Text without spans, including null text, is unchanged.
    """
    spans = _detect_spans(
        documents, passes, min_support, min_pattern_confidence, min_confidence
    )
    span_window = Window.partitionBy("document").orderBy("start", "rule")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    mask = F.when(
        F.col("start") >= F.col("covered"), F.struct("covered", "start", "rule")
    )
    edit = F.struct(
        F.sort_array(F.collect_list(mask)).alias("masks"), F.max("end").alias("end")
    )
    edits = (
        spans.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("document")
        .agg(edit)
    )

    join_key = unique_column_name(documents, "document")
    edit_col = unique_column_name(documents, "edit")
    joined = documents.withColumn(join_key, document_key()).join(
        edits.toDF(join_key, edit_col), join_key, "left"
    )
    masked = F.when(F.col(edit_col).isNull(), F.col("text")).otherwise(
        _apply_masks(F.col(edit_col))
    )
    return joined.withColumn("text", masked).drop(join_key, edit_col)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return the seeds and the candidates that overlap no seed, with their context ``patterns``.

    ``rule`` is the index of the seed rule, or ``len(SEED_RULES)`` for a candidate.
    ``is_personal`` is true for seeds, false for known non-PII values and null otherwise.
    """
    # Pre-filter: every seed and candidate match contains one of these characters.
    texts = documents.filter(F.col("text").rlike("[0-9@_]"))
    texts = texts.select(document_key().alias("document"), "text")
    candidate_rule = SeedRule(
        DISCOVERED_KIND,
        _CANDIDATE_PATTERN,
        lambda v: F.length(v) >= _MIN_CANDIDATE_CHARS,
    )
    match_array = F.concat(
        *(
            _find_rule_matches(*indexed_rule)
            for indexed_rule in enumerate([*SEED_RULES, candidate_rule])
        )
    )
    matches = texts.select("document", F.inline_outer(match_array)).dropna(
        subset="rule"
    )
    matches = matches.repartition("document").distinct()

    match_window = Window.partitionBy("document", "rule").orderBy("index")
    spans = matches.withColumn("end", F.sum("advance").over(match_window)).dropna(
        subset="mention"
    )
    spans = spans.select("document", "rule", "end", "mention.*")
    spans = spans.withColumn("start", F.col("end") - F.length("value"))

    is_seed = F.col("rule") < len(SEED_RULES)
    doc_window = Window.partitionBy("document")
    max_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (max_seed_end > F.col("start")) | (next_seed_start < F.col("end")), F.lit(False)
    )
    is_non_pii = F.col("value").rlike(f"^(?:{'|'.join(_NON_PII_PATTERNS)})$")
    return (
        spans.withColumn("overlaps", overlaps_seed)
        .filter(is_seed | ~F.col("overlaps"))
        .withColumn("is_personal", F.when(is_seed, True).when(is_non_pii, False))
        .select("document", "rule", "start", "end", "value", "is_personal", "patterns")
    )


def bootstrap(
    mentions: DataFrame,
    passes: int | None = None,
    min_support: int = 3,
    min_pattern_confidence: float = 0.8,
    min_confidence: float = 0.75,
) -> tuple[DataFrame, DataFrame]:
    """Return the discovered instances (``value``, ``confidence``) and trusted patterns (``trust``).

    A pattern's trust is the total confidence of its distinct instances divided by (count + 1). In
    that count, an unknown instance has weight 0.05 and a known non-PII instance has weight 1. A
    pattern needs ``min_support`` PII instances and a trust of at least ``min_pattern_confidence``.
    The patterns around a mention overlap, so an instance inherits confidence only from its best
    pattern, and must reach ``min_confidence``. Iteration stops when a pass adds no instances and
    raises no confidence, or after ``passes`` passes if set.
    """
    if passes is not None and passes < 1:
        raise ValueError("Bootstrapping takes at least one pass.")
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "value", "is_personal"
    )
    edges = materialise(edges.distinct(), "pattern-graph")
    unknown_edges = edges.filter(F.col("is_personal").isNull())
    scored_edges = edges.withColumn("confidence", F.lit(None).cast("double"))
    previous_total = 0
    for _ in islice(repeat(None), passes):
        weight = F.coalesce(F.col("is_personal").cast("double"), "confidence")
        weighted_count = F.count(weight) + _UNKNOWN_WEIGHT * F.count_if(weight.isNull())
        trust = F.round(F.sum(weight) / (weighted_count + 1), 9).alias("trust")
        patterns = scored_edges.groupBy("pattern").agg(
            trust, F.count_if(weight > 0).alias("support")
        )
        is_trusted = (F.col("support") >= min_support) & (
            F.col("trust") >= min_pattern_confidence
        )
        patterns = materialise(patterns.filter(is_trusted), "patterns")

        edges_by_value = join_lookup(
            unknown_edges, patterns, ["pattern"], "value"
        ).groupBy("value")
        confidence = (
            (_INHERITED_WEIGHT * F.max("trust")).cast(_CONFIDENCE_TYPE).cast("double")
        )
        instances = edges_by_value.agg(confidence.alias("confidence"))
        instances = materialise(
            instances.filter(F.col("confidence") >= min_confidence), "instances"
        )
        total = (
            instances.agg(F.sum(F.col("confidence").cast(_CONFIDENCE_TYPE))).first()[0]
            or 0
        )
        if total <= previous_total:
            break
        scored_edges = join_lookup(edges, instances, ["value"], "pattern")
        previous_total = total
    return instances, patterns


def _detect_spans(documents: DataFrame, *bootstrap_args: float) -> DataFrame:
    """Return the seeds and the mentions discovered by :func:`bootstrap`, with ``confidence``."""
    mentions = materialise(find_mentions(documents), "mentions")
    instances, _ = bootstrap(mentions, *bootstrap_args)
    unknown = mentions.filter(F.col("is_personal").isNull()).drop("patterns")
    discovered = join_lookup(unknown, instances, ["value"], "document").dropna(
        subset="confidence"
    )
    seeds = (
        mentions.filter("is_personal")
        .drop("patterns")
        .withColumn("confidence", F.lit(1.0))
    )
    return seeds.unionByName(discovered)


def _kind_for_rule(rule_index: Column) -> Column:
    return F.lit([*(rule.kind for rule in SEED_RULES), DISCOVERED_KIND])[rule_index]


def _apply_masks(edit: Column) -> Column:
    """Rebuild the text with ``masks``, each after the substring from ``covered`` to ``start``.

    Spark locates a code point by scanning from the start of the string. Taking substrings from
    short chunks keeps the cost linear for text with many masks.
    """

    def build_masked_prefix(chunks: Column) -> Column:
        def build_segment(mask: Column) -> Column:
            offset = mask["covered"] % _CHUNK_CHARS
            length = mask["start"] - mask["covered"]
            first_chunk = F.floor(mask["covered"] / _CHUNK_CHARS) + 1
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk, F.ceil(length / _CHUNK_CHARS) + 1), ""
            )
            label = F.concat(
                F.lit("["), F.upper(_kind_for_rule(mask["rule"])), F.lit("]")
            )
            return F.concat(F.substr(chunk_text, offset + 1, length), label)

        return F.array_join(F.transform(edit["masks"], build_segment), "")

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return F.concat(
        bind_once(chunks, build_masked_prefix), F.substr("text", edit["end"] + 1)
    )


def _find_rule_matches(rule_index: int, rule: SeedRule) -> Column:
    """Return a rule's matches, each with its end offset relative to the previous match's end.

    Spark does not expose match positions, so they are derived from the lengths, in code points, of
    the matches and the gaps between them. ``mention`` is null if a match fails validation.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            patterns = _extract_context_patterns(gaps[index], gaps[index + 1]).alias(
                "patterns"
            )
            mention = F.when(
                rule.is_valid(value), F.struct(value.alias("value"), patterns)
            )
            return F.struct(
                F.lit(rule_index).alias("rule"),
                index.alias("index"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                mention.alias("mention"),
            )

        return F.transform(values, build_match)

    def bind_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split("text", rule.pattern))
        return bind_once(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return bind_once(F.regexp_extract_all("text", F.lit(rule.pattern), 0), bind_gaps)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's same-line contexts: the 1-3 preceding words, and one word on each side."""

    def tokenize_context(text: Column) -> Column:
        normalized = F.regexp_replace(F.lower(text), "[0-9]+", "0")
        return F.regexp_extract_all(normalized, F.lit(r"\S+"), 0)

    def build_patterns(left: Column) -> Column:
        def last_words(count: int) -> Column:
            return F.when(
                F.size(left) >= count, F.array_join(F.slice(left, -count, count), " ")
            )

        right = tokenize_context(
            F.substring_index(F.left(after, F.lit(_CONTEXT_CHARS)), "\n", 1)
        )
        left_patterns = (
            F.concat(last_words(count), F.lit(" _")) for count in (1, 2, 3)
        )
        return F.array_compact(
            F.array(
                *left_patterns, F.concat(last_words(1), F.lit(" _ "), F.get(right, 0))
            )
        )

    line_prefix = F.substring_index(F.right(before, F.lit(_CONTEXT_CHARS)), "\n", -1)
    return bind_once(tokenize_context(line_prefix), build_patterns)
