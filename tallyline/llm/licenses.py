"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

Each text is split into sentences. Those containing a legal keyword or a licence name hint are
normalised and mapped to the IDs of known licence sentences. Ordered rules then match sequences of
these IDs. Each text is scanned independently, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.license_catalog import (
    CATEGORIES,
    HINTS,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from tallyline.llm.text import bind_once, null_to_empty
from tallyline.operators.columns import computed_once

UNKNOWN = "unknown"

# A sentence ends at a blank line or at terminal punctuation that is not part of an abbreviation.
_SENTENCE_END = r"[.!?](?<!\b(?i:v|ver|inc|ltd|co)\.)\s|\n[ \t\r#*/;-]*+\n"
_NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:\w+ )?(?:licensed|released|distributed|available) under"
# "All rights reserved" between a copyright line and a grant is part of that licence notice.
_HEADING = "(?:<copyright><all_rights_reserved>)?"
# Allow up to two unknown legal sentences between consecutive sentences of a rule.
_GAP = f"(?:<{UNKNOWN}>){{0,2}}"


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: str = KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``licenses``, ``category``, ``sentence_ids`` and ``n_unknown``.

    ``licenses`` lists distinct licences in order of appearance, and ``category`` is their strictest
    category. If no licence matches, it is ``unknown`` when a legal sentence needs manual review and
    ``none`` otherwise, including for null or empty text. ``sentence_ids`` holds the evidence, and
    ``n_unknown`` counts legal sentences not in the catalogue. Rows are scanned independently.
    """
    referenced_ids = {
        name.rstrip("?") for rule in rules for name in rule.sentences.split()
    }
    if missing := referenced_ids - sentence_patterns.keys():
        raise ValueError(
            f"Rules name sentences that are not defined: {sorted(missing)}."
        )

    extracted_ids = _extract_sentence_ids(
        null_to_empty("text"), sentence_patterns, keywords
    ).alias("sentence_ids")
    scanned = computed_once(documents.select("doc_id", extracted_ids), ["sentence_ids"])
    sentence_ids = F.col("sentence_ids")
    matched_rules = F.when(
        F.size(sentence_ids) > 0, _match_rules(sentence_ids, rules)
    ).otherwise(F.array())
    scanned = computed_once(scanned.withColumn("rules", matched_rules), ["rules"])

    license_names = F.lit([rule.license for rule in rules])
    strictness = F.lit([CATEGORIES.index(rule.category) for rule in rules])
    max_strictness = F.array_max(F.transform("rules", lambda index: strictness[index]))
    fallback_category = F.when(F.size(sentence_ids) > 0, UNKNOWN).otherwise("none")
    return scanned.select(
        "doc_id",
        F.array_distinct(
            F.transform("rules", lambda index: license_names[index])
        ).alias("licenses"),
        F.coalesce(
            F.get(F.lit(list(CATEGORIES)), max_strictness), fallback_category
        ).alias("category"),
        sentence_ids,
        F.size(F.filter(sentence_ids, lambda name: name == UNKNOWN))
        .cast("bigint")
        .alias("n_unknown"),
    )


def _extract_sentence_ids(
    text: Column, sentence_patterns: Mapping[str, str], keywords: str
) -> Column:
    """Return the IDs of the text's legal sentences in order of appearance."""
    keyword_pattern = _to_raw_text_pattern(keywords)
    candidate_pattern = _to_raw_text_pattern(f"{keywords}|{HINTS}")
    pattern_ids = F.lit(list(sentence_patterns))

    def match_patterns(raw: Column, normalised: Column) -> Column:
        """Match all patterns in a sentence. If several start at one position, use the first."""

        def positions_to_ids(positions: Column) -> Column:
            starts = F.sort_array(F.array_distinct(F.array_remove(positions, 0)))
            matched_ids = F.transform(
                starts,
                lambda start: pattern_ids[F.array_position(positions, start) - 1],
            )
            is_recognised = (F.size(starts) > 0) & ~normalised.rlike(_NEGATION_PATTERN)
            is_legal = (F.size(starts) > 0) | raw.rlike(keyword_pattern)
            fallback_ids = F.when(is_legal, F.array(F.lit(UNKNOWN))).otherwise(
                F.array()
            )
            return F.when(is_recognised, matched_ids).otherwise(fallback_ids)

        positions = (
            F.regexp_instr(normalised, F.lit(pattern))
            for pattern in sentence_patterns.values()
        )
        return bind_once(F.array(*positions), positions_to_ids)

    def classify_sentence(raw: Column) -> Column:
        return bind_once(
            _normalise_sentence(raw), lambda normalised: match_patterns(raw, normalised)
        )

    candidates = F.filter(
        F.split(text, _SENTENCE_END), lambda raw: raw.rlike(candidate_pattern)
    )
    sentence_ids = F.flatten(F.transform(candidates, classify_sentence))
    return F.when(text.rlike(candidate_pattern), sentence_ids).otherwise(F.array())


def _to_raw_text_pattern(phrases: str) -> str:
    """Build a case-insensitive regex for normalised phrases that allows any word separators."""
    return "(?iu)" + phrases.replace(" ", r"[\W_]+")


def _normalise_sentence(sentence: Column) -> Column:
    """Lowercase, standardise spelling, and strip line breaks, comment markers and punctuation."""
    cleaned = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}©]+", " "))
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indexes of the matching rules in order of appearance in the text."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for index, rule in enumerate(rules):
        pattern_parts = (
            f"(?:{_GAP}<{name.rstrip('?')}>){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        sequence = F.regexp_replace(
            sequence, _HEADING + "".join(pattern_parts), f"[{index}]"
        )
    return F.regexp_extract_all(sequence, F.lit(r"\[([0-9]+)\]")).cast("array<int>")
