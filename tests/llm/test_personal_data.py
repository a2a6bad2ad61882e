"""Tests for PII detection: seeds match reference regexes, and learned patterns find what they miss.

All addresses, numbers and identifiers in this file are synthetic.
"""

import hashlib
import random
import re

from tallyline.llm.personal_data import find_personal_data, mask_personal_data
from tallyline.llm.queries import personal_data_spans
from tests.llm.corpus import write_data_dir, edge_case_texts, make_texts_df
from tests.support import assert_same_rows


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        16 <= len(extract_digits(match)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_scan(text: str) -> tuple:
    spans = [
        (
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            if kind != "email" or "@" in text
            else []
        )
        for kind, (pattern, is_valid) in PII_RULES.items()
    ]
    serialized = ",".join(span for rule_spans in spans for span in rule_spans)
    return *map(len, spans), hashlib.sha256(serialized.encode()).hexdigest(), serialized


def find_identifiers(spark, texts: list[str], passes: int | None = None) -> set[str]:
    rows = find_personal_data(make_texts_df(spark, enumerate(texts)), passes).collect()
    spans = [(row.doc_id, span) for row in rows for span in row.spans]
    return {
        texts[i][span.start : span.end]
        for i, span in spans
        if span.kind == "identifier"
    }


def test_seed_spans_match_reference_regex_scan(spark, corpus, tmp_path):
    rng = random.Random(0)
    parts = [
        "a@b.example",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "😀",
        "\n",
        "(",
    ]
    parts += [
        "192.0.2.1",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "x",
    ]
    rows = corpus + [
        (10**6 + n, "".join(rng.choices(parts, k=n % 14))) for n in range(3000)
    ]
    result = personal_data_spans(
        spark, write_data_dir(tmp_path, documents=make_texts_df(spark, rows))
    )
    seeds = [
        (*row[:6], re.sub(",?identifier:.*", "", row.spans)) for row in result.collect()
    ]
    assert_same_rows(
        seeds, [(doc_id, *reference_pii_scan(text or "")) for doc_id, text in rows]
    )


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    texts += ["12-" * 100_000, "1." * 100_000, "192.0.2.1, " * 30_000]
    result = (
        find_personal_data(make_texts_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in result] == [0, 0, 0, 1, 0, 25_000, 30_000]


def test_confidence_propagates_between_patterns_and_instances(spark):
    texts = [f"Please reach me at user{n}@mail.example today" for n in range(90)]
    texts += [f"😀 Reach me at MEMBER-{n:04} today" for n in range(9)]
    texts += [f"My handle: MEMBER-{n:04}" for n in range(9)]
    texts += [f"My handle: user{n}@mail.example" for n in range(2)]
    texts += [
        "My handle: quiet_fox_77",
        "reach me at 2031-05-17",
        "reach me at 4111111111111112",
    ]
    texts += [f"The part number PX-{n:05} is sold out" for n in range(30)]
    # A single distinct seed cannot establish a pattern, however often it is duplicated.
    texts += ["The part number 192.0.2.1 is sold out"] * 300

    member_ids = {f"MEMBER-{n:04}" for n in range(9)}
    assert find_identifiers(spark, texts, passes=1) == member_ids
    assert find_identifiers(spark, texts) == member_ids | {"quiet_fox_77"}


def test_unknown_values_are_penalized_less_than_non_pii_values(spark):
    emails = [f"user{n}@mail.example" for n in range(100)]
    handles = [f"quiet_fox_{n}" for n in range(100)]
    dates = [f"2031-05-{day:02}" for day in range(1, 26)]
    texts = [f"reach me at {value}" for value in emails + handles]
    texts += [f"filed under {value}" for value in [*emails, *dates, "FOLDER-001"]]
    texts += [
        f"part {value}" for value in emails[:5] + [f"PX-{n:05}" for n in range(100)]
    ]
    assert find_identifiers(spark, texts) == set(handles)


def test_bootstrapping_converges_on_long_pattern_chain(spark):
    emails = [f"user{n}@mail.example" for n in range(300)]
    known_values, texts, handles = emails, [], set()
    for context in ("contact", "handle", "alias", "login", "nickname"):
        new_handles = [f"{context}_{n}" for n in range(100)]
        texts += [f"{context} {value}" for value in known_values + new_handles]
        # The next context has too few seeds to be accepted until these handles are detected.
        known_values, handles = emails[:38] + new_handles, handles | set(new_handles)
    assert find_identifiers(spark, texts) == handles


def test_masking_replaces_only_detected_spans(spark):
    cases = [
        ("a@b.example", "[EMAIL]"),
        ("😀 192.0.2.1\n4111 1111 1111 1111!", "😀 [IP]\n[CARD]!"),
        ("to x@192.0.2.1 or 999.0.2.1", "to [EMAIL] or 999.0.2.1"),
        ("192.0.2.1+1 (555) 010-0199", "[IP][PHONE]"),
        ("é 192.0.2.1, " * 30_000, "é [IP], " * 30_000),
        ("reach me at MEMBER-0001", "reach me at [IDENTIFIER]"),
    ]
    cases += [
        (f"reach me at u{n}@mail.example", "reach me at [EMAIL]") for n in range(30)
    ]
    for padding in (
        ("😀\né" * 200)[:length] for length in (*range(240, 260), 511, 512, 600)
    ):
        cases.append(
            (f"{padding}a@b.example" * 3 + padding, f"{padding}[EMAIL]" * 3 + padding)
        )
    rows = [(n, *case) for n, case in enumerate(cases)] + [(None, *cases[0])] * 2
    rows += [(doc_id, text, text) for doc_id, text in edge_case_texts()]

    documents = make_texts_df(spark, [row[:2] for row in rows])
    masked = mask_personal_data(documents)
    assert masked.columns == documents.columns
    assert_same_rows(
        masked.select("doc_id", "text"), [(row[0], row[2]) for row in rows]
    )
