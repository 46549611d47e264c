"""Tests for redacting PII and disclosing terms. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallybrook.llm.sanitisation import (
    DisclosureLimits,
    disclosing_terms,
    find_sensitive_spans,
    sanitise,
)
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

NO_TERMS_DISCLOSURE = DisclosureLimits(max_share=1.0, min_texts=10**9)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def identifiers_of(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def count_spans_by_row(result):
    return Counter(
        (doc_id, tuple((span["kind"], span["start"], span["end"]) for span in spans))
        for doc_id, spans in collect_rows(result)
    )


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "4111 1111-1111 1111",
        "+1 (555) 010-0100",
        "10.0.255.1",
        "256",
        "0" * 12,
    ]
    fragments += [*"@._-+ (\n17xé\U0001f600"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(3000)
    ]
    rows = [
        *enumerate(texts),
        (None, "a@b.c_d@e.f"),
        (5, "1.2.3.4"),
        (5, "1.2.3.4"),
        *make_edge_case_rows(),
    ]

    spans_df = find_sensitive_spans(
        add_conflicting_columns(create_corpus_df(spark, rows)), NO_TERMS_DISCLOSURE
    )

    assert count_spans_by_row(spans_df) == Counter(
        (row[0], identifiers_of(row[1])) for row in rows
    )


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "-" * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.c " * 30_000]

    sanitised_df = sanitise(
        create_corpus_df(spark, enumerate(texts)), NO_TERMS_DISCLOSURE
    )

    expected = [*long_runs, "[EMAIL]", "é [EMAIL] " * 30_000]
    assert sorted(collect_rows(sanitised_df.drop("source"))) == list(
        enumerate(expected)
    )


@pytest.fixture(scope="module")
def cases():
    """Return pairs of an input row and its expected sanitised text.

    Three terms co-occur with one email address. The first shares its prefix with many words, the
    second with none, and the third is common elsewhere. Terms that co-occur with the other
    identifiers have too little support to be redacted.
    """
    rng = random.Random(3)
    pairs = []
    for i in range(30):
        suffix = f", plumber. {'. ' * 40}{random_text(rng, 20)}"
        address = "mq@example.org" if i % 2 else "MQ@Example.org"
        pairs.append(
            (
                f"ü Marbella QUÖXLEY {address}{suffix}",
                f"ü ma* [REDACTED] [EMAIL]{suffix}",
            )
        )
    pairs += [("Ask Quöxley’s plumber", "Ask [REDACTED]’s plumber")]
    pairs += [("Copied 192.0.2.7", "Copied [IP]")] * 5
    pairs += [(f"Twice{mark} +1 555 010 0199", f"Twice{mark} [PHONE]") for mark in ":,"]
    pairs += [
        ("4111111111111111@example.org!", "[EMAIL]!"),
        ("+4222222222222.", "[PHONE]."),
    ]
    pairs += [
        (text, text)
        for text in (f"ü plumber {random_text(rng, 20)}" for _ in range(200))
    ]
    rows = [
        ((doc_id, text, "a"), expected_text)
        for doc_id, (text, expected_text) in enumerate(pairs)
    ]
    return [*rows, rows[0], *((row, row[1]) for row in make_edge_case_rows())]


def test_disclosure_is_pmi_divided_by_information_content(spark, cases):
    terms_df = disclosing_terms(create_corpus_df(spark, (row for row, _ in cases)))

    p_entity, p_term, p_joint = (count / (len(cases) + 1) for count in (31, 32, 31))
    disclosure = math.log(p_joint / (p_entity * p_term)) / -math.log(p_entity)
    assert sorted(collect_rows(terms_df)) == [
        ("marbella", pytest.approx(1), "ma*"),
        ("quöxley", pytest.approx(disclosure), "[REDACTED]"),
    ]


def test_replaces_only_sensitive_spans_without_python_udfs(
    spark, cases, no_broadcasts, written_plans
):
    sanitised_df = sanitise(
        add_conflicting_columns(create_corpus_df(spark, (row for row, _ in cases)))
    )

    expected = [
        (doc_id, expected_text, source) for (doc_id, _, source), expected_text in cases
    ]
    assert Counter(check_and_drop_conflicting_columns(sanitised_df)) == Counter(
        expected
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        "".join([*written_plans, get_physical_plan(sanitised_df)]),
    )


def test_redacts_disclosing_terms_regardless_of_distance_from_identifier(spark):
    body = "and so on " * 50
    templates = [
        (f"Quoxley {body} a@example.org", f"[REDACTED] {body} [EMAIL]"),
        # The term is adjacent to its address in only half of the documents.
        (f"Wyvrel b@example.org {body}", f"[REDACTED] [EMAIL] {body}"),
        (f"Wyvrel {body} b@example.org", f"[REDACTED] {body} [EMAIL]"),
        # An unrelated number separates the name from the card number.
        (
            "Jyxa, born 1984, card 4111 1111 1111 1111",
            "[REDACTED], born 1984, card [CARD]",
        ),
        # The term is part of the address, which also occurs without the standalone term.
        (f"Zuvik {body} zuvik@example.org", f"[REDACTED] {body} [EMAIL]"),
        (f"{body} zuvik@example.org", f"{body} [EMAIL]"),
        # Two identifiers always co-occur.
        (f"Ixmoor {body} c@example.org 192.0.2.9", f"[REDACTED] {body} [EMAIL] [IP]"),
        # The term occurs equally often with and without the address.
        (f"Hobnel {body} d@example.org", f"Hobnel {body} [EMAIL]"),
        ("Hobnel", "Hobnel"),
        *[(f"{body} born 1984, card", f"{body} born 1984, card")] * 20,
    ]
    pairs = [
        (text + suffix, expected + suffix)
        for text, expected in templates
        for suffix in ",;!?"
    ]

    sanitised_df = sanitise(
        create_corpus_df(spark, enumerate(text for text, _ in pairs))
    )

    assert sorted(collect_rows(sanitised_df.drop("source"))) == list(
        enumerate(expected for _, expected in pairs)
    )
