"""Tests for license template matching and license detection in documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.license_texts import LICENSES
from tallybrook.llm.licenses import scan_licenses
from tallybrook.llm.templates import Template, tokenize
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import collect_rows

# The copyright holder is fictional.
ISC_NOTICE = """/* Copyright (c) 2020 Example Widgets
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee
 * is hereby granted, provided that the above copyright notice and this permission notice appear in
 * all copies.
 * The software is provided "as is" and Example Widgets disclaims all warranties with regard to this
 * software including all implied warranties of merchantability and fitness. In no event shall the
 * author be liable for any special, direct, indirect, or consequential damages or any damages
 * whatsoever resulting from loss of use, data or profits, whether in an action of contract,
 * negligence or other tortious action, arising out of or in connection with the use or performance
 * of this software. */"""


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(letters=st.text("abc", max_size=14))
def test_template_automaton_matches_equivalent_regex(letters):
    template = Template(
        "demo",
        """a <<beginOptional>> b <<beginOptional>> c c <<endOptional>> <<endOptional>>
        <<var;name="way";match="b a|c">> a <<var;name="free";original="x";match=".{0,4}">> b
        <<beginOptional>> c <<endOptional>>""",
    )
    pattern = re.compile("a(b(cc)?)?(ba|c)a.{0,2}bc?")
    expected = []
    end = 0
    for start in range(len(letters)):
        ends = [
            stop
            for stop in range(len(letters) + 1)
            if pattern.fullmatch(letters, start, stop)
        ]
        if ends and start >= end:
            end = max(ends)
            expected.append((start, end))

    assert [match[:2] for match in template.find(list(letters))] == expected


@pytest.mark.parametrize(
    "markup",
    [
        "a <<endOptional>>",
        "a <<beginOptional>> b",
        "<<beginOptional>> a <<endOptional>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="demo"):
        Template("demo", markup)


@pytest.mark.parametrize(
    ("label", "markup"), LICENSES, ids=[label for label, _ in LICENSES]
)
def test_each_license_matches_only_its_own_text(label, markup):
    text = re.sub(r'<<var;[^>]*match="([^.|"]+)[^>]*>>', r" \1 ", markup)
    words = tokenize(re.sub("<<[^>]*>>", " ", text))

    assert {
        name
        for name, other_markup in LICENSES
        if any(Template(name, other_markup).find(words))
    } == {label}


def test_detects_license_matches_and_mentions(spark):
    cases = [
        (ISC_NOTICE, ["isc"], []),
        (ISC_NOTICE.replace("with or without fee", "without fee"), [], []),
        (ISC_NOTICE.replace("is hereby", "is not hereby"), [], []),
        (
            "Released under MIT-License. All\nrights reserved",
            ["mit", "all-rights-reserved"],
            [2],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"], []),
        ("é MIT license, General Public License or Apache_license?", [], [1, 3, 7]),
        ("mit licenseé submit license mit license", [], []),
        ("Licensed under the MIT", [], []),
        (
            "under " * 50_000 + "the GNU General Public License, version 3",
            ["gpl-3.0"],
            [50_002],
        ),
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _, _) in enumerate(cases)),
        *make_edge_case_rows(),
    ]

    scanned = collect_rows(
        scan_licenses(add_conflicting_columns(create_corpus_df(spark, rows)))
    )

    assert Counter(row[:2] for row in scanned) == Counter(
        (row[0], len(tokenize(row[1] or ""))) for row in rows
    )
    actual = {
        doc_id: (
            [match["label"] for match in matches],
            [mention["first_word"] for mention in mentions],
        )
        for doc_id, _, matches, mentions in scanned
        if matches or mentions
    }
    assert actual == {
        doc_id: case[1:] for doc_id, case in enumerate(cases) if any(case[1:])
    }
    (isc_match,) = next(row[2] for row in scanned if row[0] == 0)
    n_words = len(tokenize(ISC_NOTICE)) - 5
    assert isc_match == {
        "first_word": 5,
        "n_words": n_words,
        "label": "isc",
        "score": 1 - 4 / n_words,
    }
