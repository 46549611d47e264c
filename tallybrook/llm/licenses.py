"""Detect licenses in documents by exact matching of each template's mandatory text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybrook.llm.batches import map_text_features
from tallybrook.llm.corpus import text_or_empty
from tallybrook.llm.license_texts import LICENSES, LICENSE_MENTIONS
from tallybrook.llm.templates import Template
from tallybrook.llm.words import ALPHANUMERIC, TokenizedTexts

MATCHES_TYPE = (
    "array<struct<first_word: long, n_words: long, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    licenses: Iterable[tuple[str, str]] = LICENSES,
    mentions: Mapping[str, str] = LICENSE_MENTIONS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``licenses`` and ``mentions`` for each input row.

    The ``licenses`` and ``mentions`` arguments pair labels with template markup, and the columns of
    the same names list all matches in position order. Each match has a zero-based ``first_word``,
    a length in words, a ``label`` and a ``score``: the fraction of its words that match literal
    template text. An empty or null text has no words and no matches. No shuffle is required.
    """
    templates = {
        "licenses": [Template(label, markup) for label, markup in licenses],
        "mentions": [Template(label, markup) for label, markup in mentions.items()],
    }

    def scan_batch(texts: pa.Array) -> dict:
        words = TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)
        matches = {
            name: _match_templates(words, group) for name, group in templates.items()
        }
        return {"n_words": words.counts, **matches}

    schema = f"n_words long, licenses {MATCHES_TYPE}, mentions {MATCHES_TYPE}"
    return map_text_features(docs.select("doc_id", text_or_empty()), scan_batch, schema)


def _match_templates(
    words: TokenizedTexts, templates: list[Template]
) -> list[list[tuple]]:
    """Return the sorted template matches for each text.

    A template's automaton runs only on texts that contain all of its mandatory words.
    """
    mandatory_words = sorted(
        set().union(*(template.mandatory for template in templates))
    )
    columns = pc.index_in(
        words.vocabulary, pa.array(mandatory_words, pa.large_string())
    )
    has_word = np.zeros((len(words.counts), len(mandatory_words) + 1), bool)
    has_word[
        words.owners, columns.fill_null(len(mandatory_words)).to_numpy()[words.codes]
    ] = True
    column_by_word = {word: column for column, word in enumerate(mandatory_words)}

    matches_by_text = [[] for _ in words.counts]
    for template in templates:
        is_candidate = has_word[
            :, [column_by_word[word] for word in template.mandatory]
        ].all(axis=1)
        for text_idx in np.flatnonzero(is_candidate):
            codes = words.codes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            for start, end, n_replaced in template.find(
                words.vocabulary.take(codes).to_pylist()
            ):
                length = end - start
                matches_by_text[text_idx].append(
                    (start, length, template.label, 1 - n_replaced / length)
                )
    return [sorted(matches) for matches in matches_by_text]
