"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybrook.sources.tables import create_small_df

VOCABULARY = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc doc_key row_id kept spans score size node component words lines host removed_lines "
    "group origin places learn features word term kind items dotted.name"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with tokens that appear in no other text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return (id, text, source) rows with nulls, duplicates, unusual characters and long texts."""
    rng = random.Random(99)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one\n\n one \nONE\none",
        "École ÉCOLE école no break \x1c \x00 \U0001f600 日本語 İ ẞ  ",
        "\n".join(random_text(rng, 12) for _ in range(2500)),
        "z" * 5000,
        "again and " * 200,
    ]
    rows = [
        (first_id + i, text, [None, "", "b"][i % 3]) for i, text in enumerate(texts)
    ]
    duplicate_row = (-7, random_text(rng, 70), "b")
    same_id_rows = [(2**63 - 1, random_text(rng, 60), "b") for _ in range(2)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, random_text(rng, 65), "b"),
        (None, None, None),
    ]


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) or (id, text, source) rows."""
    padded_rows = ((*row, "a")[:3] for row in rows)
    return create_small_df(
        spark, "doc_id long, text string, source string", padded_rows
    ).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(docs: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the (id, text, source) rows."""
    rows = docs.toArrow().to_pylist()
    assert docs.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row["doc_id"], row["text"], row["source"]) for row in rows]
