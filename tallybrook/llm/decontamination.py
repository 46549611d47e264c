"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend matching. Rare n-grams from the items (*seeds*) are joined to the document
n-grams, and the passages around the hits are aligned with the item using Smith-Waterman.

N-gram rarity is estimated from the corpus frequencies of its words. The n-gram's own frequency
would be biased: the more often an item has leaked, the more common its n-grams would appear.

Many items may share a reading passage or a template. Shared seeds are joined once per *group* of
items that contain them, and hits are aggregated per document before being expanded to the items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallybrook.llm.alignment import MATCH, get_candidate_ranges, smith_waterman
from tallybrook.llm.batches import map_text_features, build_list_array, map_chunks
from tallybrook.llm.bitmaps import broadcast_bitmap, might_contain
from tallybrook.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    select_keyed_texts,
    pack_documents,
    materialize,
    materialize_with_cleanup,
    materialize_with_row_ids,
    unpack_documents,
    text_or_empty,
)
from tallybrook.llm.decisions import join_decisions
from tallybrook.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    normalise_texts,
    hash_texts,
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for selecting seeds and classifying alignments as leaks.

    An n-gram of ``seed_words`` words is a seed if its expected rate per position is at most
    ``max_seed_rate``, or if it is in the rarer half or among the ``rarest_seeds`` rarest n-grams of
    its item. N-grams found in more than ``max_seed_items`` items are *shared*. They can still be
    seeds, and the item gets extra seeds from a second ranking with its non-shared n-grams first.

    A document is aligned with an item if it contains at least ``min_seeds`` of the item's seeds, or
    all of them. The item has leaked if the score reaches that of an exact copy of
    ``min_similarity`` of its words. The required word count is at least ``min_words``, and is
    capped at both the item length and ``enough_words``.

    An item's shared text is a *template* if it has fewer than ``enough_words`` words, covers at
    most ``max_template_share`` of the item, and the remainder contains at least ``min_seeds``
    complete n-grams (which scattered names and numbers do not). Matching only the template is not
    a leak. The document must also contain ``min_seeds`` non-shared seeds, or contain one and have
    an alignment that reaches ``enough_words`` or exceeds the template's by ``seed_words`` words.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-7
    max_seed_items: int = 16
    rarest_seeds: int = 4
    min_seeds: int = 2
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 30
    max_template_share: float = 0.75


def align_with_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the best alignment for each candidate pair of document and ``benchmark`` item.

    Output columns are ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for a verbatim copy),
    ``start`` and exclusive ``end`` in code points, ``leaked`` and ``doc_key``. Words are lowercased
    alphanumeric runs. Items with identical text are deduplicated to the smallest ``item_id``, and
    duplicate documents appear once. Null texts and texts shorter than a seed never match.
    """
    texts = select_keyed_texts(docs)
    items = _hash_benchmark_items(benchmark, rules)
    ngrams = materialize(
        _build_item_ngrams(items, _compute_word_log_frequencies(texts, items), rules),
        "item-grams",
    )
    templates = materialize(_extract_templates(ngrams, rules), "templates")
    pairs = _find_candidate_pairs(
        texts, materialize(_select_seeds(ngrams, rules), "seeds"), templates, rules
    )
    template = coalesce("template", array()).alias("template")
    candidate = struct("item_id", "words", template, "own_found", "positions")
    candidates = pairs.join(items.join(templates, "item", "left"), "item").groupBy(
        "doc_key"
    )
    candidates = materialize(
        candidates.agg(collect_list(candidate).alias("items")), "seeded-pairs"
    )
    long_cols = (
        "item_id",
        "item_words",
        "own_found",
        "score",
        "template_score",
        "start",
        "end",
    )
    schema = ", ".join([f"doc_key {KEY_TYPE}", *(f"{name} long" for name in long_cols)])
    aligned = map_chunks(
        join_decisions(texts, candidates), _align_chunk, schema
    ).distinct()

    item_words = col("item_words")
    matched_words = col("score") / MATCH
    threshold = greatest(item_words * rules.min_similarity, lit(rules.min_words))
    threshold = least(threshold, item_words, lit(rules.enough_words))
    template_only = (
        (col("template_score") > 0)
        & (col("own_found") < rules.min_seeds)
        & (matched_words < col("template_score") / MATCH + rules.seed_words)
        & (matched_words < rules.enough_words)
    )
    return aligned.select(
        "doc_key.doc_id",
        "item_id",
        "score",
        (matched_words / item_words).alias("similarity"),
        "start",
        "end",
        ((matched_words >= threshold) & ~template_only).alias("leaked"),
        "doc_key",
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return a ``contaminated`` flag, the leaked item count and the worst leak for each input row.

    The worst leak has the highest similarity, with ties broken by the smallest ``item_id``.
    """
    ranked_leak = struct(-col("similarity"), "item_id", "similarity", "start", "end")
    leaks = (
        align_with_benchmark(docs, benchmark, rules).filter("leaked").groupBy("doc_key")
    )
    leaks = leaks.agg(count("*").alias("n_items"), F.min(ranked_leak).alias("worst"))
    return (
        select_keyed_texts(docs)
        .join(leaks, "doc_key", "left")
        .selectExpr(
            "doc_key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(worst.similarity, 0) AS similarity",
            "worst.item_id",
            "worst.start",
            "worst.end",
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item."""

    def find_leaks() -> DataFrame:
        return (
            align_with_benchmark(docs, benchmark, rules)
            .filter("leaked")
            .select("doc_key")
        )

    return unpack_documents(
        join_decisions(
            pack_documents(docs),
            materialize_with_cleanup(find_leaks, "leaks"),
            "left_anti",
        )
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(normalise_texts(texts), ALPHANUMERIC)


def _hash_benchmark_items(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Deduplicate items by text and compute their word (``words``) and n-gram (``grams``) hashes."""

    def compute_hashes(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        ngrams, is_complete = words.ngrams(rules.seed_words)
        return {
            "words": build_list_array(
                words.hashes().view(np.int64), words.owners, len(texts)
            ),
            "grams": build_list_array(
                ngrams[is_complete].view(np.int64),
                words.owners[is_complete],
                len(texts),
            ),
        }

    deduped = benchmark.groupBy(text_or_empty()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = map_text_features(
        deduped, compute_hashes, "words array<long>, grams array<long>"
    )
    return materialize_with_row_ids(items, "items").withColumnRenamed("row_id", "item")


def _compute_word_log_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the smoothed log relative frequency in the corpus of each benchmark word."""
    item_words = items.select(explode("words").alias("word"))
    bitmap = broadcast_bitmap(item_words, "word")

    def count_words(chunk: pa.RecordBatch) -> dict:
        words = _tokenize(chunk["text"])
        hashes = hash_texts(words.vocabulary).view(np.int64)
        counts = np.bincount(words.codes)
        in_bitmap = might_contain(bitmap, hashes)
        # Aggregate all other words under a null key so they still count towards the total.
        return {
            "word": pa.concat_arrays(
                [pa.array(hashes[in_bitmap]), pa.nulls(1, pa.int64())]
            ),
            "uses": np.append(counts[in_bitmap], counts[~in_bitmap].sum()),
        }

    counts = map_chunks(
        texts.select("text"), count_words, "word long, uses long"
    ).groupBy("word")
    counts = materialize(counts.agg(F.sum("uses").alias("uses")), "item-word-counts")
    total = counts.select(F.sum("uses")).first()[0] or 0
    rate = (coalesce("uses", lit(0)) + 1) / (total + 1)
    return (
        item_words.distinct()
        .join(counts, "word", "left")
        .select("word", log(rate).alias("rate"))
    )


def _build_item_ngrams(
    items: DataFrame, log_freqs: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per item word with the n-gram starting there, its ``rate`` and ``is_shared``."""
    ngram_window = (
        Window.partitionBy("item").orderBy("pos").rowsBetween(0, rules.seed_words - 1)
    )
    shared_flags = items.select(explode(array_distinct("grams")).alias("seed")).groupBy(
        "seed"
    )
    shared_flags = shared_flags.agg(
        (count("*") > rules.max_seed_items).alias("is_shared")
    )
    return (
        items.select("item", posexplode(arrays_zip("words", "grams")))
        .selectExpr("item", "pos", "col.words AS word", "col.grams AS seed")
        .join(log_freqs, "word")
        .join(shared_flags.filter("is_shared"), "seed", "left")
        .fillna({"is_shared": False})
        .withColumn("rate", exp(F.sum("rate").over(ngram_window)))
    )


def _extract_templates(ngrams: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return the items that have a ``template``: their word hashes, non-shared ones masked to 0."""
    window = Window.partitionBy("item").orderBy("pos")
    max_offset = rules.seed_words - 1
    masked_word = struct(
        "pos", when(col("shared_word"), col("word")).otherwise(0).alias("word")
    )
    return (
        ngrams.withColumn(
            "shared_word", F.max("is_shared").over(window.rowsBetween(-max_offset, 0))
        )
        .withColumn(
            "own_gram", ~F.max("shared_word").over(window.rowsBetween(0, max_offset))
        )
        .groupBy("item")
        .agg(
            sort_array(collect_list(masked_word)).getField("word").alias("template"),
            count_if("shared_word").alias("shared_words"),
            count_if(col("own_gram") & isnotnull("seed")).alias("own_grams"),
        )
        .filter(col("shared_words").between(1, rules.enough_words - 1))
        .filter(col("shared_words") <= rules.max_template_share * size("template"))
        .filter(col("own_grams") >= rules.min_seeds)
        .select("item", "template")
    )


def _select_seeds(ngrams: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Select the distinct seeds of each item, with the per-item seed count in ``item_seeds``."""
    window = Window.partitionBy("item")
    deduped = ngrams.filter("seed IS NOT NULL").groupBy("item", "seed", "is_shared")
    deduped = deduped.agg(F.min("rate").alias("rate"))
    rank = least(
        row_number().over(window.orderBy("rate", "seed")),
        row_number().over(window.orderBy("is_shared", "rate", "seed")),
    )
    is_rare = (col("rate") <= rules.max_seed_rate) | (
        2 * rank <= count("*").over(window)
    )
    seeds = deduped.withColumn(
        "is_seed", is_rare | (rank <= rules.rarest_seeds)
    ).filter("is_seed")
    return seeds.select(
        "seed", "item", "is_shared", count("*").over(window).alias("item_seeds")
    )


def _find_candidate_pairs(
    texts: DataFrame, seeds: DataFrame, templates: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the document-item pairs to align, with seed ``positions`` and non-shared seed counts."""
    # The group key is a hash of the group's items and of whether its seeds are shared.
    groups = seeds.groupBy("seed").agg(
        bit_xor(xxhash64("item", "is_shared")).alias("group")
    )
    groups = materialize(groups, "seed-groups")
    in_template = col("is_shared") & isnotnull("template")
    members = (
        seeds.join(groups, "seed")
        .join(templates, "item", "left")
        .select(
            "group", "item", "item_seeds", "is_shared", in_template.alias("in_template")
        )
    )
    members = broadcast_if_small(materialize(members.distinct(), "group-members"))
    hits = (
        _find_seed_hits(texts, groups, rules)
        .join(broadcast_if_small(groups), "seed")
        .groupBy("doc_key", "group")
        .agg(
            size(collect_set("seed")).alias("found"),
            collect_set("position").alias("at"),
        )
    )
    hits = materialize(hits, "group-hits")
    direct_hits = hits.join(members.filter("NOT in_template"), "group")
    # A template match alone is not a leak, so join template hits only to pairs with another hit.
    template_hits = (
        direct_hits.select("doc_key", "item")
        .distinct()
        .join(members.filter("in_template"), "item")
        .join(hits, ["doc_key", "group"])
    )
    return (
        direct_hits.unionByName(template_hits)
        .groupBy("doc_key", "item", "item_seeds")
        .agg(
            F.sum("found").alias("found"),
            F.sum(when(col("is_shared"), 0).otherwise(col("found"))).alias("own_found"),
            sort_array(flatten(collect_list("at"))).alias("positions"),
        )
        .filter(col("found") >= least("item_seeds", lit(rules.min_seeds)))
    )


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return document n-grams that might be seeds (false positives included), with word offsets."""
    bitmap = broadcast_bitmap(seeds, "seed")

    def probe_bitmap(chunk: pa.Array) -> dict:
        words = _tokenize(chunk)
        ngrams, is_complete = words.ngrams(rules.seed_words)
        hit_indices = np.flatnonzero(is_complete & might_contain(bitmap, ngrams))
        doc_indices = words.owners[hit_indices]
        hits = [
            ngrams[hit_indices].view(np.int64),
            hit_indices - words.offsets[doc_indices],
        ]
        hits = pa.StructArray.from_arrays(hits, ["seed", "position"])
        return {"hits": build_list_array(hits, doc_indices, len(chunk))}

    doc_hits = map_text_features(
        texts, probe_bitmap, "hits array<struct<seed: long, position: long>>"
    )
    return doc_hits.select("doc_key", inline("hits"))


def _align_chunk(chunk: pa.RecordBatch) -> dict:
    """Align each document with its candidate items, using only the passages around seed hits."""
    words = _tokenize(chunk["text"])
    hashes = words.hashes().view(np.int64)
    items = chunk["items"].flatten()
    doc_indices = np.repeat(
        np.arange(len(chunk)), chunk["items"].value_lengths().to_numpy()
    )
    alignments = np.zeros((len(items), 4), np.int64)
    for best, item, doc_index in zip(alignments, items, doc_indices, strict=True):
        query, template, positions = (
            item[name].values.to_numpy() for name in ("words", "template", "positions")
        )
        for low, high in get_candidate_ranges(
            positions, 2 * len(query), words.counts[doc_index]
        ):
            offset = words.offsets[doc_index] + low
            passage = hashes[offset : offset + high - low]
            score, start, end = smith_waterman(query, passage)
            if score > best[0]:
                template_score, _, _ = smith_waterman(template, passage)
                best[:] = score, offset + start, offset + end - 1, template_score
    start, end = words.character_spans(alignments[:, 1], alignments[:, 2])
    return {
        "doc_key": chunk["doc_key"].take(doc_indices),
        "item_id": items.field("item_id"),
        "item_words": items.field("words").value_lengths(),
        "own_found": items.field("own_found"),
        "score": alignments[:, 0],
        "template_score": alignments[:, 3],
        "start": start,
        "end": end,
    }
