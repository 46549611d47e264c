"""Information-theoretic sanitisation (Sánchez and Batet, 2016) using only built-in Spark functions.

Masking an identifier is not enough if a correlated term, such as a name, still reveals it. The
protected entities are the direct identifiers in the corpus. A term discloses the fraction
``PMI(entity; term) / IC(entity)`` of an entity's information content: 0 if they are independent,
1 if the term never occurs without the entity. A term above the disclosure threshold is generalised
to its prefix (stem), or redacted if the stem also exceeds the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    format_string,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
)

from tallybrook.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    once,
    pack_documents,
    materialize,
    unpack_documents,
    to_valid_utf8,
)
from tallybrook.llm.decisions import join_decisions
from tallybrook.llm.identifiers import (
    IDENTIFIER_PATTERNS,
    normalise_identifier,
    find_identifiers,
)
from tallybrook.llm.spans import (
    select_matches,
    with_span_offsets,
    matches_with_gaps,
    replace_spans,
    with_covered_bytes,
)

# A term is a run of letters and digits, compared in lower case.
TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHAR_PATTERN}+"

# Span kinds, in tie-break order for spans with the same start offset.
IDENTIFIER_KINDS = tuple(IDENTIFIER_PATTERNS)
SPAN_KINDS = (*IDENTIFIER_KINDS, "term")

REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class DisclosureLimits:
    """Disclosure threshold and minimum support for flagging a term.

    A term co-occurs with an entity if a document contains both, at any distance. Rare words
    co-occur with entities by chance, and an identifier always co-occurs with its own tokens. A pair
    therefore counts only if it appears in at least ``min_texts`` distinct texts with the term
    outside any identifier. A generalised term keeps its first ``stem_chars`` characters.
    """

    max_share: float = 0.95
    min_texts: int = 3
    stem_chars: int = 2


def find_sensitive_spans(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, with spans sorted by start, then kind.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``.
    Identifiers of different kinds may overlap; terms that start inside an identifier are omitted.
    A disclosing term is reported wherever it occurs, even in documents without the entity. Empty
    or null texts have no spans.
    """
    spans = broadcast_if_small(_find_spans_by_document(docs, limits))
    joined = select_keyed_texts(docs).join(spans, "doc_key", "left")
    output_spans = transform(
        "spans", lambda span: _fields(span, "kind", "start", "end", "replacement")
    )
    return joined.select(
        "doc_key.doc_id", coalesce(output_spans, array()).alias("spans")
    )


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Replace sensitive spans in all documents. Null texts and texts without spans are unchanged."""
    joined = join_decisions(
        pack_documents(docs), _find_spans_by_document(docs, limits), "left"
    )
    masked = replace_spans(to_valid_utf8("doc.text"), col("spans"))
    return unpack_documents(
        joined, when(isnull("spans"), col("doc.text")).otherwise(masked)
    )


def disclosing_terms(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Return each ``term`` over the limit, with its maximum ``disclosure`` and ``replacement``."""
    texts = _prepare_texts(docs)
    return _find_disclosing_terms(texts, _find_mentions(texts), limits)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Return keyed texts as valid UTF-8, so span detection and replacement agree on byte offsets."""
    return select_keyed_texts(docs).withColumn("text", to_valid_utf8("text"))


def _fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))


def _find_mentions(texts: DataFrame) -> DataFrame:
    return materialize(find_identifiers(texts), "identifiers")


def _find_spans_by_document(docs: DataFrame, limits: DisclosureLimits) -> DataFrame:
    texts = _prepare_texts(docs)
    mentions = _find_mentions(texts)
    spans = mentions.withColumn("replacement", format_string("[%s]", upper("kind")))
    terms = _find_disclosing_terms(texts, mentions, limits)
    if not terms.isEmpty():
        spans = spans.unionByName(_find_term_spans(texts, terms).select(*spans.columns))
    return materialize(_collect_spans(spans), "sensitive-spans")


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Aggregate each document's ``spans`` into the sorted array that ``replace_spans`` expects."""
    kind_order = array_position(lit(list(SPAN_KINDS)), col("kind"))
    spans = with_covered_bytes(spans, kind_order).filter(
        "kind != 'term' OR start_byte >= covered"
    )
    span = F.struct(
        "start",
        kind_order,
        "kind",
        "end",
        "start_byte",
        "end_byte",
        "covered",
        "replacement",
    )
    return spans.groupBy("doc_key").agg(sort_array(collect_list(span)).alias("spans"))


def _distinct_terms(text: Column) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(TERM_PATTERN), 0), lower)
    )


def _stem(term: Column, limits: DisclosureLimits) -> Column:
    return concat(left(term, lit(limits.stem_chars)), lit("*"))


def _terms_and_stems(text: Column, limits: DisclosureLimits) -> Column:
    """Return the distinct terms of ``text`` followed by their distinct stems."""

    def with_stems(terms: Column) -> Column:
        stems = transform(terms, lambda term: _stem(term, limits))
        return concat(terms, array_distinct(stems))

    return once(_distinct_terms(text), with_stems)


def _disclosure_score(pair_count: Column, entity_count: Column, n_docs: int) -> Column:
    """Return PMI / IC for an entity and a form (term or stem) found in ``with_form`` documents."""
    # Smooth with one pseudo-document that has no entities, so information content stays positive.
    information_content = log(lit(n_docs + 1) / entity_count)
    return (
        information_content + log(pair_count / col("with_form"))
    ) / information_content


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    n_docs = texts.count()
    disclosure = _disclosure_score(col("with_both"), col("with_entity"), n_docs)
    disclosing_forms = (
        _count_co_occurrences(texts, mentions, n_docs, limits)
        .groupBy("form")
        .agg(F.max(disclosure).alias("disclosure"))
        .filter(col("disclosure") > limits.max_share)
    )
    disclosing_forms = materialize(disclosing_forms, "disclosures")
    is_stem = col("form").endswith("*")
    disclosing_stems = disclosing_forms.filter(is_stem).selectExpr(
        "form AS stem", "true AS stem_discloses"
    )
    can_generalise = isnull("stem_discloses") & (length("form") > limits.stem_chars)
    terms = (
        disclosing_forms.filter(~is_stem)
        .withColumn("stem", _stem(col("form"), limits))
        .join(disclosing_stems, "stem", "left")
        .withColumn(
            "replacement",
            when(can_generalise, col("stem")).otherwise(REDACTION_PLACEHOLDER),
        )
    )
    return materialize(
        terms.selectExpr("form AS term", "disclosure", "replacement"),
        "disclosing-terms",
    )


def _find_recurring_entities(
    mentions: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the documents and document count (``with_entity``) of entities meeting ``min_texts``.

    Entities with identical document sets have identical disclosure scores, so only one of them is
    kept. This stops a recurring address list from pairing every address with every name.
    """
    entity = concat_ws(":", "kind", normalise_identifier(col("kind"), col("value")))
    entity_docs = mentions.select(
        entity.alias("entity"), "doc_key", "copies"
    ).distinct()
    entities = (
        entity_docs.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count_distinct("doc_key.digest").alias("texts"),
            bit_xor(xxhash64("doc_key")).alias("documents_digest"),
        )
        .filter(col("texts") >= limits.min_texts)
        .groupBy("with_entity", "documents_digest")
        .agg(F.min("entity").alias("entity"))
    )
    entity_docs = entity_docs.join(
        broadcast_if_small(materialize(entities, "entities")), "entity"
    )
    return materialize(
        entity_docs.select("doc_key", "entity", "with_entity"), "entity-documents"
    )


def _find_co_occurring_forms(
    texts: DataFrame, mentions: DataFrame, entities: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return each ``form`` in rows with an entity, flagging those found ``outside`` mentions."""
    mask_spans = mentions.join(entities, "doc_key", "left_semi").withColumn(
        "replacement", lit(" ")
    )
    doc_forms = join_decisions(
        texts, materialize(_collect_spans(mask_spans), "blanks")
    ).select(
        "doc_key",
        _terms_and_stems(col("text"), limits).alias("forms"),
        _terms_and_stems(replace_spans(col("text"), col("spans")), limits).alias(
            "remaining"
        ),
    )

    def flag_forms(forms: Column, is_outside: bool) -> Column:
        flag = lit(is_outside).alias("outside")
        return transform(forms, lambda form: F.struct(form.alias("form"), flag))

    outside = array_intersect("forms", "remaining")
    inside = array_except("forms", "remaining")
    forms = concat(flag_forms(outside, True), flag_forms(inside, False))
    return doc_forms.select("doc_key", inline(forms))


def _count_co_occurrences(
    texts: DataFrame, mentions: DataFrame, n_docs: int, limits: DisclosureLimits
) -> DataFrame:
    """Return document counts ``with_both``, ``with_entity`` and ``with_form`` for candidate pairs.

    A pair's count cannot exceed that of its rarer member. Pairs that stay within the limit even at
    this upper bound are pruned, which removes common words without changing the results.
    """

    def may_disclose(entity_count: Column) -> Column:
        max_pair_count = least("with_form", entity_count)
        return (
            _disclosure_score(max_pair_count, entity_count, n_docs) > limits.max_share
        )

    entities = _find_recurring_entities(mentions, limits)
    # A form too frequent to disclose the most frequent entity cannot disclose any other either.
    max_entity_count = lit(entities.select(F.max("with_entity")).first()[0]).cast(
        "long"
    )
    form_counts = (
        texts.select(explode(_terms_and_stems(col("text"), limits)).alias("form"))
        .groupBy("form")
        .agg(count("*").alias("with_form"))
        .filter((col("with_form") >= limits.min_texts) & may_disclose(max_entity_count))
    )
    support = count_distinct(when(col("outside"), col("doc_key.digest")))
    return (
        _find_co_occurring_forms(texts, mentions, entities, limits)
        .join(broadcast_if_small(materialize(form_counts, "form-counts")), "form")
        .join(broadcast_if_small(entities), "doc_key")
        .filter(may_disclose(col("with_entity")))
        .groupBy("entity", "with_entity", "form", "with_form")
        .agg(count("*").alias("with_both"), support.alias("texts"))
        .filter(col("texts") >= limits.min_texts)
    )


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the spans of ``terms``, computing offsets only for documents that contain one."""
    indexed_terms = posexplode(regexp_extract_all("text", lit(TERM_PATTERN), 0)).alias(
        "number", "term"
    )
    words = texts.select("doc_key", indexed_terms).withColumn("term", lower("term"))
    term_positions = join_decisions(
        words, terms.select("term"), "left_semi", "term"
    ).groupBy("doc_key")
    term_positions = term_positions.agg(
        sort_array(collect_set("number")).alias("numbers")
    )
    matches = select_matches(matches_with_gaps(lit(TERM_PATTERN)), col("numbers"))
    matched_docs = join_decisions(texts, materialize(term_positions, "holders"))
    term_matches = matched_docs.select(
        "doc_key", lit("term").alias("kind"), inline(matches)
    )
    return with_span_offsets(term_matches).join(
        broadcast_if_small(terms), lower("value") == col("term")
    )
