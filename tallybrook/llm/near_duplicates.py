"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no work.
2. Nodes that share an LSH bucket are candidates. Overlapping buckets are merged into
   *neighbourhoods*, so each text is shuffled about once rather than once per band or pair.
3. Each task verifies one *block* of a neighbourhood and emits only edges that merge components.
4. A neighbourhood too large for one block is split. Its most central node, the *anchor*, is
   replicated to every block, which merges a large duplicate group in linear time. Nodes with too
   many exclusive shingles provably have no further edges and are pruned. The rest are compared
   block by block, skipping pairs within the anchor's component.

Bucket sizes are not capped and candidate pairs are never materialized. Only the last part of step 4
can be superlinear, when many texts fall just below the threshold; it runs in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallybrook.llm.batches import map_text_features, build_list_array
from tallybrook.llm.components import connected_components
from tallybrook.llm.corpus import (
    select_keyed_texts,
    pack_documents,
    materialize,
    materialize_with_cleanup,
    materialize_with_row_ids,
    unpack_documents,
)
from tallybrook.llm.decisions import join_decisions
from tallybrook.llm.minhash import SimilarityConfig
from tallybrook.operators.joins import join_summary

# Target block size in texts. A long text counts once per SHINGLES_PER_TEXT shingles.
TEXTS_PER_BLOCK = 200
SHINGLES_PER_TEXT = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is
    true if that is the row's own id. Texts without words match nothing. Duplicate rows get
    identical results. A null id represents a group only if the group has no non-null id.
    ``texts_per_block`` does not affect the results.
    """
    return _assign_duplicate_groups(docs, similarity, texts_per_block).select(
        "doc_key.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("doc_key.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with the smallest id, even if rows repeat.

    Rows without words belong to no group and are always kept.
    """
    duplicate_keys = materialize_with_cleanup(
        lambda: _find_duplicate_keys(
            _assign_duplicate_groups(docs, similarity, texts_per_block)
        ),
        "surplus-copies",
    )
    deduplicated = join_decisions(pack_documents(docs), duplicate_keys, "left_anti")
    repeated_leader_keys = duplicate_keys.filter("leads").select("doc_key")
    if not repeated_leader_keys.isEmpty():
        leaders = join_decisions(pack_documents(docs), repeated_leader_keys)
        deduplicated = deduplicated.unionByName(leaders.dropDuplicates(["doc_key"]))
    return unpack_documents(deduplicated)


def _find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return the keys with rows to drop. ``leads`` marks group leaders, which keep one row."""
    is_leader = F.max(col("doc_key") == col("leader")).alias("leads")
    keys = (
        rows.filter("n_shingles > 0")
        .groupBy("doc_key")
        .agg(is_leader, count("*").alias("rows"))
    )
    return keys.filter("NOT leads OR rows > 1").drop("rows")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, texts_per_block: int
) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and ``leader``, its group's canonical key."""
    permutations = docs.sparkSession.sparkContext.broadcast(similarity.permutations())
    signatures = map_text_features(
        select_keyed_texts(docs),
        lambda texts: similarity.sign(texts, permutations.value),
        "n_shingles long, fingerprint binary, buckets array<long>",
    )
    signatures = materialize_with_row_ids(signatures, "signatures")
    sort_key = struct(isnull("doc_key.doc_id"), "doc_key")
    node = struct(col("row_id").alias("node"), "doc_key", "n_shingles", "buckets")
    nodes = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = nodes.agg(min_by(node, sort_key).alias("first")).select(
        "fingerprint", "first.*"
    )
    nodes = materialize(nodes, "distinct-sets")

    components = materialize_with_cleanup(
        lambda: _find_components(docs, nodes, similarity, texts_per_block), "groups"
    )
    members = _with_component_labels(
        nodes.select("node", "fingerprint", "doc_key"), components
    )
    leaders = members.groupBy("component").agg(
        min_by("doc_key", sort_key).alias("leader")
    )
    leader_lookup = join_summary(members, leaders, "component").select(
        "fingerprint", "leader"
    )
    return signatures.join(leader_lookup, "fingerprint", "left").select(
        "doc_key", "n_shingles", coalesce("leader", "doc_key").alias("leader")
    )


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    texts_per_block: int,
) -> DataFrame:
    """Compute the connected components of the graph of verified near-duplicate edges."""
    members = materialize(_build_neighbourhoods(nodes), "neighbourhoods")
    candidates = nodes.join(members, "node", "left_semi").select("doc_key", "node")
    texts = join_decisions(
        select_keyed_texts(docs), materialize(candidates, "candidates")
    )
    texts = materialize(
        texts.select("node", "text").dropDuplicates(["node"]), "candidate-texts"
    )

    layout = members.groupBy("neighbourhood").agg(
        _required_block_count(lit(True), texts_per_block).alias("blocks"),
        max_by("node", "centrality").alias("anchor"),
    )
    layout = materialize(layout, "block-layout")
    members = members.join(layout, "neighbourhood").withColumn(
        "block", _assign_block("blocks")
    )
    block_ids = expr(
        "explode(if(node = anchor, sequence(0, blocks - 1), array(block)))"
    )
    first_pass = members.withColumns({"component": col("node")}).withColumn(
        "block", block_ids
    )
    components = connected_components(_verified_links(first_pass, texts, similarity))
    if layout.filter("blocks > 1").isEmpty():
        return components

    split_members = materialize(
        _with_component_labels(members.filter("blocks > 1"), components),
        "split-neighbourhoods",
    )
    unresolved = materialize(
        _find_unresolved_members(split_members, texts, similarity), "undecided"
    )
    edges = _verified_links(
        _assign_block_pairs(unresolved, components, texts_per_block), texts, similarity
    )
    edges = materialize(edges, "links")
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _required_block_count(condition: Column, texts_per_block: int) -> Column:
    weight = when(condition, ceil(col("n_shingles") / SHINGLES_PER_TEXT)).otherwise(0)
    return ceil(F.sum(weight) / texts_per_block)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Assign each whole bucket to the largest bucket that contains any of its members."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    candidates = (
        join_summary(entries, bucket_sizes, "bucket")
        .groupBy("node", "n_shingles")
        .agg(
            F.sum("size").alias("centrality"),
            collect_list(struct("size", "bucket")).alias("shared"),
        )
    )
    entries = materialize(candidates, "shared-buckets").select(
        "node",
        "n_shingles",
        "centrality",
        array_max("shared").alias("largest"),
        explode("shared.bucket").alias("bucket"),
    )
    assignments = entries.groupBy("bucket").agg(
        F.max("largest")["bucket"].alias("neighbourhood")
    )
    return (
        join_summary(entries, assignments, "bucket")
        .drop("bucket", "largest")
        .distinct()
    )


def _verified_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components that have verified near-duplicates in the same block."""

    def verify_block(block: pa.Table) -> pa.Table:
        before = block["component"].to_numpy()
        after = similarity.merge(block["text"].combine_chunks(), before)
        return pa.table(
            {"node": before[before != after], "component": after[before != after]}
        )

    return _group_by_block(members, texts).applyInArrow(
        verify_block, "node long, component long"
    )


def _group_by_block(members: DataFrame, texts: DataFrame):
    blocks = members.select("neighbourhood", "block", "node", "component")
    return blocks.join(texts, "node").groupBy("neighbourhood", "block")


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another component in their neighbourhood.

    Shingles exclusive to a member's own component cannot contribute to such a match. This gives an
    upper bound on the intersection, and the smallest candidate gives a lower bound on the union.
    """
    numerator, denominator = similarity.ratio
    exclusive_counts = _count_exclusive_shingles(members, texts, similarity)
    candidates = (
        members.join(exclusive_counts, ["neighbourhood", "node"], "left")
        .withColumn("overlap", expr("n_shingles - coalesce(private, 0)"))
        .filter(col("overlap") * denominator >= col("n_shingles") * numerator)
    )
    min_sizes = candidates.groupBy("neighbourhood").agg(
        F.min("n_shingles").alias("smallest")
    )
    min_union_size = expr("n_shingles + smallest - overlap")
    return join_summary(candidates, min_sizes, "neighbourhood").filter(
        col("overlap") * denominator >= min_union_size * numerator
    )


def _count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each member's shingles that occur in no other component of its neighbourhood."""

    def build_postings(block: pa.Table) -> pa.Table:
        shingles, row_indices = similarity.shingles(block["text"].combine_chunks())
        order = np.argsort(shingles)
        distinct, starts, codes = np.unique(
            shingles[order], return_index=True, return_inverse=True
        )
        row_indices = row_indices[order]
        nodes, components = (
            block[name].to_numpy()[row_indices] for name in ("node", "component")
        )
        return pa.table(
            {
                "neighbourhood": np.full(
                    len(distinct), block["neighbourhood"][0].as_py()
                ),
                "shingle": distinct,
                "low": np.minimum.reduceat(components, starts),
                "high": np.maximum.reduceat(components, starts),
                "nodes": build_list_array(nodes, codes, len(distinct)),
            }
        )

    schema = "neighbourhood long, shingle long, low long, high long, nodes array<long>"
    postings = materialize(
        _group_by_block(members, texts).applyInArrow(build_postings, schema),
        "shingle-postings",
    )
    key_cols = ["neighbourhood", "shingle"]
    exclusive_flags = postings.groupBy(key_cols).agg(
        (F.min("low") == F.max("high")).alias("is_private")
    )
    return (
        postings.join(exclusive_flags.filter("is_private"), key_cols)
        .select("neighbourhood", explode("nodes").alias("node"))
        .groupBy("neighbourhood", "node")
        .agg(count("*").alias("private"))
    )


def _assign_block_pairs(
    members: DataFrame, components: DataFrame, texts_per_block: int
) -> DataFrame:
    """Replicate members to block pairs for pairwise comparison.

    Any two members of a neighbourhood share a block pair unless both are in the anchor's component.
    Members outside that component go to the ``loose`` blocks, which are numbered first.
    """
    anchors = components.toDF("anchor", "anchor_component")
    members = members.join(anchors, "anchor", "left").withColumn(
        "is_loose", col("component") != coalesce("anchor_component", "anchor")
    )
    layout = members.groupBy("neighbourhood").agg(
        _required_block_count(col("is_loose"), texts_per_block).alias("loose"),
        _required_block_count(~col("is_loose"), texts_per_block).alias("anchored"),
    )
    own_block = when(col("is_loose"), _assign_block("loose"))
    own_block = own_block.otherwise(col("loose") + _assign_block("anchored"))
    return (
        join_summary(members, layout.filter("loose > 0"), "neighbourhood")
        .withColumn("own", own_block)
        .withColumn(
            "other", expr("explode(sequence(0, loose + if(is_loose, anchored, 0) - 1))")
        )
        .withColumn("block", expr("greatest(own, other) * loose + least(own, other)"))
    )
