"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

1. Convert the weights to a target word count for each source.
2. Concatenate each source's documents in random order and split them into fixed-size blocks.
3. Sample each source's blocks without replacement, reshuffling every epoch, until the target word
   count is met exactly.
4. Allocate the sampled blocks of all sources to shards with a tree of multivariate hypergeometric
   splits.
5. Shuffle the blocks within each shard.

Until the last step only document sizes are shuffled, not text, and no source is ever sorted in a
single task. The only table processed by a single task has one row per source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallybrook.llm.corpus import (
    WORD_PATTERN,
    document_key,
    once,
    pack_documents,
    materialize,
    materialize_with_cleanup,
    materialize_with_row_ids,
    text_or_empty,
    with_text,
)
from tallybrook.llm.decisions import split_by_bloom_filter
from tallybrook.llm.hypergeometric import allocate_to_shards

# Matches a word and its trailing whitespace. The first match also includes leading whitespace.
PADDED_WORD_PATTERN = rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*"

# Each source is sorted in 2 ** SLICE_BITS slices, partitioned by the leading bits of the sort key.
SLICE_BITS = 12

PLACEMENT_COLUMNS = (
    "shard",
    "position",
    "block_offset",
    "epoch",
    "first_word",
    "n_words",
)


@dataclass(frozen=True)
class MixConfig:
    """Size and shard layout of a mix.

    The mix targets ``volume`` times the corpus word count, with each source capped at
    ``max_epochs`` epochs. A capped source's shortfall is redistributed to the others by weight.
    Shards hold up to ``shard_blocks`` blocks of ``block_words`` words. The mix uses as many shards
    as needed, but at least ``min_shards``.
    """

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    min_shards: int = 256
    seed: int = 0


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return a column with each source's weight, using ``default`` for unlisted sources."""
    cases = (when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items())
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lit([float(weight) for weight in weights])[col("group") % len(weights)]


class CorpusMix:
    """A weighted mix of ``docs`` by ``source``, deterministic for the same rows and config.

    ``weight`` is an expression over the ``source``, ``source_size`` and ``group`` (source rank)
    columns. A null source is treated like any other source. Documents with no words and sources
    with no weight are never sampled. Duplicate rows are treated as separate documents.
    """

    def __init__(
        self, docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
    ) -> None:
        self.docs, self.recipe = docs, config
        size = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        source_key = struct(col("source").cast("string").alias("source")).alias(
            "origin"
        )
        sizes = docs.select(document_key("source"), source_key, size)
        self._sizes = materialize_with_row_ids(sizes, "document-sizes")
        self._sources = materialize(self._targets(weight), "source-targets")
        self._pieces = materialize_with_cleanup(self._place_pieces, "mix-pieces")

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and sampled words (``taken``)."""
        sampled_counts = self._pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self._sizes.join(sampled_counts, "row_id", "left")
            .join(self._sources, "origin")
            .selectExpr(
                "doc_key.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
            )
        )

    def shards(self) -> DataFrame:
        """Return the mix, with one row per document piece in each block, in reading order.

        ``shard`` and ``position`` locate the block, and ``epoch`` is the pass over its source in
        which it was sampled. The piece starts at word ``block_offset`` of the block and covers
        ``n_words`` words of the document from ``first_word``. ``text`` contains only those words.
        Input columns with the same names are overwritten.
        """
        placements = collect_list(struct(*PLACEMENT_COLUMNS)).alias("places")
        doc_placements = self._pieces.groupBy("doc_key", "row_id").agg(placements)
        docs = (
            self._needed_documents().repartition("doc_key").dropDuplicates(["doc_key"])
        )
        pieces = doc_placements.join(docs, "doc_key").select(
            col("doc").withField("text", lit(None).cast("string")).alias("doc"),
            inline(arrays_zip("places", _slice_text(col("doc.text")).alias("piece"))),
        )
        document = (
            with_text(pieces, col("piece")).dropFields(*PLACEMENT_COLUMNS).alias("doc")
        )
        return (
            pieces.select(document, "places")
            .select("doc.*", "places.*")
            .repartition("shard")
            .sortWithinPartitions("shard", "position", "block_offset")
        )

    def _needed_documents(self) -> DataFrame:
        """Return the packed documents, Bloom-filtered before the shuffle if most words go unused."""
        docs = pack_documents(self.docs, "source")
        should_prefilter = "2 * sum(least(target, source_size)) < sum(source_size)"
        if self._sources.selectExpr(should_prefilter).first()[0]:
            docs, _ = split_by_bloom_filter(docs, self._pieces)
        return docs

    def _random(self, salt: str, *columns: str) -> Column:
        return xxhash64(lit(f"{salt} {self.recipe.seed}"), *columns)

    def _targets(self, weight: Column) -> DataFrame:
        """Compute targets by water-filling: sources below their cap get equal words per unit weight.

        Sources are sorted in the order they reach their cap. Each row computes a candidate level
        assuming that exactly the preceding sources are capped. No candidate exceeds the true level
        and the one at the correct cutoff equals it, so the maximum is used.
        """
        rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        sources = (
            self._sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .select("*", "origin.source")
            .withColumn("group", rank)
            .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
            .withColumn("cap", col("source_size") * self.recipe.max_epochs)
        )
        cap_window = Window.orderBy(
            try_divide("cap", "weight").asc_nulls_last(), "group"
        )
        full_window = cap_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
        reverse_window = Window.orderBy(
            try_divide("cap", "weight").desc_nulls_first(), desc("group")
        )
        word_budget = self.recipe.volume * F.sum("source_size").over(full_window)
        remaining_words = word_budget - coalesce(
            F.sum("cap").over(preceding_window), lit(0)
        )
        remaining_weight = F.sum("weight").over(reverse_window)
        levels = sources.withColumn(
            "level", try_divide(remaining_words, remaining_weight)
        )
        level = coalesce(F.max("level").over(full_window), lit(0.0))
        target = least(col("cap").cast("double"), level * col("weight"))
        return levels.select("origin", "group", "source_size", target.alias("target"))

    def _place_pieces(self) -> DataFrame:
        """Compute the placement of each sampled document piece in the mix."""
        block_size = self.recipe.block_words
        quotas = self._sources.selectExpr(
            "origin", "group", "source_size", "bigint(rint(target)) AS quota"
        )
        docs = self._sizes.filter("size > 0").join(quotas.filter("quota > 0"), "origin")
        docs = docs.withColumn("order", self._random("documents", "doc_key")).drop(
            "origin"
        )
        pieces = _with_prefix_sums(
            docs, ["doc_key", "row_id"], start=col("size")
        ).selectExpr(
            "*",
            f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})) AS block",
        )
        pieces = materialize(pieces, "document-pieces")
        assigned_blocks = self._deal(
            materialize(self._draw_blocks(pieces), "drawn-blocks")
        )
        block_start = col("block") * block_size
        start = greatest("start", block_start)
        end = least(expr("start + size"), block_start + col("words"))
        return (
            pieces.join(assigned_blocks, ["group", "block"])
            .withColumn("block_offset", start - block_start)
            .withColumns({"first_word": start - col("start"), "n_words": end - start})
            .filter("n_words > 0")
            .select("doc_key", "row_id", *PLACEMENT_COLUMNS)
        )

    def _draw_blocks(self, pieces: DataFrame) -> DataFrame:
        """Number each source's blocks in sampling order and truncate the last to fit the quota."""
        block_size = self.recipe.block_words
        # Keep one row per block: that of the document containing the block's first word.
        blocks = pieces.filter(f"start <= block * {block_size}").selectExpr(
            "group",
            "block",
            "quota",
            f"least({block_size}, source_size - block * {block_size}) AS words",
            "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch",
        )
        blocks = blocks.withColumn(
            "order", self._random("blocks", "group", "epoch", "block")
        )
        ranked_blocks = _with_prefix_sums(
            blocks, ["block"], ["epoch"], used=col("words"), draw=lit(1)
        )
        return ranked_blocks.filter("used < quota").selectExpr(
            "group", "draw", "epoch", "block", "least(words, quota - used) AS words"
        )

    def _deal(self, blocks: DataFrame) -> DataFrame:
        """Assign each sampled block a ``shard`` and a ``position`` within that shard."""
        n_blocks = blocks.count()
        n_shards = max(self.recipe.min_shards, -(-n_blocks // self.recipe.shard_blocks))
        quotas = blocks.groupBy("group").agg(count("*").alias("items"))
        shard_window = Window.partitionBy("shard").orderBy(
            self._random("shards", "group", "draw"), "group", "draw"
        )
        return (
            allocate_to_shards(quotas, n_blocks, n_shards, self.recipe.seed)
            .selectExpr(
                "shard", "group", "explode(sequence(first, first + items - 1)) AS draw"
            )
            .withColumn("position", row_number().over(shard_window) - 1)
            # The tree expands from one row, so Spark would underestimate its size and broadcast it.
            .hint("merge")
            .join(blocks, ["group", "draw"])
        )


def _with_prefix_sums(
    df: DataFrame,
    tiebreakers: Sequence[str],
    leading_keys: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add exclusive prefix sums of ``values`` per ``group``, sorted by ``leading_keys``, ``order``.

    ``order`` is a hash, so its leading bits partition a group into evenly sized slices. Rows are
    summed within each slice, and only the slice totals are summed across the whole group.
    """
    df = df.withColumn("slice", shiftright("order", 64 - SLICE_BITS))
    slice_keys = ["group", *leading_keys, "slice"]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals = df.groupBy(slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = totals.withColumns(
        {n: sum_preceding(col(n), slice_keys[:1], slice_keys[1:]) for n in values}
    )
    prefix_sums = {
        n: col(n) + sum_preceding(v, slice_keys, ["order", *tiebreakers])
        for n, v in values.items()
    }
    return df.join(offsets, slice_keys).withColumns(prefix_sums).drop("slice", "order")


def _slice_text(text: Column) -> Column:
    """Extract the text for each placement in ``places``, tokenizing the document only once."""

    def extract_piece(words: Column, placement: Column) -> Column:
        start = (placement.first_word + 1).cast("int")
        length = placement.n_words.cast("int")
        return array_join(F.slice(words, start, length), "")

    return once(
        regexp_extract_all(text, lit(PADDED_WORD_PATTERN), 0),
        lambda words: transform(
            "places", lambda placement: extract_piece(words, placement)
        ),
    )
