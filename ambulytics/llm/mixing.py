"""Mix sources to target weights using fixed-size token blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples how many of its slots each source fills. The sample is multinomial,
   conditioned on the source totals, so individual shards vary but the overall mix meets its targets.
3. A source's n-th slot gets the block at index n of a pseudorandom permutation. Each epoch has its
   own permutation, and no block repeats until all others have been used.
4. Slots are joined to blocks on source and block index.

All randomness comes from hashing the seed and the data, so reruns and task retries are deterministic.
Only built-in Spark functions are used. Single-partition steps process just one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.functions.columns import default_if_null
from ambulytics.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    to_keyed_rows,
    evaluate_once,
    restore_rows_with_text,
    row_key,
    split_words,
)
from ambulytics.llm.ordering import with_offsets
from ambulytics.operators.skew import skew_join, repartition_evenly
from ambulytics.sources.scratch import materialize

_SHUFFLE_ROUNDS = 32
_BLOCKS_PER_ROW = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The output has ``scale`` times the corpus token count, subject to ``max_epochs``."""

    block_tokens: int = 1024
    shard_blocks: int = 1024
    max_epochs: int = 3
    scale: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Planning scans the text once and never shuffles it.

    ``sources`` has each source's ``source_size`` and ``target``. ``layout`` has each document's
    ``size`` and its ``offset`` within its source. ``slots`` maps each ``shard`` and ``position`` to
    a ``block`` and the number of tokens to take from it. In all three, ``stream`` holds the source.
    """

    docs: DataFrame
    tokens: Column
    recipe: MixConfig
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and the token count ``taken``."""
        tokens_taken = (
            self._takes().groupBy("key", "offset").agg(F.sum("length").alias("taken"))
        )
        return (
            skew_join(self.layout, self.sources, ["stream"])
            .join(tokens_taken, ["key", "offset"], "left")
            .select(
                F.col("key.doc_id").alias("doc_id"),
                "size",
                "source_size",
                "target",
                default_if_null("taken").alias("taken"),
                F.col("stream.source").alias("source"),
            )
        )

    def documents(self) -> DataFrame:
        """Return a word-tokenized mix as documents, with one row per sampled document and epoch.

        If only some of a document's blocks are sampled, each contiguous passage gets its own row.
        """
        end = F.col("first") + F.col("length")
        starts = F.collect_list("first")
        ends = F.collect_list(end)
        passages = F.arrays_zip(
            F.sort_array(F.array_except(starts, ends)).alias("first"),
            F.sort_array(F.array_except(ends, starts)).alias("end"),
        )
        sampled_passages = (
            self._takes()
            .groupBy("key", "offset", "epoch", "size")
            .agg(passages.alias("passages"))
            .select("key", "size", F.inline("passages"))
        )
        text = F.col("row.text")
        length = F.col("end") - F.col("first")
        words = F.regexp_extract_all(
            text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        return restore_rows_with_text(
            to_keyed_rows(self.docs)
            .dropDuplicates(["key"])
            .join(sampled_passages, "key"),
            F.when(length == F.col("size"), text).otherwise(
                F.concat_ws("", F.slice(words, F.col("first") + 1, length))
            ),
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``position``, ``source``, ``epoch``, ``tokens``.

        Partial blocks occur only at the end of a source or where the source reaches its target.
        """
        doc_tokens = self.docs.select(
            row_key(self.docs).alias("key"), self.tokens.alias("tokens")
        )
        segments = _pieces(
            self.layout.join(doc_tokens.dropDuplicates(["key"]), "key"), self.recipe
        )
        segment = F.struct(
            "at", F.slice("tokens", F.col("first") + 1, "length").alias("tokens")
        )
        blocks = segments.groupBy("stream", "block").agg(
            F.flatten(F.sort_array(F.collect_list(segment))["tokens"]).alias("tokens")
        )
        return self.slots.join(blocks, ["stream", "block"]).select(
            "shard",
            "position",
            F.col("stream.source").alias("source"),
            "epoch",
            F.slice("tokens", 1, "n_tokens").alias("tokens"),
        )

    def _takes(self) -> DataFrame:
        """Return the document segments in the sampled blocks, once per epoch."""
        return (
            _pieces(self.layout, self.recipe)
            .join(self.slots, ["stream", "block"])
            .withColumn("length", F.least("length", F.col("n_tokens") - F.col("at")))
            .filter(F.col("length") > 0)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    tokens: Column | None = None,
) -> MixPlan:
    """Plan a mix from ``weights``, a table of ``source`` and ``weight`` with one row per source.

    ``tokens`` is an array column on ``docs`` and defaults to each document's words. Each source
    contributes its target rounded to whole tokens. Sources without a positive weight and documents
    without tokens contribute nothing. Duplicate rows are packed and sampled independently. A null
    source is treated like any other source, and empty input produces an empty mix.
    """
    tokens = split_words() if tokens is None else tokens
    doc_sizes = docs.select(
        row_key(docs).alias("key"),
        F.struct("source").alias("stream"),
        default_if_null(F.array_size(tokens)).cast("long").alias("size"),
    ).withColumn("turn", F.xxhash64(F.lit(config.seed), "key"))
    layout = materialize(
        with_offsets(doc_sizes, ["stream"], ["turn", "key"], "size").drop("turn")
    )
    sources = materialize(_allocate_token_targets(layout, weights, config))
    slots = _assign_blocks_to_slots(
        materialize(_count_slots_per_shard(sources, config)), config
    )
    return MixPlan(
        docs, tokens, config, sources, layout.drop("total"), materialize(slots)
    )


def build_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weight_cycle])[rank % len(weight_cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count`` - 1, without a lookup table.

    Implements the swap-or-not shuffle of Hoang, Morris and Rogaway. Each round pairs up all indexes,
    and a hash bit shared by each pair decides whether they swap.
    """

    def shuffle(key: Column) -> Column:
        def swap_or_not(position: Column, round_number: Column) -> Column:
            partner = F.pmod(
                F.pmod(F.xxhash64(key, round_number), count) - position, count
            )
            should_swap = (
                F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
            )
            return F.when(should_swap, partner).otherwise(position)

        rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
        return F.aggregate(rounds, index.cast("long"), swap_or_not)

    return evaluate_once(F.xxhash64(seed), shuffle)


def _allocate_token_targets(
    layout: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate tokens by weight, redistributing any excess over a source's epoch limit (water-filling).

    Sources saturate in order of capacity per unit weight. For each source, ``rate`` is the tokens per
    unit weight left for the remaining sources if all earlier ones are saturated. It rises while the
    current source also saturates and falls afterwards, so its maximum is the rate at which no source
    exceeds its capacity.
    """
    weight = F.col("weight")
    capacity = config.max_epochs * F.col("source_size")
    global_window = Window.partitionBy()
    capacity_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "stream"
    )
    saturated_tokens = F.sum(capacity).over(capacity_window) - capacity
    rate = F.try_divide(
        config.scale * F.sum("source_size").over(global_window) - saturated_tokens,
        F.sum(weight).over(global_window)
        - F.sum(weight).over(capacity_window)
        + weight,
    )
    return (
        layout.groupBy("stream")
        .agg(F.max("total").alias("source_size"))
        .join(
            weights.select(F.struct("source").alias("stream"), "weight"),
            "stream",
            "left",
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("rate", F.when(weight > 0, rate).otherwise(0.0))
        .select(
            "stream",
            "source_size",
            F.least(capacity, weight * F.max("rate").over(global_window)).alias(
                "target"
            ),
        )
    )


def _count_slots_per_shard(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the slot ``count`` for each source and shard.

    Every block needed to meet a target gets a global index (``ticket``). The indexes are permuted and
    then split into shards, which samples without replacement.
    """
    slot_count = F.col("tickets")
    step = F.lit(_BLOCKS_PER_ROW)
    quota, size = F.col("quota"), F.col("source_size")
    required_blocks = _int_divide(quota, size) * _n_blocks(size, config) + _n_blocks(
        quota % size, config
    )
    slot_ranges = (
        sources.withColumn("quota", F.round("target").cast("long"))
        .filter(quota > 0)
        .withColumn("tickets", required_blocks)
        .withColumn("last", F.sum(slot_count).over(Window.orderBy("stream")) - 1)
        .withColumn("in_urn", F.sum(slot_count).over(Window.partitionBy()))
        .withColumn(
            "first", F.explode(F.sequence(F.col("last") - slot_count + 1, "last", step))
        )
    )
    slot_index = F.explode(
        F.sequence("first", F.least("last", F.col("first") + step - 1))
    )
    permuted_index = permute_index(F.col("ticket"), F.col("in_urn"), F.lit(config.seed))
    return (
        repartition_evenly(slot_ranges)
        .withColumn("ticket", slot_index)
        .withColumn("shard", _int_divide(permuted_index, config.shard_blocks))
        .groupBy("stream", "source_size", "quota", "shard")
        .count()
    )


def _assign_blocks_to_slots(slot_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot its source's next block. A partial final block stays last in every epoch."""
    block_size = config.block_tokens
    size = F.col("source_size")
    index_in_epoch = F.col("turn")
    n_blocks = _n_blocks(size, config)
    n_full_blocks = _int_divide(size, block_size)
    seed = F.struct(F.lit(config.seed), "stream", "epoch")
    remaining_tokens = (
        F.least(size, F.col("quota") - F.col("epoch") * size)
        - index_in_epoch * block_size
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, index_in_epoch), "stream", "draw"
    )
    return (
        repartition_evenly(with_offsets(slot_counts, ["stream"], ["shard"], "count"))
        .withColumn(
            "draw",
            F.explode(F.sequence("offset", F.col("offset") + F.col("count") - 1)),
        )
        .withColumns(
            {
                "epoch": _int_divide(F.col("draw"), n_blocks),
                "turn": F.col("draw") % n_blocks,
            }
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("position"),
            "stream",
            "epoch",
            F.when(
                index_in_epoch < n_full_blocks,
                permute_index(index_in_epoch, n_full_blocks, seed),
            )
            .otherwise(index_in_epoch)
            .alias("block"),
            F.least(F.lit(block_size), remaining_tokens).alias("n_tokens"),
        )
    )


def _pieces(layout: DataFrame, config: MixConfig) -> DataFrame:
    """Split documents into segments at block boundaries.

    Each segment has ``length`` tokens and starts at offset ``first`` in its document and offset ``at``
    in its block.
    """
    block_size = config.block_tokens
    offset = F.col("offset")
    end = offset + F.col("size")
    block_start = F.col("block") * block_size
    start = F.greatest(offset, block_start)
    block_indices = F.sequence(
        _int_divide(offset, block_size), _int_divide(end - 1, block_size)
    )
    return (
        layout.filter(F.col("size") > 0)
        .withColumn("block", F.explode(block_indices))
        .withColumns(
            {
                "first": start - offset,
                "at": start - block_start,
                "length": F.least(end, block_start + block_size) - start,
            }
        )
    )


def _n_blocks(n_tokens: Column, config: MixConfig) -> Column:
    return _int_divide(n_tokens + config.block_tokens - 1, config.block_tokens)


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
