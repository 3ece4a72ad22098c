"""Mixing sources to target weights, as shards of fixed-length blocks of tokens.

Each source's documents are laid end to end in a pseudorandom order and cut into blocks. Each
shard of the output draws from a multinomial how many of its slots go to each source. A source's
nth draw passes through a pseudorandom permutation of its block numbers, a new one for each epoch,
and the slots are then joined to the blocks by that number. Tokens are words between white space.

The plan is made from document sizes alone. Texts move only when `Mixture.blocks` is asked for.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import arrays, rows
from shelfcast.sources.storage import materialize

SLOTS_SCHEMA = "shard long, slot long, rank long, epoch long, block long, n_tokens long"
SHARDS_PER_TASK = 16
FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mixture:
    """A planned mix. Sources are numbered by `rank`, and `slots` names the block in each slot."""

    texts: DataFrame
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame
    block_tokens: int
    id_col: str

    def pieces(self) -> DataFrame:
        """Per slot and document in it: the `length` tokens from `first`, put at `position`."""
        offset = F.col("offset")
        size = F.col("size")
        width = F.lit(self.block_tokens)
        spanned = F.sequence(
            _int_div(offset, width), _int_div(offset + size - 1, width)
        )
        parts = self.packed.filter(size > 0).withColumn("block", F.explode(spanned))
        low = F.col("block") * width
        start = F.greatest(offset, low)
        end = F.least(offset + size, low + F.col("n_tokens"))
        joined = self.slots.join(parts, ["rank", "block"]).filter(end > start)
        return joined.select(
            "shard",
            "slot",
            "id",
            (start - low).alias("position"),
            (start - offset).alias("first"),
            (end - start).alias("length"),
        )

    def usage(self) -> DataFrame:
        """Per document its id, `size`, `source_size`, its source's `target`, and tokens `taken`."""
        taken = self.pieces().groupBy("id").agg(F.sum("length").alias("taken"))
        docs = self.packed.join(rows.broadcast_if_small(self.sources), "rank")
        return docs.join(taken, "id", "left").select(
            F.col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """The mix: per `shard` and `slot` its `source`, `n_tokens`, `doc_ids` and `text`.

        Tokens are joined by spaces, and the documents in a block by line breaks.
        """
        piece = F.struct("shard", "slot", "position", "first", "length")
        uses = self.pieces().groupBy("id").agg(F.collect_list(piece).alias("uses"))
        cuts = _slice_tokens(F.col("text"), F.col("uses.first"), F.col("uses.length"))
        parts = self.texts.join(uses, "id").select(
            "id", "source", "uses", cuts.alias("cuts")
        )
        filled = F.zip_with(
            "uses", "cuts", lambda use, text: use.withField("text", text)
        )
        parts = parts.select("id", "source", F.inline(filled))
        ordered = F.sort_array(
            F.collect_list(F.struct("position", "id", "text"))
        ).alias("parts")
        blocks = parts.repartition("shard", "slot").groupBy("shard", "slot", "source")
        return blocks.agg(F.sum("length").alias("n_tokens"), ordered).select(
            "shard",
            "slot",
            "source",
            "n_tokens",
            F.col("parts.id").alias("doc_ids"),
            F.array_join("parts.text", "\n").alias("text"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 512,
    shard_blocks: int = 4096,
    seed: int = 42,
) -> Mixture:
    """Plan a mix of `budget` times the tokens of all documents. The same rows give the same mix.

    `weights` names each source's weight, others having none, or lists weights that repeat over the
    sources by code point. A source's target stops at `max_epochs` times its size, and the excess
    is shared among the others by weight. Each source gives its target to the nearest token, for
    which its last draw is cut short. The block at a source's end is also short.

    A null source is a source, and sorts last. Null and empty texts have size 0 and are never taken.
    Rows without an id are left out, rows that share an id count once (see `rows.one_per_id`), and
    other columns are ignored. An empty table gives an empty mix. A task holds a long text whole,
    with the positions of all its tokens, so it must be far below 2 GB.
    """
    if budget < 0 or min(max_epochs, block_tokens, shard_blocks) < 1:
        raise ValueError(
            "Epochs, blocks and shards must be positive, and the budget not negative"
        )
    source = named(source_col).cast("string")
    texts = rows.select_unique_by_id(
        docs, id_col, text=rows.clean_text(text_col), source=source
    )
    sizes = materialize(
        texts.select("id", "source", _count_tokens(F.col("text")).alias("size"))
    )
    sources = materialize(
        _add_quotas(
            _compute_source_targets(sizes, weights, budget, max_epochs), block_tokens
        )
    )
    packed = materialize(_assign_offsets(sizes, sources, seed))
    # Unless stored, the slots look as small as the sources they come from, and would be broadcast.
    slots = materialize(_sample_slots(sources, block_tokens, shard_blocks, seed))
    return Mixture(texts, sources, packed, slots, block_tokens, id_col)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each index's image under its key's permutation of `range(size)`, with no table in memory.

    A Feistel network permutes the next power of four, and is applied until the image is in range.
    """
    half = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    images = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = images[pending] >> bits
        right = images[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = arrays.hash_integers(key)
            left, right = right, left ^ (arrays.hash_integers(right ^ key) & mask)
        images[pending] = left << bits | right
        pending = pending[images[pending].view(np.int64) >= sizes[pending]]
    return images.view(np.int64)


def sample_shard_counts(
    quotas: np.ndarray, n_shards: int, random: np.random.Generator
) -> np.ndarray:
    """Per shard, multinomial counts of the sources, such that each uses up its quota exactly.

    The chances follow what is left of the quotas, and draws beyond a quota are drawn again.
    """
    counts = np.zeros((n_shards, len(quotas)), np.int64)
    left = quotas.copy()
    for shard in range(n_shards):
        n_slots = -(-left.sum() // (n_shards - shard))
        while missing := n_slots - counts[shard].sum():
            drawn = np.minimum(random.multinomial(missing, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
    return counts


def _count_tokens(text: Column) -> Column:
    """Bytes split at ASCII white space alone, and much faster than a regular expression does."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.as_py().split()) for text in texts], pa.int64())

    return F.arrow_udf(of_batch, "long")(text.cast("binary"))


def _slice_tokens(text: Column, firsts: Column, lengths: Column) -> Column:
    """For each first token and length, those tokens of the text joined by spaces."""

    def cut(text: pa.Scalar, firsts: list[int], lengths: list[int]) -> list[bytes]:
        tokens = text.as_py().split()
        ranges = zip(firsts, lengths, strict=True)
        return [b" ".join(tokens[first : first + length]) for first, length in ranges]

    def of_batch(texts: pa.Array, firsts: pa.Array, lengths: pa.Array) -> pa.Array:
        cuts = map(cut, texts, firsts.to_pylist(), lengths.to_pylist())
        return pa.array(cuts, pa.list_(pa.string()))

    return F.arrow_udf(of_batch, "array<string>")(text.cast("binary"), firsts, lengths)


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("There must be weights, all finite and none negative")
    if not isinstance(weights, Mapping):
        return F.lit(values)[(F.col("rank") % len(values)).cast("int")]
    pairs = zip(weights, values, strict=True)
    return F.coalesce(
        *(F.when(F.col("source").eqNullSafe(s), w) for s, w in pairs), F.lit(0.0)
    )


def _compute_source_targets(
    sizes: DataFrame, weights, budget: float, max_epochs: int
) -> DataFrame:
    """One row per source. No task sees them all, so they may be as many as the web's domains."""
    figures = F.sum("size").alias("source_size"), F.count("*").alias("n")
    totals = sizes.groupBy("source").agg(*figures)
    ranked = rows.add_row_number(totals, "rank", F.asc_nulls_last("source"))
    weighed = materialize(ranked.withColumn("weight", _source_weight(weights)))
    cap = F.col("source_size") * max_epochs
    target = F.least(
        cap.cast("double"),
        F.col("weight") * _solve_tokens_per_weight(weighed, budget, cap),
    )
    return weighed.select("source", "rank", "n", "source_size", target.alias("target"))


def _solve_tokens_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Share what the full sources leave among the others, until no further one fills up.

    Each step halves either the tokens in excess or the weight that shares them, so there are few.
    """
    weight, n_full, level = F.col("weight"), -1, 0.0
    while True:
        is_full = weight * level > cap
        found = sources.agg(
            F.count_if(is_full).alias("n_full"),
            (budget * F.sum("source_size") - F.sum(cap * is_full.cast("long"))).alias(
                "left"
            ),
            F.sum(F.when(~is_full, weight)).alias("sharing"),
        ).first()
        if found.n_full <= n_full or not found.sharing:
            return level
        n_full = found.n_full
        level = found.left / found.sharing


def _add_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's `quota` of tokens, and the `n_draws` of blocks that fill it."""

    def n_blocks(n_tokens: Column) -> Column:
        return _int_div(n_tokens + block_tokens - 1, F.lit(block_tokens))

    quota = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    n_draws = _int_div(quota, size) * n_blocks(size) + n_blocks(quota % size)
    return sources.withColumns({"quota": quota, "n_draws": n_draws})


def _assign_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each document's `offset` in its source.

    A source of n documents is dealt into about sqrt(n) buckets, and the running sum is taken
    within and then across them, so that no task sees more than about sqrt(n) rows of one source.
    """
    counts = rows.broadcast_if_small(
        sources.select(F.col("source").alias("name"), "rank", "n")
    )
    order = F.xxhash64("id", F.lit(seed))
    dealt = sizes.join(counts, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "rank", "size", F.pmod(order, F.ceil(F.sqrt("n"))).alias("bucket")
    )

    def before(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    buckets = dealt.groupBy("rank", "bucket").agg(F.sum("size").alias("size"))
    base = before(Window.partitionBy("rank").orderBy("bucket")).alias("base")
    joined = dealt.join(buckets.select("rank", "bucket", base), ["rank", "bucket"])
    within = before(Window.partitionBy("rank", "bucket").orderBy(order, "id"))
    return joined.select("id", "rank", "size", (F.col("base") + within).alias("offset"))


def _sample_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Divide each source's draws evenly among tasks, each of which fills a few shards."""
    n_shards = max(
        1, math.ceil((sources.agg(F.sum("n_draws")).first()[0] or 0) / shard_blocks)
    )
    n_tasks = math.ceil(n_shards / SHARDS_PER_TASK)
    shards_per_task = math.ceil(n_shards / n_tasks)

    n_draws, part = F.col("n_draws"), F.col("part")
    n_parts = F.least(n_draws, F.lit(n_tasks))
    phase = F.pmod(F.xxhash64("rank", F.lit(seed)), F.lit(n_tasks))
    drawn = sources.filter(n_draws > 0)
    shares = drawn.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    ).select(
        _int_div(part * n_tasks + phase, n_parts).alias("task"),
        "rank",
        "source_size",
        "quota",
        _int_div(part * n_draws, n_parts).alias("first_draw"),
        _int_div((part + 1) * n_draws, n_parts).alias("end_draw"),
    )
    dealt = shares.repartition(
        min(n_tasks, rows.estimate_partition_count(shares)), "task"
    )
    return dealt.groupBy("task").applyInArrow(
        lambda share: _fill_shards(share, shards_per_task, block_tokens, seed),
        SLOTS_SCHEMA,
    )


def _fill_shards(
    shares: pa.Table, n_shards: int, block_tokens: int, seed: int
) -> pa.Table:
    tasks, ranks, sizes, quotas, first_draws, end_draws = (
        column.to_numpy() for column in shares.sort_by("rank").columns
    )
    random = np.random.default_rng([seed, tasks[0]])
    counts = sample_shard_counts(end_draws - first_draws, n_shards, random)
    source, draws = arrays.expand_ranges(first_draws, end_draws)
    shards = np.repeat(np.tile(np.arange(n_shards), len(ranks)), counts.T.ravel())
    slots = np.empty_like(shards)
    slots[np.lexsort([random.random(len(shards)), shards])] = np.arange(len(shards))

    ranks = ranks[source]
    sizes = sizes[source]
    quotas = quotas[source]
    epochs, places = np.divmod(draws, -(-sizes // block_tokens))
    # The short block stays last in each epoch, so a draw's place tells the tokens before it.
    blocks = places.copy()
    is_full = places < sizes // block_tokens
    keys = arrays.hash_integers(
        arrays.hash_integers(ranks + (seed << 32)) + epochs.astype(np.uint64)
    )
    blocks[is_full] = permute(
        places[is_full], sizes[is_full] // block_tokens, keys[is_full]
    )
    left_in_epoch = np.minimum(sizes, quotas - epochs * sizes) - places * block_tokens
    return pa.table(
        {
            "shard": tasks[0] * n_shards + shards,
            "slot": slots - arrays.lengths_to_offsets(counts.sum(axis=1))[shards],
            "rank": ranks,
            "epoch": epochs,
            "block": blocks,
            "n_tokens": np.minimum(left_in_epoch, block_tokens),
        }
    )
