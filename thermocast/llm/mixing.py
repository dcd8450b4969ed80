"""Mix sources to target weights over output shards, without sampling error.

A source's documents lie in a fixed number of blocks, put in a random order.
Its target fixes how many blocks the mix draws from it, going round the order
again where the target exceeds the source. A splitting tree divides those
quotas among the output shards: each node draws its left half's share from the
multivariate hypergeometric distribution, which is how a full shuffle would
fall, and the totals stay exact. Each shard then takes the next disjoint run of
every source's blocks and shuffles its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, kept, without

MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0) -> DataFrame:
    """``sizes`` (source, source_size) with the words that the mix takes of each source.

    Sources in code point order, null last, take the weights in turn and divide
    ``share`` of all words. No target exceeds ``MOST_REPEATS`` times its source:
    what is over goes to the others by weight. Ordered by how soon they fill,
    the full sources come first, so one pass of running sums finds the level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    whole = Window.partitionBy()
    sizes = sizes.select("*", weight.alias("weight"), (F.col("source_size") * float(MOST_REPEATS)).alias("most"))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sizes = sizes.withColumn("level", level)
    # the first source that does not fill up sets the level for itself and all after it
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        (F.col("most") / F.col("weight")).alias("full_at"), F.col("level")))).over(whole)["level"]
    return sizes.select("source", "source_size", F.coalesce(
        F.least("most", settled * F.col("weight")), F.col("most")).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Rows of ``quotas`` (one for each source) divided among ``shards`` columns."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    take = int(quotas.sum()) * left // shards
    drawn = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.hstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def drawn_blocks(order: Column, target: Column, size: Column) -> Column:
    """The blocks that a source gives, in turn: whole rounds of its order, then those that still fit the target."""
    rounds = F.when(size > 0, F.floor(target / size + 1e-9)).otherwise(0).cast("int")
    fits = F.aggregate(
        order,
        F.struct((target - rounds * size + 0.5).alias("left"), F.array().cast("array<int>").alias("taken")),
        lambda s, b: F.when(
            (b["words"] > 0) & (b["words"] <= s["left"]) & (rounds < MOST_REPEATS),
            F.struct((s["left"] - b["words"]).alias("left"),
                     F.array_append(s["taken"], b["block"]).alias("taken"))).otherwise(s),
        lambda s: s["taken"])
    return F.concat(F.flatten(F.array_repeat(F.transform(order, lambda b: b["block"]), rounds)), fits)


def shard_ends(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """For each source of ``quotas`` (source, quota), where every output shard's run of its draws ends."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"source": [], "quota": []}), *frames])
        if len(rows):
            rows = rows.sort_values("source", na_position="last", kind="stable")
            shares = split_quotas(rows["quota"].to_numpy(np.int64), shards, np.random.default_rng(seed))
            yield pd.DataFrame({"source": rows["source"].to_numpy(object), "ends": list(np.cumsum(shares, axis=1))})

    # one short row for each source: the tree draws from all of them at once
    return quotas.repartition(1).mapInPandas(split, "source string, ends array<long>")


def mix_plan(words: DataFrame, shards: int, seed: int, weights: tuple[int, ...], share: float) -> DataFrame:
    """``words`` (source, block, words) as (source, block, source_size, target, draws)."""
    order = F.sort_array(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "block").alias("o"), "block", "words")))
    sources = words.groupBy("source").agg(F.sum("words").alias("source_size"), order.alias("order"))
    targets = source_targets(sources.select("source", "source_size"), weights, share).withColumnRenamed("source", "of")
    sources = sources.drop("source_size").join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target",
        drawn_blocks(F.col("order"), F.col("target"), F.col("source_size")).alias("turns"))
    ends = shard_ends(sources.select("source", F.size("turns").cast("long").alias("quota")), shards, seed)
    draws = (
        sources.join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "ends", F.posexplode("turns").alias("place", "block"))
        .select("source", "block", F.size(F.filter("ends", lambda e: e <= F.col("place"))).alias("shard"))
        .groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("draws")))
    a, b, c = words.alias("a"), draws.alias("b"), targets.alias("c")
    return (
        a.join(c, F.col("a.source").eqNullSafe(F.col("c.of")))
        .join(b, F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.block") == F.col("b.block")), "left")
        .select("a.source", "a.block", "source_size", "target",
                F.coalesce("draws", F.array().cast("array<int>")).alias("draws")))


def mix_draws(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
              weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, blocks: int = 1024, shards: int = 64,
              seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``draws``, the output shards that take the row.

    A row with two draws is taken twice; an empty array means that the mix
    leaves it out. Null is a source of its own. Documents without words have
    size 0 and are never needed, yet come along with their block. Reruns agree.
    Columns of these names in ``docs`` are replaced.
    """
    docs = without(docs, "size", "source_size", "target", "draws")
    of, block = fresh(docs, "of", "block")
    sized = docs.withColumns({
        "size": word_count(F.col(text)),
        block: F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(blocks)).cast("int")})
    words = kept(sized.groupBy(F.col(source).alias("source"), F.col(block).alias("block"))
                 .agg(F.sum("size").alias("words")))
    plan = kept(mix_plan(words, shards, seed, weights, share)).withColumnsRenamed({"source": of, "block": block})
    return sized.join(plan, sized[source].eqNullSafe(plan[of]) & (sized[block] == plan[block])).select(
        *[sized[f"`{c}`"] for c in docs.columns], "size", "source_size", "target", "draws")


def mixture(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each draw, shuffled within output shards."""
    shard, place = fresh(docs, "out_shard", "out_place")
    drawn = mix_draws(docs, seed=seed, **options)
    rows = drawn.select(*[F.col(f"`{c}`") for c in docs.columns], F.posexplode("draws").alias(place, shard))
    key = options.get("key", "doc_id")
    return (rows.repartition(shard, F.pmod(F.xxhash64(F.lit(seed), key, place), F.lit(8)))
            .sortWithinPartitions(shard, F.xxhash64(F.lit(seed + 2), key, place))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
