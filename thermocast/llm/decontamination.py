"""Find benchmark passages in documents, also where some of their words were changed.

Spaced seeds hash a few words out of a short window and ignore the rest, so a
changed word spoils only the seeds that look at it. Documents and benchmark
items that agree on a seed are aligned there, and their words are compared
along that alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, kept
from thermocast.operators.joins import broadcast_if_small

#: Which words of a window a seed looks at. Wherever a quarter of 10 to 20 words is changed, one of these stays intact.
MASKS = ("111011", "11010011", "1100001011", "110100000011")
SHORTEST_CHANGED = 10
MAX_BROADCAST_SEEDS = 2_000_000
MAX_BROADCAST_TEXTS = 2_000_000


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the text's words in lower case; white space is ASCII, null has no words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, masks: list[str], words: str, *keep: str) -> DataFrame:
    """One row for each seed of each text: the ``keep`` columns, ``place`` and ``seed``.

    Places are exploded first, so that seeds are hashed in compiled code.
    """
    shortest = min(len(m) for m in masks)
    places = texts.select(*keep, words, F.explode(F.when(
        F.size(words) >= shortest, F.sequence(F.lit(0), F.size(words) - shortest))).alias("place"))
    hashes = [
        F.when(F.size(words) - F.col("place") >= len(mask), F.xxhash64(F.lit(mask), *[
            F.get(words, F.col("place") + i) for i, bit in enumerate(mask) if bit == "1"]))
        for mask in masks]
    return places.select(*keep, "place", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def best_overlap(doc: Column, item: Column, shift: Column, window: Column) -> Column:
    """The most words that agree in any ``window`` of the item laid on the document ``shift`` words in."""
    same = F.transform(item, lambda w, i: F.when(
        (i + shift >= 0) & (F.get(doc, i + shift) == w), 1).otherwise(0))
    first = F.aggregate(F.slice(same, F.lit(1), window), F.lit(0), lambda n, x: n + x)
    slide = F.aggregate(
        F.sequence(F.lit(0), F.size(item) - window), F.struct(first.alias("now"), first.alias("best")),
        lambda s, i: F.when(i == 0, s).otherwise(F.struct(
            (s["now"] + F.get(same, i + window - 1) - F.get(same, i - 1)).alias("now"),
            F.greatest(s["best"], s["now"] + F.get(same, i + window - 1) - F.get(same, i - 1)).alias("best"))),
        lambda s: s["best"])
    return F.when(window > 0, slide).otherwise(0)


def overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
             item_text: str = "text", window: int = 20, agree: float = 0.75) -> DataFrame:
    """(text_key, item, shift, same_words) for every text that holds a passage of a benchmark item.

    ``text_key`` is ``xxhash64`` of the text, so copies are compared once. A
    passage counts if ``agree`` of some ``window`` words of the item (all of a
    shorter item) stand in the text at the same distances. None is missed with
    the default ``window`` and ``agree``; a lower ``agree`` may leave no seed
    intact. Items with fewer than ``SHORTEST_CHANGED`` words are found only word for
    word. Null texts and items without words match nothing.
    """
    items = benchmark.select(F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("item_words")).distinct()
    size = F.size("item_words")
    # one more mask for each length of the short items, which are under ten whatever the benchmark
    short = [r["n"] for r in items.where((size > 0) & (size < SHORTEST_CHANGED)).select(size.alias("n")).distinct().collect()]
    item_seeds = seeds(items.where(size >= SHORTEST_CHANGED), list(MASKS), "item_words", "item")
    for n in short:
        item_seeds = item_seeds.unionAll(seeds(items.where(size == n), ["1" * n], "item_words", "item"))
    item_seeds = item_seeds.select("item", "seed", F.col("place").alias("item_place"))
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("doc_text"))
    hashed = texts.select("text_key", word_hashes(F.col("doc_text")).alias("words"))
    hits = kept(
        seeds(hashed, [*MASKS, *["1" * n for n in short]], "words", "text_key")
        .join(broadcast_if_small(item_seeds, MAX_BROADCAST_SEEDS), "seed")
        .select("text_key", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    # only texts with a hit are read on, and copies of one are dropped before it meets its hits
    hit = broadcast_if_small(hits.select("text_key").distinct(), MAX_BROADCAST_TEXTS)
    found = texts.join(hit, "text_key", "left_semi").dropDuplicates(["text_key"]).join(hits, "text_key")
    span = F.least(F.lit(window), F.size("item_words"))
    same = best_overlap(F.col("words"), F.col("item_words"), F.col("shift"), span)
    return (
        found.select("text_key", "item", "shift", word_hashes(F.col("doc_text")).alias("words"))
        .join(items.withColumnRenamed("item", "of"), F.col("item").eqNullSafe(F.col("of")))
        .select("text_key", "item", "shift", same.alias("same_words"), span.alias("span"))
        .where(F.col("same_words") >= F.when(F.col("span") < SHORTEST_CHANGED, F.col("span")).otherwise(
            F.ceil(F.col("span") * agree)))
        .groupBy("text_key", "item").agg(
            F.max(F.struct("same_words", (-F.abs("shift")).alias("near"), "shift")).alias("best"))
        .select("text_key", "item", "best.shift", "best.same_words"))


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                 **options) -> DataFrame:
    """One row for each document and benchmark item found in it: key, item_id, shift, same_words.

    ``shift`` is the word of the document at which the item's first word lies or would lie.
    """
    found = overlaps(docs, benchmark, text, **options)
    rows = docs.select(F.col(key), F.xxhash64(text).alias("text_key"))
    return rows.join(found, "text_key").select(key, F.col("item").alias("item_id"), "shift", "same_words")


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    text_key, = fresh(docs, "text_key")
    found = kept(overlaps(docs, benchmark, text, **options).select(F.col("text_key").alias(text_key)).distinct())
    found = broadcast_if_small(found, MAX_BROADCAST_TEXTS)
    return docs.withColumn(text_key, F.xxhash64(text)).join(found, text_key, "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
