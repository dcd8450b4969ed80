"""Group documents whose word n-gram sets have a high Jaccard similarity, exactly.

Sets keep their n-grams in one common random order. Two similar sets must
share at least one n-gram among the first few of each, their prefixes, and
with every n-gram by which both prefixes are lengthened they must share one
more. Each set picks its own length: where a prefix holds n-grams that very
many sets share, it is lengthened until the shared ones needed outnumber them,
so at least one less common n-gram has to match, and candidates come from
those alone.

Sets made almost wholly of common n-grams (many near copies of one text) can't
be told apart that way. They are only linked to one leader for each n-gram,
never to each other. Candidates that hang together form a family, every member
of which is sent to its family once and compared there with exact counts, block
by block. So no step lists all pairs of a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, kept
from thermocast.llm.components import components
from thermocast.llm.word_hashes import hash_runs, hash_words, runs
from thermocast.operators.joins import broadcast_if_small

#: An n-gram is common if more distinct sets than this hold it in their prefixes.
COMMON = 64
#: The most n-grams that a prefix asks to be shared.
LONGEST = 16
#: Sets of one family compared in one task at a time.
BLOCK = 1000
#: N-grams held by up to this many sets of a block are counted pair by pair.
FEW = 24
MAX_BROADCAST_SETS = 2_000_000
BATCH_ROWS = 500


def least_shared(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many of a set's n n-grams any similar set holds."""
    return -(-n * percent // 100)


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes; none for texts without words."""
    for start, end, data, offsets in runs(texts):
        hashes, first, _ = hash_words(data, offsets)
        for i in range(end - start):
            own = hashes[first[i]: first[i + 1]]
            yield np.unique(hash_runs(own, words)) if len(own) else own


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, since sets take more room than their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def set_number(ngrams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "big", signed=True)


def read_sets(docs: DataFrame, text: str, key: str, words: int, percent: int) -> DataFrame:
    """(key, set_id, n, prefix) of every document; the prefix is as long as any choice needs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids, sizes, prefixes = [], [], []
            for ngrams in ngram_sets(batch.column(1), words):
                n = len(ngrams)
                ids.append(set_number(ngrams))
                sizes.append(n)
                prefixes.append(ngrams[: n - least_shared(n, percent) + LONGEST].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64()))], ["key", "set_id", "n", "prefix"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(read, f"key {kind}, set_id long, n long, prefix array<long>")


def first_rows(sets: DataFrame) -> DataFrame:
    """One row of each set; only the numbers of sets that have several rows are sent around to find it."""
    repeated = kept(sets.groupBy("set_id").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
                    .where("rows > 1").select("set_id", "first"))
    return sets.join(broadcast_if_small(repeated, MAX_BROADCAST_SETS), "set_id", "left").where(
        "first is null or row = first").select("set_id", "n", "prefix")


def choose_prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """For each set its prefix length and the n-grams that find its candidates.

    ``shared`` has one row for each set: the place, n-gram and count of those
    in its prefix that other sets hold too. ``asks`` n-grams must be shared in
    the prefix and ``needs`` of them less common ones. Of the lengths at which
    ``needs`` is positive, the cheapest is chosen: reading the lists of its
    n-grams, plus checking the candidates that can share enough of them.
    """

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for set_id, n, places, ngrams, counts in zip(
                    frame["set_id"], frame["n"], frame["places"], frame["ngrams"], frame["counts"], strict=True):
                least = int(least_shared(n, percent))
                order = np.argsort(places)
                places, ngrams, counts = places[order], ngrams[order], counts[order]
                common = counts > COMMON
                asks = np.arange(1, min(LONGEST, least) + 1)
                ends = np.searchsorted(places, n - least + asks)
                needs = asks - np.concatenate([[0], np.cumsum(common)])[ends]
                reads = np.concatenate([[0], np.cumsum(np.where(common, 0, counts - 1))])[ends]
                cost = np.where(needs > 0, reads * (1 + 20 / np.maximum(needs, 1)), np.inf)
                best = int(cost.argmin()) if np.isfinite(cost).any() else len(asks) - 1
                used = common[: ends[best]]
                # small sets can ask for fewer than others do, so they always keep their common n-grams too
                loose = needs[best] <= 0 or n < 2 * LONGEST
                rows.append((set_id, n, asks[best], needs[best], ngrams[: ends[best]][~used],
                             ngrams[common] if loose else ngrams[:0]))
            yield pd.DataFrame(rows, columns=["set_id", "n", "asks", "needs", "rare", "common"])

    return shared.mapInPandas(
        choose, "set_id long, n long, asks int, needs int, rare array<long>, common array<long>")


def candidate_links(prefixes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join every two similar sets, directly or through others."""
    rare = prefixes.select("set_id", "n", "asks", "needs", F.explode("rare").alias("ngram"))
    a, b = rare.alias("a"), rare.alias("b")
    needs = F.when(F.col("a.asks") < F.col("b.asks"), F.col("a.needs")).when(
        F.col("a.asks") > F.col("b.asks"), F.col("b.needs")).otherwise(F.greatest("a.needs", "b.needs"))
    pairs = (
        a.join(b, (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.set_id") < F.col("b.set_id"))
               & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent))
        .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.max(needs).alias("needs")).where("shared >= needs").select("a", "b"))
    common = prefixes.select("set_id", F.explode("common").alias("ngram"))
    leaders = common.groupBy("ngram").agg(F.min("set_id").alias("b"))
    stars = common.join(leaders, "ngram").select(F.col("set_id").alias("a"), "b").where("a != b").distinct()
    return pairs.unionAll(stars)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of ``sets`` share.

    N-grams that few sets hold are counted pair by pair, the others as columns
    of a matrix; those of one set alone are left out.
    """
    k = len(sets)
    owner = np.repeat(np.arange(k), [len(s) for s in sets])
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams, kind="stable")
    ngrams, owner = ngrams[order], owner[order]
    starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
    held = np.diff(starts, append=len(ngrams))
    counts = np.repeat(held, held)
    shared = np.zeros(k * k, np.int64)
    few = (counts > 1) & (counts <= FEW)
    some, of = ngrams[few], owner[few]
    for apart in range(1, FEW):
        same = some[apart:] == some[:-apart]
        if not same.any():
            break
        shared += np.bincount(of[:-apart][same] * k + of[apart:][same], minlength=k * k)
    shared = shared.reshape(k, k)
    shared += shared.T
    many, of = counts > FEW, owner
    column = np.cumsum(np.append(True, ngrams[many][1:] != ngrams[many][:-1])) - 1 if many.any() else np.zeros(0, int)
    of = of[many]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((k, 4096), np.float32)
        holds[of[a:b], column[a:b] - start] = 1
        shared += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def similar_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two of ``sets`` are similar, by exact counts."""
    shared, sizes = shared_counts(sets), np.array([len(s) for s in sets])
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def spanning_links(ids: np.ndarray, similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node with the smallest node that it reaches through ``similar``, a symmetric matrix."""
    lowest = ids.copy()
    while True:
        after = np.where(similar, lowest[None, :], lowest[:, None]).min(1)
        if (after == lowest).all():
            return ids[lowest != ids], lowest[lowest != ids]
        lowest = after


def comparison_groups(families: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(set_id, family, part, rows): the groups within which each set meets all that may be similar.

    A family that fits one block is one group. A larger one is cut into size
    classes so wide that similar sets lie in the same or in adjoining classes;
    each set joins the group of its own class and that of the class below.
    """
    width = math.log(100 / percent) + 1e-9
    level = F.floor(F.log("n") / width).cast("int")
    rows = families.groupBy("family").agg(F.count("*").alias("in_family"))
    placed = families.join(sizes, "set_id").join(rows, "family").select(
        "set_id", "family", F.explode(F.when(F.col("in_family") <= BLOCK, F.array(F.lit(-1))).otherwise(
            F.array(level, level - 1))).alias("part"))
    counts = placed.groupBy("family", "part").agg(F.count("*").alias("rows")).where("rows > 1")
    return placed.join(counts, ["family", "part"]).select("set_id", "family", "part", "rows")


def similar_sets(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each family; members are (family, part, rows, set_id, ngrams)."""
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    # a block meets every block once: the row goes to its own number paired with each
    spread = members.select("family", "part", "set_id", "ngrams", own.alias("own"), F.explode(
        F.sequence(F.lit(0), blocks - 1)).alias("other"))
    spread = spread.select("family", "part", "set_id", "ngrams", "own", F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in table.column("ngrams").to_pylist()]
        if len(ids) == 2:
            both = len(np.intersect1d(*sets, assume_unique=True))
            linked = 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
            a, b = (ids[:1], ids[1:]) if linked else (ids[:0], ids[:0])
        else:
            a, b = spanning_links(ids, similar_in_block(sets, percent))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return spread.groupBy("family", "part", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Documents link when ``percent`` of the union of their n-gram sets is
    shared; ``component_id`` is the smallest key reachable by links. A text
    with fewer words than an n-gram counts as one whole sequence. Texts that are null
    or have no words link with nothing. Null keys are never the smallest.
    """
    sets = kept(read_sets(docs, text, key, words, percent).withColumn("row", F.monotonically_increasing_id()))
    postings = first_rows(sets.where("n > 0")).select("set_id", "n", F.posexplode("prefix").alias("place", "ngram"))
    # n-grams make up most of the work on disk, so they are dealt out once only
    counted = postings.withColumn("sets", F.count("*").over(Window.partitionBy("ngram")))
    shared = counted.where("sets > 1").groupBy("set_id", "n").agg(
        F.collect_list(F.struct("place", "ngram", "sets")).alias("held"))
    shared = shared.select("set_id", "n", F.col("held.place").alias("places"), F.col("held.ngram").alias("ngrams"),
                           F.col("held.sets").alias("counts"))
    prefixes = kept(choose_prefixes(shared, percent))
    families = kept(components(candidate_links(prefixes, percent)).withColumnsRenamed(
        {"node": "set_id", "component": "family"}))
    groups = kept(comparison_groups(families, prefixes.select("set_id", "n"), percent))
    wanted = broadcast_if_small(groups.select("set_id").distinct(), MAX_BROADCAST_SETS)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            rows = [(set_number(s), s.tobytes()) for s in ngram_sets(batch.column(0), words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                ["set_id", "ngrams"])

    members = (docs.select(text).mapInArrow(contents, "set_id long, ngrams binary")
               .join(wanted, "set_id").dropDuplicates(["set_id"])
               .join(broadcast_if_small(groups, MAX_BROADCAST_SETS), "set_id"))
    linked = components(similar_sets(members, percent)).withColumnRenamed("node", "set_id")
    grouped = sets.drop("prefix", "row").join(linked, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("key").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component_id"))


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one row of each group of similar texts.

    Of copies of the text that stays, the row with the smallest key does.
    Texts without words are never similar, so all of them stay. Groups are
    found by text, so null and repeated keys do no harm.
    """
    text_key, whole = fresh(docs, "text_key", "whole_row")
    marked = docs.withColumn(text_key, F.xxhash64(text))
    groups = similar_documents(marked.select(text_key, text), text, text_key, **options)
    stay = groups.groupBy(text_key).agg(
        F.count("*").alias("rows"), F.min("n_shingles").alias("n"), F.min("component_id").alias("component"))
    stay = kept(stay.where((F.col(text_key) == F.col("component")) | (F.col("n") == 0)).select(
        text_key, ((F.col("rows") == 1) | (F.col("n") == 0)).alias("all_rows")))
    alone, copied = (broadcast_if_small(stay.where(c).select(text_key), MAX_BROADCAST_SETS)
                     for c in ("all_rows", "not all_rows"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    firsts = (marked.join(copied, text_key).groupBy(text_key)
              .agg(F.min_by(F.struct(*columns), F.struct(F.col(key).isNull(), F.col(key))).alias(whole)))
    return marked.join(alone, text_key).select(*columns).unionAll(firsts.select(f"{whole}.*"))
