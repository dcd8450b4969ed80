"""Find near-duplicate embeddings by hashing them to points of the E8 lattice.

Each table turns the vectors by its own random projection into groups of eight
coordinates and rounds every group to the nearest point of E8, the densest
packing there: its cells are rounder than cubes, so close vectors share one
more often. Vectors also probe the next-nearest cells. Many unlike vectors share a
cell too, so each one carries the sides of 64 random planes on which it lies.
Pairs that meet and lie on the same side of enough planes are compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import kept
from thermocast.llm.components import components

PLANES = 64


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(x - near)[odd].argmax(1)
    off = (x - near)[odd, worst]
    near[odd, worst] += np.where(off >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: D8, or D8 moved by one half in every coordinate."""
    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def probes(x: np.ndarray, count: int) -> np.ndarray:
    """For each row the ``count`` nearest cells found by stepping across the closest borders, the own cell first."""
    home = nearest_e8(x)
    cells = [home]
    away = x - home
    order = np.argsort(-np.abs(away), axis=1)
    rows = np.arange(len(x))
    pairs = [(a, b) for b in range(1, 8) for a in range(b)]
    for a, b in sorted(pairs, key=sum)[: count - 1]:
        step = np.zeros_like(x)
        for k in (order[:, a], order[:, b]):
            step[rows, k] = np.where(away[rows, k] >= 0, 1, -1)
        cells.append(home + step)
    return np.stack(cells, 1)


def cell_rows(vectors: np.ndarray, tables: int, width: float, count: int, seed: int) -> np.ndarray:
    """Cell numbers by vector, table and probe; vectors have length 1.

    ``width`` holds for 64 components. Eight coordinates of a shorter vector
    hold more of its length, so cells grow to match.
    """
    width *= (64 / vectors.shape[1]) ** 0.5
    rng = np.random.default_rng(seed)
    out = np.empty((len(vectors), tables, count), np.int64)
    for t in range(tables):
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], max(8, vectors.shape[1]))))[0]
        axes = axes[:, :8] if axes.shape[1] >= 8 else np.pad(axes, ((0, 0), (0, 8 - axes.shape[1])))
        points = (probes(vectors @ axes / width + rng.uniform(0, 2, 8), count) * 2).astype(np.int64)
        mixed = np.full(points.shape[:2], t, np.int64)
        for k in range(8):
            mixed = (mixed ^ points[:, :, k]) * np.int64(0x100000001B3) + np.int64(k + 1)
        out[:, t] = mixed
    return out


def plane_sides(vectors: np.ndarray, seed: int) -> np.ndarray:
    """On which side of 64 random planes each vector lies, one bit for each."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], PLANES))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64).ravel()


def most_planes_between(least: float) -> int:
    """How many planes lie between two vectors of cosine ``least``, save for one pair in 100,000."""
    share = math.acos(max(-1.0, min(1.0, least))) / math.pi
    return math.ceil(PLANES * share + 4.5 * math.sqrt(PLANES * share * (1 - share)))


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def close_pairs(pairs: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b, of_a, of_b) whose vectors have a cosine of ``least``, in double precision."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column(2).value_lengths().to_numpy()
            close = np.zeros(batch.num_rows, bool)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x, y = (batch.column(i).take(pa.array(own)).flatten().to_numpy().astype(float).reshape(-1, size)
                        for i in (2, 3))
                x, y = (v / np.abs(v).max(1, keepdims=True) for v in (x, y))
                lengths = np.sqrt((x * x).sum(1) * (y * y).sum(1))
                close[own] = (x * y).sum(1) / lengths >= least
            yield batch.select([0, 1]).filter(pa.array(close))

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def near_pairs(vectors: DataFrame, least: float, tables: int, width: float, count: int, seed: int) -> DataFrame:
    """Links (a, b) between rows of ``vectors`` (node, label, embedding) that meet in a cell and are close."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                x = batch.column(2).take(pa.array(own)).flatten().to_numpy().astype(float).reshape(-1, length)
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                # cells of other labels and lengths get other numbers
                cells = cell_rows(x, tables, width, count, seed) ^ (labels[own] + length)[:, None, None]
                yield pa.RecordBatch.from_pydict({
                    "node": np.repeat(nodes[own], tables * count), "cell": cells.ravel(),
                    "sides": np.repeat(plane_sides(x, seed), tables * count),
                    "home": np.tile(np.arange(count) == 0, len(own) * tables)})

    placed = vectors.select("node", F.xxhash64("label").alias("label"), "embedding").mapInArrow(
        place, "node long, cell long, sides long, home boolean")
    a, b = placed.drop("home").alias("a"), placed.where("home").drop("home").alias("b")
    between = F.bit_count(F.col("a.sides").bitwiseXOR(F.col("b.sides")))
    met = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.node") != F.col("b.node"))
                 & (between <= most_planes_between(least)))
    pairs = met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    pairs = kept(pairs.distinct())
    one, other = (vectors.select(F.col("node").alias(n), F.col("label").alias(f"label_{n}"),
                                 F.col("embedding").alias(f"of_{n}")) for n in "ab")
    same = (F.col("label_a") == F.col("label_b")) & (F.size("of_a") == F.size("of_b"))
    return close_pairs(pairs.join(one, "a").join(other, "b").where(same), least)


def near_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 least: float = 0.93, tables: int = 10, width: float = 0.16, count: int = 8,
                 seed: int = 5) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Rows of one label link from a cosine of ``least`` on. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest key
    reachable by links, and ``kept`` marks the row that has it. Equal vectors
    are hashed once and counted. A null label, a null or zero vector and one
    with null or non-finite components link with nothing. A pair that shares
    no cell in any table is missed; pairs found are exact.
    """
    node = F.when(F.col(label).isNotNull() & usable(F.col(embedding)), F.xxhash64(label, embedding))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(embedding).alias("embedding"),
                          node.alias("node"))
    distinct = kept(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")))
    pairs = kept(near_pairs(distinct, least, tables, width, count, seed))
    copies = distinct.select("node", "copies")
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = both.join(copies, both["b"] == copies["node"]).groupBy("a").agg(F.sum("copies").alias("links"))
    nodes = (copies.join(links, copies["node"] == links["a"], "left").join(components(pairs), "node", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    grouped = rows.select("key", "node").join(nodes, "node", "left")
    smallest = grouped.where("node is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    first = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("smallest"))
    return grouped.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        first.alias("component_id"), F.col("key").eqNullSafe(first).alias("kept"))
