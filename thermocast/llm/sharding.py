"""Split a corpus into shards of near-equal bytes, equal texts together.

Texts are the atomic groups: their hash places them in one of a fixed number
of cells, and a shard is a contiguous run of cells. The largest shard is made
as small as the order of the cells allows: a binary search over capacities
checks each one greedily, and the cells are cut at the smallest that fits.

The cells are few whatever the corpus holds (``cells_per_shard`` for each
shard), so the search reads a bounded table. Documents are read three times,
only to hash and measure them; nothing but the final numbering shuffles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, kept, without

RECORD_OVERHEAD = 16


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus a fixed overhead; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def smallest_capacity(ends: Column, shards: Column, most_cells: int) -> Column:
    """Cut positions of the smallest capacity at which ``shards`` runs hold every cell.

    ``ends`` holds the running total of the cell sizes, from 0. The result has
    one entry for each shard: how many cells it and its predecessors take.
    """
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(most_cells.bit_length()))])
    cells = F.size(ends) - 1
    total = F.element_at(ends, -1)
    largest = F.aggregate(
        F.sequence(F.lit(1), cells), F.lit(0).cast("long"),
        lambda most, i: F.greatest(most, F.get(ends, i) - F.get(ends, i - 1)))

    def reach(start: Column, capacity: Column) -> Column:
        """The furthest cell that a shard beginning at ``start`` can hold."""
        return F.aggregate(steps, start, lambda at, step: F.when(
            (at + step <= cells) & (F.get(ends, at + step) - F.get(ends, start) <= capacity),
            at + step).otherwise(at))

    def fits(capacity: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), shards), F.lit(0), lambda at, _: reach(at, capacity)) == cells

    mean = F.ceil(total / shards)
    bounds = F.struct(F.greatest(mean, largest).alias("low"), (mean + largest).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.floor((b["low"] + b["high"]) / 2).cast("long")
        return F.when(b["low"] >= b["high"], b).when(
            fits(middle), F.struct(b["low"].alias("low"), middle.alias("high"))
        ).otherwise(F.struct((middle + 1).alias("low"), b["high"].alias("high")))

    capacity = F.aggregate(F.sequence(F.lit(1), F.lit(62)), bounds, halve, lambda b: b["high"])
    # a later shard always keeps a cell of its own, so none is empty while cells last
    cut = F.aggregate(
        F.sequence(F.lit(1), shards),
        F.struct(capacity.alias("capacity"), F.array(F.lit(0)).alias("cuts")),
        lambda s, i: F.struct(s["capacity"].alias("capacity"), F.concat(s["cuts"], F.array(F.greatest(
            F.element_at(s["cuts"], -1),
            F.least(reach(F.element_at(s["cuts"], -1), s["capacity"]), cells - shards + i)))).alias("cuts")),
        lambda s: s["cuts"])
    return F.slice(cut, F.lit(2), shards)


def cell_shards(cells: DataFrame, shards: int, most_cells: int) -> DataFrame:
    """``cells`` (cell, bytes) with the shard of each.

    A cell above the even share of what is left fills a shard of its own, so
    that one huge group of copies does not leave other shards empty.
    """
    heavy_first = Window.orderBy(F.desc("bytes"), "cell")
    ranked = cells.select(
        "cell", "bytes", F.row_number().over(heavy_first).alias("place"),
        F.sum("bytes").over(heavy_first.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))
    own = (F.col("place") < shards) & (
        F.col("bytes") * (F.lit(shards + 1) - F.col("place")) > F.col("total") - F.coalesce("before", F.lit(0)))
    ranked = ranked.select("cell", "bytes", "place", own.alias("own"))
    in_order = Window.partitionBy("own").orderBy("cell")
    ranked = ranked.select("*", F.row_number().over(in_order).alias("at"), F.sum("bytes").over(in_order).alias("end"))
    cuts = (
        ranked.agg(
            F.count_if("own").cast("int").alias("alone"),
            F.sort_array(F.collect_list(F.when(~F.col("own"), F.col("end")))).alias("ends"))
        .select("alone", F.concat(F.array(F.lit(0).cast("long")), "ends").alias("ends"))
        .select(F.struct("alone", smallest_capacity(F.col("ends"), F.lit(shards) - F.col("alone"), most_cells)
                         .alias("cuts")).alias("plan")))
    return (
        ranked.withColumn("plan", cuts.scalar())
        .select("cell", F.when(F.col("own"), F.col("place") - 1).otherwise(
            F.col("plan.alone") + F.size(F.filter("plan.cuts", lambda c: c < F.col("at")))).cast("int").alias("shard")))


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id",
                   cells_per_shard: int = 1024) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Equal texts share a shard, null texts among them; an empty table gives an
    empty result. Null and repeated keys are numbered like any others. Columns
    of ``docs`` named shard or slot are replaced.
    """
    docs = without(docs, "shard", "slot")
    size, cell, lane, first = fresh(docs, "size", "cell", "lane", "first")
    most = shards * cells_per_shard
    marked = docs.withColumns({
        size: stored_size(F.col(text)),
        cell: F.pmod(F.xxhash64(text), F.lit(most)).cast("int"),
        lane: F.pmod(F.xxhash64(key, text), F.lit(cells_per_shard)).cast("int")})
    totals = marked.groupBy(F.col(cell).alias("cell")).agg(F.sum(size).alias("bytes"))
    # both tables below have at most `most` rows, so they can be sent to every executor
    placed = F.broadcast(kept(cell_shards(totals, shards, most)).withColumnRenamed("cell", cell))
    marked = marked.join(placed, cell)
    lanes = marked.groupBy("shard", lane).agg(F.count("*").alias("rows"))
    ahead = Window.partitionBy("shard").orderBy(lane).rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("shard", lane, F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias(first))
    in_lane = Window.partitionBy("shard", lane).orderBy(F.col(key), F.xxhash64(text))
    return (
        marked.withColumn("slot", F.row_number().over(in_lane))
        .join(F.broadcast(lanes), ["shard", lane])
        .select(*[F.col(f"`{c}`") for c in docs.columns], "shard",
                (F.col("slot") - 1 + F.col(first)).cast("long").alias("slot")))
