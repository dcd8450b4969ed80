"""Find long passages that stand word for word in several documents.

This is a sparse suffix array. Places are chosen by content: of every few words
in a row those with the smallest hash, so copies of a passage choose the same
places. Only places that several documents hold are read on, and every
suffix that begins shortly before one is retained.

The suffixes are sorted across the cluster, and each is compared with its
neighbours. Their order is that of a hash of their first words, as many as a passage has at
least: suffixes that share so many stand side by side, whatever other documents
hold only a part of them. A match is then extended left and right for as long
as the suffixes beside it in the document match too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.columns import kept, stored
from thermocast.llm.word_hashes import hash_runs, hash_words, mix, runs
from thermocast.operators.joins import broadcast_if_small

#: Words hashed to choose a place, and how many of these runs a window chooses from.
CHOOSER = 8
WINDOW = 32
MAX_BROADCAST_PLACES = 4_000_000


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The smallest of every ``WINDOW`` hashes in a row."""
    width = 1
    while width < WINDOW:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return hashes


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` words in a row, each made of two that cover it."""
    width = 1
    while 2 * width <= length:
        words = mix(mix(words[:-width]) + words[width:])
        width *= 2
    rest = length - width
    return mix(mix(words[:-rest]) + words[rest:]) if rest else words


def places(texts: pa.Array, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each long enough text its number, where windows of a new place begin, these places, and all word hashes."""
    for start, end, data, offsets in runs(texts):
        words, first, _ = hash_words(data, offsets)
        for i in np.flatnonzero(np.diff(first) >= least):
            own = words[first[i]: first[i + 1]]
            place = smallest(hash_runs(own, CHOOSER))[: len(own) - least + 1]
            at = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            yield start + int(i), at, place[at], own


def matching_suffixes(suffixes: DataFrame) -> DataFrame:
    """(doc, start) of the suffixes (doc, start, window) that agree with another document's on their first words.

    They are sorted by window and document, in ranges of equal size, so a
    window that very many documents hold is spread over many tasks. Suffixes at
    the edge of a batch may have neighbours elsewhere; these few are settled together.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            window, doc, start = (c.to_numpy() for c in batch.columns)
            first = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
            last = np.append(first[1:], len(window)) - 1
            several = doc[first] != doc[last]
            edge = np.zeros(len(first), bool)
            edge[[0, -1]] = True
            size = last - first + 1
            used = np.repeat(several | edge, size)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[used]), pa.array(start[used]), pa.array(np.repeat(several, size)[used]),
                pa.array(window[used], mask=~np.repeat(edge, size)[used])], ["doc", "start", "matched", "edge"])

    ordered = suffixes.select("window", "doc", "start").repartitionByRange("window", "doc").sortWithinPartitions(
        "window", "doc")
    found = stored(ordered.mapInArrow(compare, "doc long, start int, matched boolean, edge long"), "suffixes")
    edges = found.where("edge is not null").groupBy("edge").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
    settled = found.where("not matched").join(edges.where("low < high"), "edge", "left_semi")
    return found.where("matched").select("doc", "start").unionAll(settled.select("doc", "start"))


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = 51) -> DataFrame:
    """(key, start_word, end_word) of every passage that another document holds too.

    Passages have ``least`` words or more and don't overlap; the end is
    exclusive. ASCII letters match in either case. Texts that are null or shorter
    have none. Keys are whole numbers; rows with one key count as one document,
    and rows with a null key are left out.
    """
    if least < CHOOSER + WINDOW:
        raise ValueError(f"passages of under {CHOOSER + WINDOW} words may hold no chosen place")
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def choose(contents: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                pending, size = [], 0
                for i, at, place, words in places(batch.column(1), least):
                    windows = hash_windows(words, least) if contents else words[:0]
                    pending.append((np.full(len(at), ids[i]), place, at, np.diff(at, append=len(windows)), windows))
                    size += len(windows) if contents else len(at)
                    if size >= 200_000:
                        yield pack(pending, contents)
                        pending, size = [], 0
                if pending:
                    yield pack(pending, contents)
        return run

    def pack(pending: list, contents: bool) -> pa.RecordBatch:
        ids, place, at, counts, windows = (np.concatenate(x) for x in zip(*pending, strict=True))
        columns = {"place": pa.array(place.view(np.int64)), "doc": pa.array(ids, pa.int64())}
        if contents:
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            columns |= {"at": pa.array(at.astype(np.int32)),
                        "windows": pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows.view(np.int64)))}
        return pa.RecordBatch.from_pydict(columns)

    def in_several(found: DataFrame, name: str) -> DataFrame:
        return (found.groupBy(name).agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                .where("low < high").select(name))

    shared = in_several(rows.mapInArrow(choose(False), "place long, doc long"), "place")
    filed = kept(rows.mapInArrow(choose(True), "place long, doc long, at int, windows array<long>")
                 .join(broadcast_if_small(kept(shared), MAX_BROADCAST_PLACES), "place", "left_semi")
                 .select("doc", "at", "windows"))
    windows = filed.select("doc", "at", F.posexplode("windows").alias("nth", "window")).select(
        "doc", (F.col("at") + F.col("nth")).alias("start"), "window")
    starts = matching_suffixes(windows)

    # a passage ends where the next repeated window begins beyond the last one's end
    order = Window.partitionBy("doc").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > least, F.lit(True))
    passages = starts.select("doc", "start", apart.alias("apart")).select(
        "doc", "start", F.sum(F.col("apart").cast("int")).over(order).alias("passage"))
    return passages.groupBy("doc", "passage").agg(
        F.min("start").alias("start_word"), (F.max("start") + least).alias("end_word")).select(
        F.col("doc").alias(key), "start_word", "end_word")
