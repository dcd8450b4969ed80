"""Score texts for toxicity with subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelling that was never
seen still shares most of its vectors with the word it hides. The vectors of a
passage are averaged and go through a linear softmax; a text is as toxic as
its worst passage, which keeps a few words from drowning in a long document.
Vectors and softmax are trained together, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, without

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
PASSAGE_WORDS = 8
#: Texts are cut into arrays of about this many characters at a time.
CHUNK_CHARS = 500_000
#: Training counts about this many n-grams at a time.
RUN_NGRAMS = 500_000


@dataclass
class Bags:
    """n-gram buckets of consecutive passages: where each passage begins, and its text's number."""

    buckets: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def is_gap(codes: np.ndarray) -> np.ndarray:
    """Which code points of lower-cased text are neither letters nor digits."""
    return (codes < 48) | ((codes > 57) & (codes < 97)) | ((codes > 122) & (codes < 192)) | (
        (codes >= 0x2000) & (codes < 0x2070))


def bags_of(texts: list[str]) -> Bags:
    """The n-grams of every passage of every text; texts without letters or digits have none."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    gap = is_gap(codes)
    codes[gap] = 1  # the border of a word counts as a character of its first and last n-grams
    begins = ~gap
    begins[1:] &= gap[:-1]
    word = np.cumsum(begins)  # from 1
    first = np.searchsorted(text_of[begins], np.arange(len(texts)))
    place = word - 1 - first[text_of]
    passage = np.cumsum(begins & (place % PASSAGE_WORDS == 0))  # from 1, never shared by two texts
    buckets, owners = [], []
    rolled, inner = codes.copy(), np.zeros(len(codes), bool)
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B1) + codes[n - 1:]
        inner = inner[:-1] | gap[n - 2: n - 2 + len(rolled)] if n > 2 else inner[:-1]
        if n in SIZES:
            at = np.flatnonzero(~inner)
            mixed = (rolled[at] ^ (rolled[at] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * n)
            buckets.append((mixed >> np.uint64(64 - 17)).astype(np.int32))
            owners.append(passage[at + 1].astype(np.int32))
    order = np.argsort(np.concatenate(owners), kind="stable")
    owner = np.concatenate(owners)[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    text_of_passage = text_of[begins & (place % PASSAGE_WORDS == 0)]
    return Bags(np.concatenate(buckets)[order], starts, text_of_passage[owner[starts] - 1])


def parts(text: str) -> Iterator[str]:
    """A long text in runs of about ``CHUNK_CHARS`` characters, cut where a passage begins."""
    text, start = text.lower(), 0
    while len(text) - start > CHUNK_CHARS:
        gap = is_gap(np.frombuffer(text[start: start + CHUNK_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32))
        begins = np.flatnonzero(~gap & np.append(True, gap[:-1]))[::PASSAGE_WORDS]
        end = start + (int(begins[-1]) if len(begins) > 1 else CHUNK_CHARS)
        yield text[start:end]
        start = end
    yield text[start:]


def chunks(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts and parts of long ones that together hold about ``CHUNK_CHARS`` characters, and whose they are."""
    owners, held, size = [], [], 0
    for i, text in enumerate(texts):
        for part in parts(text) if len(text) > CHUNK_CHARS else [text]:
            owners.append(i)
            held.append(part)
            size += len(part)
            if size >= CHUNK_CHARS:
                yield np.array(owners), held
                owners, held, size = [], [], 0
    if held:
        yield np.array(owners), held


@dataclass
class Model:
    """What scoring needs of the trained vectors: how far each bucket pulls towards toxic."""

    pull: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has only the bias."""
        worst = np.full(len(texts), -np.inf)
        for owners, held in chunks(texts):
            bags = bags_of(held)
            if len(bags.starts):
                sizes = np.diff(bags.starts, append=len(bags.buckets))
                means = np.add.reduceat(self.pull[bags.buckets], bags.starts) / sizes
                np.maximum.at(worst, owners[bags.texts], means)
        logits = np.where(np.isfinite(worst), worst, 0.0) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def train(texts: list[str], toxic: np.ndarray, weights: np.ndarray, dims: int = 8, steps: int = 150,
          rate: float = 0.05, decay: float = 1e-6, seed: int = 3) -> Model:
    """Fit vectors and softmax by Adam on all texts at once, the worst passage standing for its text.

    The gradient of a bucket's vector is the same softmax column scaled by how
    much the bucket errs, so one count over the n-grams serves all dimensions.
    """
    if len(set(toxic.tolist())) < 2:  # nothing to tell apart
        return Model(np.zeros(BUCKETS, np.float32), 20.0 if len(toxic) and toxic[0] else -20.0)
    bags = [(owners, bags_of(held)) for owners, held in chunks(texts)]
    offsets = np.cumsum([0, *[len(b.buckets) for _, b in bags]])
    buckets = np.concatenate([b.buckets for _, b in bags])
    starts = np.concatenate([b.starts + o for (_, b), o in zip(bags, offsets, strict=False)])
    owner = np.concatenate([owners[b.texts] for owners, b in bags])
    del bags
    sizes = np.diff(starts, append=len(buckets))
    # passages are worked on in runs, so that no array but the n-grams themselves grows with the sample
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(buckets), RUN_NGRAMS)), len(starts)))
    pieces = [(slice(a, b), slice(starts[a], starts[b] if b < len(starts) else None))
              for a, b in itertools.pairwise(cuts.tolist())]
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    present = owner[firsts]
    y, weight = toxic[present].astype(float), weights[present] / weights[present].sum()

    rng = np.random.default_rng(seed)
    params = {"vectors": rng.normal(0, 0.1, (BUCKETS, dims)), "softmax": rng.normal(0, 0.5, (dims, 2)),
              "bias": np.zeros(2)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    for step in range(1, steps + 1):
        towards = params["softmax"][:, 1] - params["softmax"][:, 0]
        pull = (params["vectors"] @ towards).astype(np.float32)
        means = np.concatenate([
            np.add.reduceat(pull[buckets[n]], starts[p] - starts[p.start]) for p, n in pieces]) / sizes
        worst = np.maximum.reduceat(means, firsts)
        error = weight * (1 / (1 + np.exp(-np.clip(worst + params["bias"][1] - params["bias"][0], -50, 50))) - y)
        # early on every passage near the worst one answers for the text, later only the worst
        near = np.exp((means - np.repeat(worst, np.diff(firsts, append=len(starts)))) * (1 + 10 * step / steps))
        near /= np.repeat(np.add.reduceat(near, firsts), np.diff(firsts, append=len(starts)))
        blame = near * np.repeat(error, np.diff(firsts, append=len(starts))) / sizes
        errs = sum(np.bincount(buckets[n], np.repeat(blame[p], sizes[p]), BUCKETS) for p, n in pieces)
        column = params["vectors"].T @ errs
        grads = {"vectors": np.outer(errs, towards) + decay * params["vectors"],
                 "softmax": np.stack([-column, column], 1), "bias": np.array([-error.sum(), error.sum()])}
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            params[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    pull = params["vectors"] @ (params["softmax"][:, 1] - params["softmax"][:, 0])
    return Model(pull.astype(np.float32), float(params["bias"][1] - params["bias"][0]))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
        most_texts: int = 2000, most_chars: int = 100_000) -> Model:
    """Train on at most ``most_texts`` labelled texts, half of each label where there are enough.

    Texts of more than ``most_chars`` characters are not learned from, which bounds the sample's size.
    They are drawn by a hash of their key, and weighted so that toxic texts
    count as often as among all labels. Null labels, keys and texts are passed over.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        key, F.col(label).cast("int").alias("y")).dropDuplicates([key])
    totals = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    drawn = [known.where(F.col("y") == y).orderBy(F.xxhash64(key), key).limit(most_texts // 2) for y in (0, 1)]
    rows = (
        docs.where(F.length(text) <= most_chars).select(key, F.col(text).alias("t"))
        .join(F.broadcast(drawn[0].unionAll(drawn[1])), key)  # at most most_texts rows
        .groupBy(key).agg(F.min("t").alias("t"), F.min("y").alias("y")).orderBy(key).collect())
    y = np.array([r["y"] for r in rows], int)
    weights = np.array([totals[v] / max(1, (y == v).sum()) for v in y.tolist()])
    return train([r["t"] for r in rows], y, weights)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the text is toxic. Null texts score as empty ones."""
    docs = without(docs, "toxicity")

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.fillna("").tolist()))

    return docs.withColumn("toxicity", score(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
               bound: float = 0.5) -> DataFrame:
    """``docs`` without the texts that a model trained on ``labels`` finds toxic."""
    score, = fresh(docs, "score")
    model = fit(docs, labels, text, key)
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), model)
    return scored.withColumnRenamed("toxicity", score).where(F.col(score) < bound).select("row.*")
