"""Find the languages of texts that may mix several, and the share of each.

Every language has a likelihood for each character n-gram, counted over all
labelled texts. A text is a mixture: each of its words comes from one of a few
languages, and expectation-maximisation finds the shares that make the words
likeliest. Languages join a text's mixture one at a time, as long as each raises
the likelihood by more than the penalty for one more share.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, without

BUCKETS = 1 << 16
#: Added to every count, so that no n-gram is impossible in a language.
SMOOTHING = 0.5
#: Texts are worked on in runs of about this many characters, also within one long text.
RUN_CHARS = 500_000
#: A long text is cut at a blank if there is one within this many characters.
WORD_CHARS = 1000
#: Steps of expectation-maximisation after a language has joined.
STEPS = 12
#: A language must raise the log-likelihood by this many times half the log of the number of words.
PENALTY = 4.0

#: Words of some texts: the likelihood of each in every language, up to a factor, and its text's number.
Words = tuple[np.ndarray, np.ndarray]


@cache
def _kinds() -> np.ndarray:
    """For every code point 2 if it is a letter, 1 if it is a mark that goes with letters, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.int8)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram around each letter as a bucket, where each word begins, and each word's text.

    An n-gram is a letter of a word with its neighbours; the border of a word is one too.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _kinds()[codes] > 0
    codes = np.where(inside, codes, 1).astype(np.uint64)
    at = np.flatnonzero(inside)
    key = (codes[at - 1] * np.uint64(0x9E3779B97F4A7C15) ^ codes[at] * np.uint64(0xC2B2AE3D27D4EB4F)
           ^ codes[np.minimum(at + 1, len(codes) - 1)] * np.uint64(0x165667B19E3779F9))
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    starts = np.flatnonzero(~inside[at - 1])
    text = np.searchsorted(np.cumsum([len(t) for t in lowered]), at[starts], "right")
    return (key >> np.uint64(48)).astype(np.int64), starts, text


def parts(text: str) -> Iterator[str]:
    """A long text in runs, cut between words."""
    start = 0
    while start < len(text):
        end = start + RUN_CHARS
        blank = text.find(" ", end, end + WORD_CHARS)
        end = blank if blank >= 0 else end
        yield text[start:end]
        start = end


def runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts that together hold about ``RUN_CHARS`` characters; longer texts stand alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > RUN_CHARS:
            yield start, i
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, len(texts)


@dataclass
class LanguageModel:
    """Log-likelihoods of n-gram buckets, a column for each language."""

    languages: list[str]
    likelihoods: np.ndarray

    def words(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of ``texts``, and each text's log-likelihood in every single language."""
        buckets, starts, text = ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if not len(starts):
            return (np.zeros((0, len(self.languages)), np.float32), text), total
        of_word = np.add.reduceat(self.likelihoods[buckets], starts, axis=0)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        total[text[first]] = np.add.reduceat(of_word, first, axis=0, dtype=np.float64)
        return (np.exp(of_word - of_word.max(axis=1, keepdims=True)), text), total

    def shares(self, texts: list[str]) -> np.ndarray:
        """Each language's share of the words of each text; none where a text has no letter."""
        found = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return found
        for start, end in runs(texts):
            if end - start > 1 or len(texts[start]) <= RUN_CHARS:
                words, total = self.words(texts[start:end])
                lettered = np.bincount(words[1], minlength=end - start)
                found[start:end] = mixture_shares(lambda w=words: iter([w]), total, lettered)
            else:  # read again for every step, so that memory stays small
                text = texts[start]
                sizes = [(len(w[1]), t) for w, t in map(self.words, ([p] for p in parts(text)))]
                found[start] = mixture_shares(
                    lambda t=text: (self.words([p])[0] for p in parts(t)),
                    sum(t for _, t in sizes), np.array([sum(n for n, _ in sizes)]))[0]
        return found


def pull(words: Iterator[Words], shares: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in ``of`` under its shares, and its slope towards every language."""
    value, slope = np.zeros(len(shares)), np.zeros(shares.shape)
    for p, text in words:
        if not of.all():
            kept = of[text]
            p, text = p[kept], text[kept]
        if not len(text):
            continue
        likely = np.maximum((p * shares.astype(np.float32)[text]).sum(axis=1), np.float32(1e-30))
        first = np.flatnonzero(np.diff(text, prepend=-1))
        value[text[first]] += np.add.reduceat(np.log(likely), first, dtype=np.float64)
        slope[text[first]] += np.add.reduceat(p / likely[:, None], first, axis=0, dtype=np.float64)
    return value, slope


def mixture_shares(words: Callable[[], Iterator[Words]], single: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text, given its likelihood in ``single`` ones and its number of words.

    The log-likelihood is concave in the shares, so a language whose slope does
    not reach the penalty can't earn its place, and no language is tried after it.
    """
    shares = np.eye(single.shape[1])[single.argmax(axis=1)] * (sizes > 0)[:, None]
    penalty = PENALTY * np.log(np.maximum(sizes, 2)) / 2
    active = sizes > 0
    for _ in range(single.shape[1] - 1):
        value, slope = pull(words(), shares, active)
        slope = np.where(shares > 0, -np.inf, slope - sizes[:, None])
        newest = slope.argmax(axis=1)
        active = active & (slope.max(axis=1) > penalty)
        if not active.any():
            break
        trial = 0.9 * shares + 0.1 * np.eye(shares.shape[1])[newest]
        for _ in range(STEPS):
            trial = trial * pull(words(), trial, active)[1] / np.maximum(sizes, 1)[:, None]
        active = active & (pull(words(), trial, active)[0] - value > penalty)
        shares[active] = trial[active]
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the n-grams of all texts with a language. Null texts and null languages are passed over.

    The model has ``BUCKETS`` numbers for each language, whatever the number of texts.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch.column(0).unique():
                texts = batch.column(1).filter(pa.compute.equal(batch.column(0), name)).to_pylist()
                total = totals.setdefault(name.as_py(), np.zeros(BUCKETS, np.int64))
                for start, end in runs(texts):
                    for piece in parts(texts[start]) if end == start + 1 else [texts[start:end]]:
                        total += np.bincount(ngrams([piece] if isinstance(piece, str) else piece)[0], minlength=BUCKETS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    counts = known.select(F.col(language).cast("string"), text).mapInArrow(count, "lang string, bucket long, n long")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[counts["bucket"], counts["lang"].map({name: i for i, name in enumerate(languages)}).astype(int)] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``languages``: (share, lang) of each language found, the largest share first.

    Null texts and texts without a letter have none; neither has any text if
    the model has learned no language.
    """
    docs = without(docs, "languages")

    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.shares(texts.fillna("").tolist())), dtype=object)

    found, = fresh(docs, "shares")
    names = F.array(*[F.lit(name) for name in model.languages]).cast("array<string>")
    each = F.zip_with(found, names, lambda s, name: F.struct(s.alias("share"), name.alias("lang")))
    return docs.withColumn(found, shares(text)).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.sort_array(F.filter(each, lambda e: e["share"] > 0), asc=False).alias("languages"))
