"""Align the tokens of two tokenizers over the same bytes, and count which ids go together.

A byte-level tokenizer (A) and a sentence-piece tokenizer (B) split one text at
different places. Byte offsets where tokens of both end cut them into groups;
every A token of a group is linked to every B token of it.

Very long texts are read in pieces by many tasks. What a task knows of its
piece is a ``Fragment``: tokens before the first shared boundary, closed groups,
and tokens after the last shared boundary. ``join`` is associative, so fragments
are composed as a tree, a few neighbours at a time, whatever their number.

Null and empty texts, and texts that a tokenizer does not give back byte for
byte, have no tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.llm.columns import fresh, stored, without
from thermocast.session import small_batches

#: How the byte-level vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more characters than this are read in pieces of about this length.
PIECE_CHARS = 1 << 16
#: Neighbouring fragments that one task joins at a time.
FAN_IN = 8
#: Work is done in runs of about this many characters or tokens.
RUN_SIZE = 200_000
#: Groups with more links than this count equal ids once, with their number.
WIDE_GROUP = 4096
#: Id pairs of the most documents, up to this many, go to every task; the others are joined.
MAX_COMMON_PAIRS = 1_000_000
#: An id pair is one number: A's id, then B's in this many bits.
ID_BITS = 20
_ID_MASK = (1 << ID_BITS) - 1

TOKENS = pa.list_(pa.int32())


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, built from the contents of their files."""

    def __init__(self, byte_bpe: bytes, piece_bpe: bytes) -> None:
        byte_of, contents = _byte_of_character(), json.loads(byte_bpe)
        special = {t["content"] for t in contents["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in contents["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]
        self.b_size = np.array([len(t) for t in self.b_bytes])
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(t) for t in ranks]
        if max(len(self.a_size), len(self.b_size)) > _ID_MASK:
            raise ValueError(f"token ids need more than {ID_BITS} bits")
        # pieces hold a space only at their start, so a text can be cut before any single word
        self.cuttable = not any(b" " in t.lstrip(b" ") for t in self.b_bytes)

    def encode_b(self, texts: list[str]) -> list[list[int] | None]:
        """B's ids of texts that start with a space, which B adds itself; None where bytes would change."""
        found = self.b.encode([t[1:] for t in texts], num_threads=1)
        return [ids if b"".join(map(self.b_bytes.__getitem__, ids)) == t.encode() else None
                for t, ids in zip(texts, found, strict=True)]


@lru_cache(maxsize=1)
def tokenizers(files: tuple[bytes, bytes]) -> Tokenizers:
    """The tokenizers of these two files, built once in a process."""
    return Tokenizers(*files)


def shared_ends(a_size: np.ndarray, b_size: np.ndarray, a_from: int = 0, b_from: int = 0):
    """How many A and how many B tokens stand before each byte offset where both end."""
    a_ends, b_ends = a_from + np.cumsum(a_size), b_from + np.cumsum(b_size)
    if not len(a_ends) or not len(b_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(b_ends, a_ends)
    both = b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends
    return np.flatnonzero(both) + 1, at[both] + 1


def woven(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> np.ndarray:
    """Tokens in group order up to the last cut: A's ids, then B's as ``-1 - id``."""
    na, nb = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
    out = np.empty(int(na.sum() + nb.sum()), np.int32)
    out[np.arange(na.sum()) + np.repeat(b_cut - nb, na)] = a[: na.sum()]
    out[np.arange(nb.sum()) + np.repeat(a_cut, nb)] = -1 - b[: nb.sum()]
    return out


@dataclass
class Fragment:
    """What is known of the tokens of one stretch of a text.

    A and B tokens start at bytes ``a_from`` and ``b_from``, which may differ.
    The first shared boundary ends the head and the last one, at byte ``last``,
    starts the tail. Without any (``last`` is -1) all tokens are in the head.
    """

    a_from: int
    b_from: int
    last: int
    head_a: np.ndarray
    head_b: np.ndarray
    groups: np.ndarray
    tail_a: np.ndarray
    tail_b: np.ndarray


def fragment(tok: Tokenizers, a: np.ndarray, b: np.ndarray, a_from: int, b_from: int) -> Fragment:
    """The fragment of ``a`` and ``b``, which start at these bytes."""
    x, y = shared_ends(tok.a_size[a], tok.b_size[b], a_from, b_from)
    if not len(x):
        return Fragment(a_from, b_from, -1, a, b, a[:0], a[:0], b[:0])
    last = a_from + int(tok.a_size[a[: x[-1]]].sum())
    groups = woven(a[x[0]:], b[y[0]:], x[1:] - x[0], y[1:] - y[0])
    return Fragment(a_from, b_from, last, a[: x[0]], b[: y[0]], groups, a[x[-1]:], b[y[-1]:])


def join(tok: Tokenizers, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of both stretches together; ``right`` follows ``left``."""
    closed = left.last >= 0
    open_a, open_b = (left.tail_a, left.tail_b) if closed else (left.head_a, left.head_b)
    between = fragment(tok, np.concatenate([open_a, right.head_a]), np.concatenate([open_b, right.head_b]),
                       left.last if closed else left.a_from, left.last if closed else left.b_from)
    if between.last < 0:  # no boundary yet: the open tokens stay open
        if not closed:
            return between
        return Fragment(left.a_from, left.b_from, left.last, left.head_a, left.head_b, left.groups,
                        between.head_a, between.head_b)
    head, first = (left, _group(between)) if closed else (between, between.groups[:0])
    tail = right if right.last >= 0 else between
    return Fragment(
        left.a_from, left.b_from, tail.last, head.head_a, head.head_b,
        np.concatenate([left.groups, first, between.groups, right.groups]), tail.tail_a, tail.tail_b)


def _group(f: Fragment) -> np.ndarray:
    """The head as a closed group, where the fragment starts at a shared boundary."""
    return np.concatenate([f.head_a, -1 - f.head_b]).astype(np.int32)


def _cuts(text: str, pattern: str) -> list[int]:
    """Where a text is cut: at the first fitting place after each multiple of the piece length."""
    fits, cuts = re.compile(pattern), [0]
    for at in range(PIECE_CHARS, len(text), PIECE_CHARS):
        found = fits.search(text, max(at, cuts[-1]))
        cuts.append(found.start() + 1 if found else len(text))
    return [*cuts, len(text)]


def pieces(text: str, cuttable: bool) -> Iterator[tuple[str, int, str, int]]:
    """(A's part, its first byte, B's part, its first byte) for every piece of a text.

    Words never reach over white space, so each tokenizer splits a part as it
    would inside the whole. A may also be cut before a new line, B only before
    a space and a word, and so a part of one can end within a part of the other.
    """
    a = _cuts(text, r"\S[ \n]")
    b = _cuts(text, r"[^ ] [^ ]") if cuttable else [0] + [len(text)] * (len(a) - 1)
    a_from = b_from = 0
    for i in range(len(a) - 1):
        a_part, b_part = text[a[i]: a[i + 1]], text[b[i]: b[i + 1]]
        yield a_part, a_from, b_part, b_from
        a_from += len(a_part.encode())
        b_from += len(b_part.encode())


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``RUN_SIZE``."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + RUN_SIZE, "right")))
        yield start, end
        start = end


def _list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _align_texts(tok: Tokenizers, texts: list[str | None]) -> pa.Array:
    """Tokens in group order of each text, all texts aligned at once."""
    spaced = [f" {t}" if t else "" for t in texts]
    in_b = tok.encode_b(spaced)
    in_a = [tok.a.encode_ordinary(t) if ids else [] for t, ids in zip(spaced, in_b, strict=True)]
    a = np.fromiter((i for ids in in_a for i in ids), np.int64)
    b = np.fromiter((i for ids in in_b for i in ids or ()), np.int64)
    sizes = np.array([len(x) + len(y or ()) for x, y in zip(in_a, in_b, strict=True)])
    return _list_array(woven(a, b, *shared_ends(tok.a_size[a], tok.b_size[b])), sizes)


FRAGMENT = pa.schema([
    ("row", pa.int64()), ("piece", pa.int64()), ("a_from", pa.int64()), ("b_from", pa.int64()), ("last", pa.int64()),
    *[(c, TOKENS) for c in ("head_a", "head_b", "groups", "tail_a", "tail_b")]])
FRAGMENT_SQL = ("row long, piece long, a_from long, b_from long, last long, head_a array<int>, head_b array<int>, "
                "groups array<int>, tail_a array<int>, tail_b array<int>")
_PARTS = [f.name for f in FRAGMENT][2:]


def _to_batch(row: int, piece: int, f: Fragment) -> pa.RecordBatch:
    values = [row, piece, *[getattr(f, c) for c in _PARTS]]
    return pa.RecordBatch.from_arrays([
        pa.array([v], t.type) if np.isscalar(v) else _list_array(v, np.array([len(v)]))
        for v, t in zip(values, FRAGMENT, strict=True)], schema=FRAGMENT)


def _fragments(table: pa.Table | pa.RecordBatch) -> Iterator[Fragment]:
    columns = [table.column(c) for c in _PARTS]
    for i in range(table.num_rows):
        yield Fragment(*[c[i].as_py() if j < 3 else c[i].values.to_numpy() for j, c in enumerate(columns)])


def _align_long(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """``row`` and ``tokens`` of long texts (``row``, ``text``), each read by many tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuttable = tokenizers(files).cuttable
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for i, part in enumerate(pieces(" " + text.as_py(), cuttable)):
                    yield pa.RecordBatch.from_pydict(
                        {k: [v] for k, v in zip(("row", "piece", "a", "a_from", "b", "b_from"), (row, i, *part))})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizers(files)
        for batch in batches:
            for row, piece, a, a_from, b, b_from in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                ids = tok.encode_b([b])[0] if b else []
                if ids is None:  # marks the whole text as one without tokens
                    yield _to_batch(row, piece, Fragment(-1, 0, -1, *[np.zeros(0, np.int64)] * 5))
                else:
                    yield _to_batch(row, piece, fragment(
                        tok, np.array(tok.a.encode_ordinary(a), np.int64), np.array(ids, np.int64), a_from, b_from))

    def compose(key: tuple, table: pa.Table) -> pa.Table:
        tok, total = tokenizers(files), None
        for f in _fragments(table.sort_by("piece")):
            total = f if total is None else join(tok, total, f)
        return pa.Table.from_batches([_to_batch(key[0].as_py(), key[1].as_py(), total)])

    parts = docs.mapInArrow(cut, "row long, piece long, a string, a_from long, b string, b_from long")
    found = stored(parts.repartition("row", "piece").mapInArrow(encode, FRAGMENT_SQL), "fragments")
    sound = found.groupBy("row").agg(F.min("a_from").alias("least"), F.max("piece").alias("most")).where("least >= 0")
    most = sound.agg(F.max("most")).first()[0] or 0
    found = found.join(sound.select("row"), "row", "left_semi")
    while most > 0:
        found = found.withColumn("parent", F.expr(f"piece div {FAN_IN}"))
        found = found.groupBy("row", "parent").applyInArrow(compose, FRAGMENT_SQL)
        most //= FAN_IN
    # what covers a whole text starts at a shared boundary, so its head is a group too
    head = F.concat("head_a", F.transform("head_b", lambda i: F.lit(-1) - i))
    return found.select("row", F.concat(head, "groups").alias("tokens"))


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` in place of the text: the ids of both tokenizers in group order.

    ``docs`` has at least one column besides the text.

    A's ids stand as they are and B's as ``-1 - id``; a group is a run of A's
    and the run of B's after it. ``byte_bpe`` and ``piece_bpe`` are paths that
    the calling process can read. The result is kept in the shared folder.
    """
    with open(byte_bpe, "rb") as a, open(piece_bpe, "rb") as b:
        files = a.read(), b.read()
    docs = without(docs, "tokens") if text.lower() != "tokens" else docs
    rest = [docs[f"`{c}`"] for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("rest"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    long_ones = F.coalesce(F.length("text") > PIECE_CHARS, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizers(files)
        for batch in batches:
            sizes = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset: sizes.offset + len(sizes) + 1])
            for start, end in _runs(sizes):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _align_texts(tok, part.column(1).to_pylist())], ["row", "tokens"])

    short = rows.where(~long_ones)
    kind = short.select("rest").schema["rest"].dataType.simpleString()
    short = short.select("rest", "text").mapInArrow(align, f"rest {kind}, tokens array<int>")
    many = stored(rows.where(long_ones), "long-texts")  # row numbers must not change between uses
    many = many.join(_align_long(many.select("row", "text"), files), "row", "left").select(
        "rest", F.coalesce("tokens", F.array().cast("array<int>")).alias("tokens"))
    with small_batches(docs.sparkSession):
        found = stored(short.unionByName(many), "tokens")
    return found.select(*[F.col("rest").getField(c).alias(c) for c in docs.columns if c != text], "tokens")


@dataclass
class Run:
    """The tokens of some texts, and where their groups lie."""

    tokens: np.ndarray
    sizes: np.ndarray   # tokens of each text
    starts: np.ndarray  # first token of each group
    na: np.ndarray
    nb: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array) -> "Run":
        x = tokens.flatten().to_numpy()
        in_b = x < 0
        starts = np.flatnonzero(~in_b & np.concatenate([[True], in_b[:-1]])) if len(x) else np.zeros(0, np.int64)
        na = np.flatnonzero(in_b & np.concatenate([[True], ~in_b[:-1]])) - starts if len(x) else starts
        return cls(x, tokens.value_lengths().to_numpy(), starts, na, np.diff(starts, append=len(x)) - na)

    def per_text(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sums over each text of values that stand at these tokens, in order."""
        total = np.concatenate([[0], np.cumsum(values)])
        edges = np.searchsorted(at, np.concatenate([[0], np.cumsum(self.sizes)]))
        return np.diff(total[edges])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, id pair, how often it is linked there), each pair of a text once."""
        text = np.searchsorted(np.cumsum(self.sizes), self.starts, "right")
        n = self.na * self.nb
        few = n <= WIDE_GROUP
        of = np.repeat(np.flatnonzero(few), n[few])
        within = np.arange(len(of)) - np.repeat(np.cumsum(n[few]) - n[few], n[few])
        a = self.tokens[self.starts[of] + within // self.nb[of]].astype(np.int64)
        b = -1 - self.tokens[(self.starts + self.na)[of] + within % self.nb[of]].astype(np.int64)
        keys, times = [text[of] << 2 * ID_BITS | a << ID_BITS | b], [np.ones(len(of), np.int64)]
        for g in np.flatnonzero(~few):
            s, m = self.starts[g], self.starts[g] + self.na[g]
            a, x = np.unique(self.tokens[s:m].astype(np.int64), return_counts=True)
            b, y = np.unique(-1 - self.tokens[m: m + self.nb[g]].astype(np.int64), return_counts=True)
            keys.append((text[g] << 2 * ID_BITS | a[:, None] << ID_BITS | b).ravel())
            times.append((x[:, None] * y).ravel())
        if len(keys) == 1:
            key, n = np.unique(keys[0], return_counts=True)
        else:
            key, place = np.unique(np.concatenate(keys), return_inverse=True)
            n = np.zeros(len(key), np.int64)
            np.add.at(n, place, np.concatenate(times))
        return key >> 2 * ID_BITS, key & ((1 << 2 * ID_BITS) - 1), n


def _token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of few tokens; the tokens are the last column."""
    for batch in batches:
        for start, end in _runs(batch.columns[-1].value_lengths().to_numpy()):
            yield batch.slice(start, end - start)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): texts in which each id pair is linked, and whether no pair of its A id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = (np.zeros(0, np.int64),) * 2, []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, place = np.unique(np.concatenate([held[0], *waiting]), return_inverse=True)
            n = np.bincount(place, np.concatenate([held[1], *[np.ones(len(w)) for w in waiting]]), len(pairs))
            return pairs, n.astype(np.int64)

        for batch in _token_runs(batches):
            waiting.append(Run.of(batch.columns[-1]).links()[1])
            if sum(map(len, waiting)) > 2 * RUN_SIZE:
                held, waiting = merged(), []
                if len(held[0]) > 4 * RUN_SIZE:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "n"])
                    held = (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], ["pair", "n"])

    counts = aligned.select("tokens").mapInArrow(count, "pair long, n long")
    counts = counts.groupBy("pair").agg(F.sum("n").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))  # as many rows as B has ids
    with small_batches(aligned.sparkSession):
        return stored(counts.select("pair", "documents", (F.col("documents") == most).alias("best")), "pairs")


def _common_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    """The pairs of the most documents, at most ``MAX_COMMON_PAIRS``, and the count from which they are taken."""
    level = F.floor(F.log2("documents")).cast("int")
    least, total = 0, 0
    for r in pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > MAX_COMMON_PAIRS:
            least = 2 ** (r["level"] + 1)
            break
    return pairs.where(F.col("documents") >= least), least


def _digest(tokens: np.ndarray, words: list[list[bytes]]) -> str:
    """SHA-256 of the groups as text, like ``1,2|3;4|5,6``; empty without tokens."""
    if not len(tokens):
        return ""
    in_b = tokens < 0
    ends = np.concatenate([in_b[1:] != in_b[:-1], [True]])
    kinds = np.where(in_b, np.where(ends, 3, 2), np.where(ends, 1, 0))
    ids = np.where(in_b, -1 - tokens, tokens)
    text = b"".join([words[k][i] for k, i in zip(kinds.tolist(), ids.tolist())])
    return sha256(text[:-1]).hexdigest()


def link_summary(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``aligned`` with figures on each text's tokens, groups and links in place of the tokens.

    ``count_sum`` adds up ``documents`` of ``pairs`` over all links, and
    ``n_best`` counts the links whose pair is ``best``. Every task holds the
    most common pairs; links of the others are joined to ``pairs``.
    """
    common, least = _common_pairs(pairs)
    known = common.select("pair", "documents", "best").toArrow().sort_by("pair")
    known_pair, known_n, known_best = (known.column(i).to_numpy() for i in range(3))
    widest = pairs.agg(F.max(F.shiftright("pair", ID_BITS)).alias("a"), F.max(F.col("pair") % (1 << ID_BITS)).alias("b")).first()
    inner, = fresh(aligned, "rest")
    rest = aligned.select(F.struct(*[aligned[f"`{c}`"] for c in aligned.columns if c != "tokens"]).alias(inner),
                          F.monotonically_increasing_id().alias("row"), "tokens")
    figures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = int(max(widest["a"] or 0, widest["b"] or 0)) + 1
        words = [[b"%d%c" % (i, end) for i in range(highest)] for end in b",|,;"]
        for batch in _token_runs(batches):
            run = Run.of(batch.columns[-1])
            text, pair, times = run.links()
            at = np.minimum(np.searchsorted(known_pair, pair), max(0, len(known_pair) - 1))
            found = known_pair[at] == pair if len(known_pair) else np.zeros(len(pair), bool)
            n = len(run.sizes)
            best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
            if found.any():
                np.add.at(best, text[found], times[found] * known_best[at[found]])
                np.add.at(total, text[found], times[found] * known_n[at[found]])
            edges = np.concatenate([[0], np.cumsum(run.sizes)])
            others = np.bincount(text[~found], minlength=n)
            offsets = pa.array(np.concatenate([[0], np.cumsum(others)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                *[pa.array(v.astype(np.int64)) for v in (
                    run.per_text(run.starts, run.na), run.per_text(run.starts, run.nb),
                    run.per_text(run.starts, np.ones(len(run.starts), np.int64)),
                    run.per_text(run.starts, run.na * run.nb), best, total)],
                pa.array([_digest(run.tokens[s:e], words) for s, e in zip(edges[:-1], edges[1:])], pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(pair[~found])),
                pa.ListArray.from_arrays(offsets, pa.array(times[~found]))],
                [inner, "row", *figures, "groups_sha256", "pairs", "times"])

    kind = rest.schema[inner].dataType.simpleString()
    found = rest.mapInArrow(sum_up, f"{inner} {kind}, row long, {', '.join(f'{c} long' for c in figures)}, "
                                    "groups_sha256 string, pairs array<long>, times array<long>")
    with small_batches(aligned.sparkSession):
        found = stored(found, "links")
    others = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", "link.pairs", "link.times").join(pairs.withColumnRenamed("pair", "pairs").where(
            F.col("documents") < least), "pairs")
    others = others.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                       F.sum(F.col("times") * F.col("documents")).alias("more_count"))
    found = found.join(others, "row", "left")
    return found.select(
        F.col(f"{inner}.*"), *figures[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")
