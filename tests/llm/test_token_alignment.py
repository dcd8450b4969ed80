"""Two tokenizers aligned: fragments join in any order, and figures equal those of a plain count."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from thermocast.llm import token_alignment as ta

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
ALPHABET = ["the ", "Ünder", " naïve", "\n", "  ", "<s>", "<|endoftext|>", "日本語", "don't", " 1234", "\t", "🙂", "xyzzy", ". "]


def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]


@pytest.fixture(scope="module")
def tok() -> ta.Tokenizers:
    return ta.Tokenizers(*[open(p, "rb").read() for p in paths()])


def made_up_text(rng: random.Random, parts: int) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(parts))


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups found token by token with the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    if not text:
        return []
    first = Tokenizer.from_file(paths()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    byte_of = ta._byte_of_character()
    a = first.encode(" " + text, add_special_tokens=False)
    a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
    b = second.encode(text)
    b_bytes = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
               else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    a_end = dict(zip(np.cumsum([len(t) for t in a_bytes]).tolist(), range(1, len(a.ids) + 1)))
    b_end = dict(zip(np.cumsum([len(t) for t in b_bytes]).tolist(), range(1, len(b) + 1)))
    out, i, j = [], 0, 0
    for end in sorted(a_end.keys() & b_end.keys()):
        out.append((a.ids[i: a_end[end]], b[j: b_end[end]]))
        i, j = a_end[end], b_end[end]
    return out


def as_text(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_fragments_join_in_any_order(tok, monkeypatch):
    monkeypatch.setattr(ta, "PIECE_CHARS", 7)
    rng = random.Random(1)
    for _ in range(60):
        text = " " + made_up_text(rng, 40)
        parts = []
        for a, a_from, b, b_from in ta.pieces(text, tok.cuttable):
            ids = tok.encode_b([b])[0] if b else []
            parts.append(ta.fragment(tok, np.array(tok.a.encode_ordinary(a), int), np.array(ids, int), a_from, b_from))
        assert len(parts) > 3
        while len(parts) > 1:  # any two neighbours first
            i = rng.randrange(len(parts) - 1)
            parts[i: i + 2] = [ta.join(tok, parts[i], parts[i + 1])]
        got = np.concatenate([ta._group(parts[0]), parts[0].groups])
        assert got.tolist() == ta._align_texts(tok, [text[1:]])[0].as_py()
        assert len(parts[0].tail_a) == len(parts[0].tail_b) == 0


@pytest.mark.parametrize("most_common", [0, 40, 1_000_000])
def test_figures_equal_plain_counts(spark, monkeypatch, most_common):
    """Texts are made up: odd characters, repeats, nulls, long ones read in pieces."""
    monkeypatch.setattr(ta, "PIECE_CHARS", 60)
    monkeypatch.setattr(ta, "FAN_IN", 2)
    monkeypatch.setattr(ta, "MAX_COMMON_PAIRS", most_common)
    rng = random.Random(2)
    texts = [None, "", " ", "a", "the cat", "the cat", "\x00", "aaaa" * 30, *[made_up_text(rng, n) for n in range(1, 60, 4)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, row string")
    aligned = ta.align_tokens(docs, *paths())
    rows = {r["id"]: r for r in ta.link_summary(aligned, ta.count_pairs(aligned)).collect()}
    groups = [plain_groups(t) for t in texts]
    linked = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for links in linked for pair in links)
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    assert len(rows) == len(texts)
    for i, (g, links) in enumerate(zip(groups, linked)):
        want = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links.values()),
                sum(n for p, n in links.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in links.items()),
                hashlib.sha256(as_text(g).encode()).hexdigest() if g else "")
        got = rows[i]
        assert (got["n_a"], got["n_b"], got["n_groups"], got["n_links"], got["n_best"], got["count_sum"],
                got["groups_sha256"]) == want, (i, texts[i])
        assert got["row"] == "x"


def test_wide_groups_count_equal_ids_once(monkeypatch):
    import pyarrow as pa

    tokens = pa.array([[5, 5, 7, -3, -3, -4], [], [5, -3]], ta.TOKENS)
    narrow = [x.tolist() for x in ta.Run.of(tokens).links()]
    monkeypatch.setattr(ta, "WIDE_GROUP", 2)
    assert [x.tolist() for x in ta.Run.of(tokens).links()] == narrow


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id int, text string")
    aligned = ta.align_tokens(docs, *paths())
    assert ta.link_summary(aligned, ta.count_pairs(aligned)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    stored, sizes, name = ta.stored, {}, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    def watched(df, step):
        sizes[step] = spark.conf.get(name)
        return stored(df, step)

    monkeypatch.setattr(ta, "stored", watched)
    aligned = ta.align_tokens(spark.createDataFrame([(1, "two words")], "id long, text string"), *paths())
    assert ta.link_summary(aligned, ta.count_pairs(aligned)).count() == 1
    assert sizes["tokens"] == sizes["pairs"] == sizes["links"] == "4m"
    assert spark.conf.get(name) == before
