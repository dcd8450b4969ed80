"""Words of many texts as arrays of 64-bit hashes, found in whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes, so memory stays small whatever a batch holds.
RUN_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end, bytes, offsets) for runs of whole texts; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + RUN_BYTES, "right"))
        end = min(len(texts), max(start + 1, end - 1))
        yield start, end, data[offsets[start]: offsets[end]], offsets[start: end + 1] - offsets[start]
        start = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes in A-Z lower case, where each text's words begin, and each word's first byte.

    A word is a run of bytes other than ASCII white space; it never crosses texts.
    A single long text is read in pieces, so that only its words take memory.
    """
    if len(offsets) == 2 and len(data) > 2 * RUN_BYTES:
        words, firsts, start = [], [], 0
        while start < len(data):
            ahead = _SPACE[data[start + RUN_BYTES: start + 2 * RUN_BYTES]]
            end = start + RUN_BYTES + int(ahead.argmax()) if ahead.any() else len(data)
            part, _, first = hash_words(data[start:end], np.array([0, end - start, end - start]))
            words.append(part)
            firsts.append(first + start)
            start = end
        first = np.concatenate(firsts)
        return np.concatenate(words), np.array([0, len(first)]), first
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), first
    place = np.cumsum(inside)[first] - 1
    lengths = np.diff(place, append=int(inside.sum()))
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    within = np.arange(int(lengths.sum())) - np.repeat(place, lengths)
    return (mix(np.add.reduceat(_BYTE[data[inside]] * powers[within], place)),
            np.searchsorted(first, offsets), first)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` words in a row; fewer words are hashed whole."""
    length = min(length, len(words))
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        total = mix(total + words[i: i + len(total)])
    return total
