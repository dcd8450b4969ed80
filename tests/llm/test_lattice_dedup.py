"""Vectors just within the bound share a cell, whatever their number of components."""

from __future__ import annotations

import inspect

import numpy as np
import pytest

from thermocast.llm import lattice_dedup
from thermocast.llm.lattice_dedup import cell_rows, most_planes_between, near_vectors, plane_sides


@pytest.mark.parametrize("size", [4, 8, 16, 32, 64, 128, 256])
def test_pairs_at_the_bound_meet(size):
    rng = np.random.default_rng(8)
    options = {n: p.default for n, p in inspect.signature(near_vectors).parameters.items()}
    a, away = (rng.normal(size=(3000, size)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    away -= (away * a).sum(1, keepdims=True) * a
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    b = options["least"] * a + (1 - options["least"] ** 2) ** 0.5 * away
    x, y = (cell_rows(v, *[options[n] for n in ("tables", "width", "count", "seed")]) for v in (a, b))
    assert ((x == y[:, :, :1]) | (y == x[:, :, :1])).any((1, 2)).mean() > 0.995
    between = np.bitwise_count((plane_sides(a, 5) ^ plane_sides(b, 5)).view(np.uint64))
    assert (between <= most_planes_between(options["least"])).mean() > 0.998


def test_unlike_vectors_of_one_cell_are_not_compared(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 16))
    vectors[1000:1100] = vectors[:100] + rng.normal(scale=0.05, size=(100, 16))
    compared = []
    exact = lattice_dedup.close_pairs

    def counted(pairs, least):
        compared.append(pairs.count())
        return exact(pairs, least)

    monkeypatch.setattr(lattice_dedup, "close_pairs", counted)
    rows = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)],
                                 "vec_id long, label int, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in lattice_dedup.near_vectors(rows).collect()}
    assert all(found[1000 + i] == found[i] for i in range(100))
    assert compared[0] < 20_000
