"""Benchmark passages are found wherever their words were changed."""

from __future__ import annotations

from itertools import combinations
from math import ceil

import pytest

from thermocast.llm.decontamination import MASKS, SHORTEST_CHANGED, contaminated


@pytest.mark.parametrize("span", range(SHORTEST_CHANGED, 21))
def test_every_accepted_change_leaves_a_seed_intact(span):
    seeds = [sum(1 << (at + i) for i, bit in enumerate(mask) if bit == "1")
             for mask in MASKS for at in range(span - len(mask) + 1)]
    for places in combinations(range(span), span - ceil(0.75 * span)):
        changed = sum(1 << i for i in places)
        assert any(not seed & changed for seed in seeds), places


def test_short_item_is_found_with_any_three_words_changed(spark):
    item = [f"w{i}" for i in range(15)]
    texts = [" ".join("changed" if i in places else w for i, w in enumerate(item))
             for places in combinations(range(15), 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:9]))], "item_id long, text string")
    found = contaminated(docs, benchmark).collect()
    # the item of nine words is only found where none of them was changed
    whole = [i for i, t in enumerate(texts) if t.startswith(" ".join(item[:9]) + " ")]
    assert len(whole) == 20
    assert sorted((r["doc_id"], r["item_id"], r["same_words"]) for r in found) == sorted(
        [(i, 1, 12) for i in range(len(texts))] + [(i, 2, 9) for i in whole])


def test_very_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([
        (1, "so: What is the capital of"), (2, "what is the capital"), (3, "what is the new capital of"), (4, "yes"),
        (5, None), (1, "so: What is the capital of")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "what is the capital of"), (2, "YES"), (3, ""), (4, None)],
                                      "item_id long, text string")
    found = contaminated(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["shift"]) for r in found) == [(1, 1, 1), (1, 1, 1), (4, 2, 0)]
