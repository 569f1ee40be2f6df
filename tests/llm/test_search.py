"""Ranked search against scores computed text by text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from flatload.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def best(documents, items, places):
    """What ``search`` promises, without signatures."""
    found = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in documents]
    found = [(i, len(t), Counter(t)) for i, t in found if t]
    filled, total = len(found), sum(n for _, n, _ in found)
    out = []
    for item, text in items:
        asked, scores = TERM.findall((text or "").translate(LOWER)), []
        for doc_id, n, counts in found:
            m = 25 + 75 * n * filled // total
            weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in c for _, _, c in found) + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in asked if t in counts)
            scores.append((-score, doc_id is not None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:places], 1) if score]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [500, 2])
def test_search_equals_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(1)
    words = ["Aé", "b2", "c", "ЖД", *(f"w{i}" for i in range(60))]
    text = lambda: rng.choice([" ", ".\n", "_"]).join(rng.choices(words, [1 / (i + 1) for i in range(64)], k=rng.choice([1, 5, 40, 300])))
    documents = [(i, text()) for i in range(300)]
    documents += [(300 + i, documents[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, " .-"), (None, "aé unique")]
    items = [(i, text()) for i in range(6)] + [(6, None), (7, "nowhere"), (None, "UNIQUE aé b2 b2")]
    out = search.search(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items * 2, "item_id long, text string"), 10)
    assert sorted(map(tuple, out.collect()), key=str) == best(documents, items, 10)


def test_search_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id string, text string")
    assert search.search(empty, items).count() == 0
    assert search.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_bounds_are_never_below_scores():
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefghij", k=rng.choice([3, 90, 700]))) for _ in range(40)]
    items = search.Items([Counter(search.terms(t)) for t in texts[:5]], {t: 3 for t in map(str.encode, "abcdefghij")}, 40, 9000)
    for text in texts:
        size, width, slots = search.signature(text)
        row = search._sliced(width, [(0, size, slots)])
        bounds = items.bounds(width, search.np.array(row[2]), row[3])[:, 0]
        assert (bounds >= items.score(text, range(5))).all()
