"""Ranked search against a plain scoring of all documents, on rows made up for these tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from yardstick.llm import ranked_search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def _plain(docs, items, k=10):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    total, filled = sum(sum(own.values()) for _, own in counted), sum(bool(own) for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    found = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, own in counted:
            m = 10 + 90 * sum(own.values()) * filled // max(total, 1)
            scores.append((-sum(floor(1000 * log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                                for t in set(_terms(text)) if own[t]), doc_id))
        if item_id is not None:
            found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Été", "été", "A1-b", "é"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), "clash") for i in range(500)]
    docs += [(1000 + i, "same w7 text w250", "x") for i in range(200)] + [docs[3], (None, "w7", "x"), (600, None, "x"), (601, "", "x"), (602, "w9 " * 30_000, None)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40))), 1) for i in range(40)]
    items += [(50, "w7 same text", 1), (51, None, 1), (52, "", 1), (53, "nowhere", 1), (54, "w7 W7 w7", 1), (54, "w9", 1), (None, "w9", 1)]
    return docs, items


def test_equals_a_plain_scoring(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 20)
    found = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string, n string").repartition(3),
                                           spark.createDataFrame(items, "item_id long, text string, rank int"))
    assert sorted(map(tuple, found.collect())) == sorted(_plain(docs, items))


def test_the_treap_finds_the_highest_columns_and_opens_few_cells():
    rng = np.random.default_rng(2)
    grid = np.where(rng.random((50, 3000)) < 0.05, rng.integers(1, 100, (50, 3000)), 0)
    grid[:, 2100:2105] = 500
    treap = ranked_search.K2Treap(*np.nonzero(grid), grid[np.nonzero(grid)])
    rows, weights = np.array([3, 7, 20, 49]), np.array([5, 1, 9, 2])
    scores = weights @ grid[rows]
    best = np.lexsort((np.arange(3000), -scores))
    for k in (1, 5, 40):
        columns, found = treap.highest(rows, weights, k)
        assert columns.tolist() == best[:k].tolist() and found.tolist() == scores[best[:k]].tolist()
    opened = []
    quarter = treap.quarter
    treap.quarter = lambda cells, part: opened.append(len(cells)) or quarter(cells, part)
    ranked_search.CELLS_AT_ONCE, before = 4, ranked_search.CELLS_AT_ONCE
    try:
        treap.highest(rows, weights, 5)
    finally:
        ranked_search.CELLS_AT_ONCE = before
    assert sum(opened) < 100


def test_empty_tables_give_no_rows(spark, rows):
    docs, items = "doc_id long, text string", "item_id long, text string"
    one = [(1, "a word")]
    for left, right in (([], one), (one, []), ([], []), ([(1, None)], one)):
        assert ranked_search.ranked_documents(spark.createDataFrame(left, docs), spark.createDataFrame(right, items)).collect() == []
