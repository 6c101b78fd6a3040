"""Ranked search against scoring every pair in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from kirastat.llm import ranked_search
from kirastat.llm.ranked_search import search_documents
from tests.llm.samples import by_id, documents, texts

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {x: x + 32 for x in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def slow_search(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in dict.fromkeys(queries):
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is not None, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda x: (*x[:2], x[2] or 0))[:k])]
    return rows


def sample():
    r = random.Random(5)
    vocabulary = [f"{x}{r.choice('aéß日')}{r.randint(0, 9)}" for x in ("Red", "blue", "GREEN", "sky", "Ärger", "x") for _ in range(12)]
    docs = [(i, r.choice([" ", "-", "\n", "_"]).join(r.choices(vocabulary, k=r.randint(1, 60)))) for i in range(400)]
    docs += [(i + 1000, t) for i, t in docs[:40]]
    queries = [(i, " ".join(r.choices(vocabulary, k=r.randint(1, 25)))) for i in range(60)]
    return docs + texts(), queries + [(60, None), (61, ""), (62, "unseen words"), (63, docs[3][1]), (63, docs[3][1]), (64, "e" * 70)]


@pytest.mark.parametrize("at_once, cells", [(1000, 1 << 22), (9, 4000)])
def test_best_documents_match_scoring_every_pair(spark, monkeypatch, at_once, cells):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "MATRIX_CELLS", cells)
    docs, queries = sample()
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    got = search_documents(documents(spark, docs), asked).collect()
    assert by_id(map(tuple, got)) == by_id(slow_search(docs, queries, 10))


def test_group_bounds_skip_pairs():
    import numpy as np
    best = ranked_search.BestLists(np.kron(np.eye(8), np.full((8, 4), 5.0)), 2)
    for start in (0, 512):
        best.add(np.arange(512) + start, np.kron(np.eye(8), np.full((64, 4), 3.0)))
    assert best.scored_pairs <= 2 * 512 * 64 / 8
    assert best.id.tolist() == [64 * (q // 8) + x for q in range(64) for x in (0, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "two words")], "item_id long, text string")
    assert search_documents(documents(spark), none).count() == 0
    assert search_documents(documents(spark, []), some).count() == 0
