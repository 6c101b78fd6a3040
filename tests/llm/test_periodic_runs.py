"""Periodic runs against a search that tries every period at every place."""

import random

import pyarrow as pa
import pytest

from kirastat.llm.periodic_runs import chunk_runs, find_periodic_runs
from kirastat.llm.textbatch import text_chunks
from tests.llm.samples import by_id, documents, split, texts, words


def slow_runs(w: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(w)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            k = i
            while k + q < n and w[k] == w[k + q]:
                k += 1
            if k - i + q >= max(6, 4 * q):
                found.setdefault((i, k - i + q), q)
            i = k + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def looping(seed: int) -> str:
    """Random words in which several stretches repeat with a random period."""
    r = random.Random(seed)
    out: list[str] = []
    for _ in range(r.randint(1, 6)):
        out += [r.choice("abc") for _ in range(r.randint(0, 20))]
        period = [r.choice("ab" if r.random() < .5 else "abcdefgh") for _ in range(r.randint(1, 23))]
        out += (period * 9)[:r.randint(1, 8 * len(period))]
    return " ".join(out)


@pytest.mark.parametrize("first", range(0, 1500, 500))
def test_runs_match_every_period_tried_everywhere(first):
    rows = [looping(seed) for seed in range(first, first + 500)] + [None, "", "a " * 5, "a " * 6, "a " * 1000]
    got = [[] for _ in rows]
    for row, chunk in text_chunks(pa.array(rows, pa.string()), 3000):
        for at, *run in chunk_runs(chunk).tolist():
            got[row + at].append(tuple(run))
    assert got == [slow_runs((x or "").split()) for x in rows]


def test_operator_keeps_every_row_and_the_first_period(spark):
    loop = words(17, 1)
    rows = texts() + [(20, "start " + " ".join(loop * 5) + " end"), (21, " ".join("ab" * 9000)), (21, "no  no\nno no no no")]
    expected = []
    for i, text in rows:
        w = split(text)
        runs = slow_runs(w) if len(w) < 5000 else [(0, 18000, 2)] if i == 21 else []
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        expected.append((i, len(w), runs, " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = find_periodic_runs(documents(spark, rows)).collect()
    assert by_id((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got) == by_id(expected)
    assert find_periodic_runs(documents(spark, [])).count() == 0
