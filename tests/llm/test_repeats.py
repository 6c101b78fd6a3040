"""Removal of repeated strings and phrases, against brute force."""

from collections import Counter

import numpy as np
import pytest

from kirastat.llm import suffix_dedup
from kirastat.llm.phrase_dedup import remove_repeated_phrases
from kirastat.llm.suffix_dedup import multikey_sort, remove_repeated_strings
from tests.llm.samples import by_id, documents, split, texts


@pytest.mark.parametrize("window", [35, 8])
def test_repeated_phrases_match_brute_force(spark, window):
    rows = [(i, split(t)) for i, t in texts()]
    seen = Counter(tuple(w[k:k + window]) for _, w in rows for k in range(len(w) - window + 1))
    expected = []
    for i, w in rows:
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = remove_repeated_phrases(documents(spark), window=window)
    assert by_id(map(tuple, got.collect())) == by_id(expected)


@pytest.mark.parametrize("length", [50, 17])
def test_repeated_strings_match_brute_force(spark, length):
    rows = [(i, (t or "").encode()) for i, t in texts()]
    lowest: dict[bytes, int] = {}
    for i, b in rows:
        for k in range(len(b) - length + 1):
            lowest[b[k:k + length]] = min(lowest.get(b[k:k + length], 1 << 60), -1 if i is None else i)
    expected = []
    for i, b in rows:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if lowest[b[k:k + length]] < (-1 if i is None else i):
                gone[k:k + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected.append((i, len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g)))
    got = remove_repeated_strings(documents(spark), length=length).collect()
    assert by_id((*r[:4], bytes(r[4])) for r in got) == by_id(expected)


def test_no_documents_give_no_rows(spark):
    empty = documents(spark, [])
    assert remove_repeated_phrases(empty).count() == 0
    assert remove_repeated_strings(empty).count() == 0


def test_many_blocks_give_the_same_result(spark, monkeypatch):
    one = remove_repeated_strings(documents(spark)).collect()
    monkeypatch.setattr("kirastat.llm.blocks.BLOCK_BYTES", 2000)
    assert by_id(map(tuple, remove_repeated_strings(documents(spark)).collect())) == by_id(map(tuple, one))


def test_multikey_sort_orders_tied_strings():
    rows = np.random.default_rng(3).integers(0, 2, (500, 13), dtype=np.uint8)
    assert [bytes(x) for x in rows[multikey_sort(rows)]] == sorted(bytes(x) for x in rows)


def test_length_out_of_range_is_an_error(spark):
    with pytest.raises(ValueError):
        suffix_dedup.remove_repeated_strings(documents(spark), length=8)
