"""Flats, their rent history and leaks into the holdout, against plain Python over the same rows."""

import math
from itertools import groupby

import pytest

from kirastat.plans import flats
from kirastat.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

LOWER = {x: x + 32 for x in range(65, 91)}


def slow_flats(rows):
    """Lowest row id of each row's flat, by merging sets one link at a time."""
    top, seen = {r.row_id: r.row_id for r in rows}, {}

    def find(x):
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    for r in rows:
        for key in (("id", r.ilan_no), ("url", r.url.split("?")[0].translate(LOWER))):
            a, b = find(r.row_id), find(seen.setdefault(key, r.row_id))
            top[max(a, b)] = min(a, b)
    return {x: find(x) for x in top}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    rows = read_table(spark, folder, "listings").select("row_id", "ilan_no", "url", "fiyat", "tarih").collect()
    return folder, rows, slow_flats(rows)


def test_flats_match_merged_sets(spark, case):
    folder, _, flat = case
    size = {}
    for f in flat.values():
        size[f] = size.get(f, 0) + 1
    assert max(size.values()) > 2
    assert_same_rows(flats.group_relisted_flats(spark, folder).collect(), [(r, f, size[f]) for r, f in flat.items()])


def test_a_chain_of_links_is_one_flat(spark):
    # Made-up rows: each shares its id with the next and its address with the one before.
    rows = [(100 - k, k // 2, f"HTTP://x/{(k + 1) // 2}?a={k}" if k % 2 else f"http://X/{(k + 1) // 2}") for k in range(40)]
    found = flats.link_flats(spark.createDataFrame(rows + rows[:5] + [(7, 99, "http://é/1"), (8, 98, "http://É/1")],
                                                   "row_id long, ilan_no long, url string")).collect()
    assert {tuple(r)[1:] for r in found if r.row_id > 60} == {(61, 40)} and len(found) == 42
    assert {tuple(r) for r in found if r.row_id < 10} == {(7, 7, 1), (8, 8, 1)}


def test_history_has_a_period_for_every_change(spark, case):
    folder, rows, flat = case
    priced = sorted({r.row_id: r for r in rows if r.fiyat is not None}.values(), key=lambda r: (flat[r.row_id], r.tarih, r.row_id))
    expected = []
    for f, own in groupby(priced, key=lambda r: flat[r.row_id]):
        last = None
        for number, (rent, run) in enumerate(groupby(own, key=lambda r: r.fiyat), 1):
            run = list(run)
            expected.append((f, number, rent, run[0].tarih, run[-1].tarih, len(run), 100 * (rent - last) / last if last else None))
            last = rent
    assert_same_rows(flats.flat_rent_history(spark, folder).collect(), expected)


def test_leaks_split_the_holdout_error(spark, case):
    folder, _, flat = case
    lines = {r.pred_id: r for r in read_table(spark, folder, "predictions").collect()}.values()
    trained = {(r.run_id, flat.get(r.row_id, r.row_id)) for r in lines if r.split == "oof"}
    runs = {}
    for r in lines:
        if r.split == "test" and r.y_pred is not None:
            runs.setdefault(r.run_id, []).append(((r.run_id, flat.get(r.row_id, r.row_id)) in trained, (r.y_pred - r.y_true) ** 2))
    error = lambda x: math.sqrt(sum(x) / len(x)) if x else None
    expected = [(run, len(x), sum(a for a, _ in x), 100 * sum(a for a, _ in x) / len(x), error([e for _, e in x]),
                 error([e for a, e in x if a]), error([e for a, e in x if not a])) for run, x in runs.items()]
    assert_same_rows(flats.holdout_leakage(spark, folder).collect(), expected)
