"""Map cells and nearest places against DuckDB; areas against a slow search with fractions."""

from fractions import Fraction

import pytest

from kirastat.plans import market, places
from kirastat.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(places.rent_map, places.RENT_MAP_SQL), (places.nearest_places, places.NEAREST_PLACES_SQL)])
def test_map_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)).collect(), duck(data_dir(folder)).execute(sql).fetchall())


def holds(outline, x, y):
    """Whether a point is on an edge, or left of an odd number of them."""
    odd = False
    for (ax, ay), (bx, by) in zip(outline, outline[1:] + outline[:1]):
        if ay == by:
            if y == ay and min(ax, bx) <= x <= max(ax, bx):
                return True
            continue
        if min(ay, by) <= y <= max(ay, by):
            at = ax + Fraction((bx - ax) * (y - ay), by - ay)
            if at == x:
                return True
            if at > x and y != max(ay, by):
                odd = not odd
    return odd


def test_points_in_a_jagged_area_on_its_border_and_in_overlaps(spark):
    star = [(0, 0), (6, 2), (12, 0), (10, 6), (12, 12), (6, 9), (0, 12), (3, 6)]
    square = [(8, 8), (14, 8), (14, 14), (8, 14)]
    points = [(x, y) for x in range(-1, 16) for y in range(-1, 16)]
    table = spark.createDataFrame(points, "x_m long, y_m long")
    for turned in (star, star[3:] + star[:3], star[::-1]):
        areas = spark.createDataFrame([(2, "square", square), (1, "star", turned)],
                                      "area_id long, label string, outline array<struct<x: long, y: long>>")
        found = {(r.x_m, r.y_m): r.located for r in places.with_area(table, areas).collect()}
        assert found == {p: "star" if holds(star, *p) else "square" if holds(square, *p) else None for p in points}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listings_are_located_by_their_pin(spark, folder):
    path = data_dir(folder)
    areas = [(a.label, [tuple(p) for p in a.outline]) for a in read_table(spark, path, "areas").orderBy("area_id").collect()]
    labels = {r.spelling: r.label for r in market.standardise_neighbourhoods(spark, path).collect()}
    want = []
    for r in places.pinned_listings(spark, path, "mahalle").collect():
        stated = labels.get(r.mahalle)
        located = next((label for label, outline in areas if holds(outline, r.x_m, r.y_m)), None)
        verdict = "outside" if located is None else "filled" if stated is None else "agrees" if stated == located else "differs"
        want.append((r.row_id, stated, located, verdict))
    assert {w[3] for w in want} == {"outside", "filled", "agrees", "differs"}
    assert_same_rows(places.locate_listings(spark, path).collect(), want)
