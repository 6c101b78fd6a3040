"""Jobs over the map: rent levels in square cells, the neighbourhood a listing lies in, and what is near it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.operators import ranks
from kirastat.plans import cleaning
from kirastat.plans.market import with_catalogue_label
from kirastat.sources.tables import read_table

# Sides of the map's cells in metres, one for each zoom level.
CELL_SIZES = [250, 500, 1000, 2000]
# Places go to every task, so there must be few enough of them.
MAX_PLACES = 1_000_000
DISTANCES_AT_ONCE = 1 << 20

_PINNED_SQL = f"""
SELECT kept.*, x_m, y_m FROM ({cleaning.KEPT_LISTINGS_SQL}) kept JOIN (SELECT DISTINCT * FROM pins) USING (ilan_no)
WHERE x_m IS NOT NULL AND y_m IS NOT NULL
"""

RENT_MAP_SQL = f"""
SELECT size_m::INT AS size_m, floor(x_m / size_m)::BIGINT AS cell_x, floor(y_m / size_m)::BIGINT AS cell_y, count(*)::BIGINT AS listings,
       median(fiyat / net_m2) AS median_rent_m2
FROM ({_PINNED_SQL}), (SELECT unnest({CELL_SIZES}) AS size_m) WHERE fiyat > 0 AND net_m2 > 0 GROUP BY 1, 2, 3
"""

NEAREST_PLACES_SQL = f"""
SELECT row_id, kind, place_id, sqrt((p.x_m - l.x_m) ** 2 + (p.y_m - l.y_m) ** 2) AS distance_m FROM ({_PINNED_SQL}) l, places p
QUALIFY row_number() OVER (PARTITION BY row_id, kind ORDER BY (p.x_m - l.x_m) ** 2 + (p.y_m - l.y_m) ** 2, place_id) = 1
"""


def pinned_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``row_id``, ``columns`` and the position (``x_m``, ``y_m``) of each cleaned listing that has a whole pin."""
    kept = cleaning.kept_listings(cleaning.listings(spark, data_dir).select("row_id", "ilan_no", "url", *columns))
    pins = read_table(spark, data_dir, "pins").dropDuplicates(["ilan_no"]).dropna(subset=["x_m", "y_m"])
    return kept.join(pins, "ilan_no").select("row_id", *columns, "x_m", "y_m")


def rent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and exact median rent per square metre in every map cell, at four zoom levels."""
    priced = pinned_listings(spark, data_dir, "fiyat", "net_m2").filter("fiyat > 0 and net_m2 > 0")
    cells = [F.struct(F.lit(size).alias("size_m"), *(F.floor(F.col(c) / size).alias(name) for c, name in [("x_m", "cell_x"), ("y_m", "cell_y")]))
             for size in CELL_SIZES]
    placed = priced.select(F.explode(F.array(*cells)).alias("cell"), (F.col("fiyat") / F.col("net_m2")).alias("rent_m2"))
    medians = ranks.group_medians(placed, "cell", "rent_m2")
    counts = placed.groupBy("cell").agg(F.count("*").alias("listings"))
    return counts.join(medians, F.col("cell") == F.col("group")).select("cell.*", "listings", F.col("median").alias("median_rent_m2"))


def _inside(area: Column, x: Column, y: Column) -> Column:
    """Whether a point lies within an outline or on its border, in whole numbers only."""
    corners = area["outline"]
    edges = F.zip_with(corners, F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def side(e: Column) -> Column:
        return (e["b"]["x"] - e["a"]["x"]) * (y - e["a"]["y"]) - (x - e["a"]["x"]) * (e["b"]["y"] - e["a"]["y"])

    def on_edge(e: Column) -> Column:
        return ((side(e) == 0) & x.between(F.least(e["a"]["x"], e["b"]["x"]), F.greatest(e["a"]["x"], e["b"]["x"]))
                & y.between(F.least(e["a"]["y"], e["b"]["y"]), F.greatest(e["a"]["y"], e["b"]["y"])))

    def right_of_point(e: Column) -> Column:
        up = e["b"]["y"] > y
        return ((e["a"]["y"] > y) != up) & F.when(up, side(e) > 0).otherwise(side(e) < 0)

    near = x.between(area["west"], area["east"]) & y.between(area["south"], area["north"])
    return near & (F.exists(edges, on_edge) | (F.size(F.filter(edges, right_of_point)) % 2 == 1))


def with_area(df: DataFrame, areas: DataFrame, x: str = "x_m", y: str = "y_m") -> DataFrame:
    """Adds ``located``: the label of the area that holds a point, the one with the lowest id if several do, else null."""
    side = lambda pick, c: pick(F.transform("outline", lambda p: p[c]))
    listed = areas.select(F.struct("area_id", "label", "outline", side(F.array_min, "x").alias("west"), side(F.array_max, "x").alias("east"),
                                   side(F.array_min, "y").alias("south"), side(F.array_max, "y").alias("north")).alias("area"))
    every = listed.agg(F.sort_array(F.collect_list("area")).alias("areas")).scalar()
    holding = F.filter("__areas", lambda a: _inside(a, F.col(x), F.col(y)))
    return df.withColumn("__areas", every).withColumn("located", F.try_element_at(holding, F.lit(1))["label"]).drop("__areas")


def locate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood that each listing states and the one its pin lies in, with a verdict.

    ``outside`` every area, ``filled`` where none is stated, ``agrees`` or ``differs``.
    """
    stated = with_catalogue_label(pinned_listings(spark, data_dir, "mahalle"), "mahalle", read_table(spark, data_dir, "form_options"))
    verdict = (F.when(F.col("located").isNull(), "outside").when(F.col("stated").isNull(), "filled")
               .when(F.col("stated") == F.col("located"), "agrees").otherwise("differs"))
    return (with_area(stated.withColumnRenamed("label", "stated"), read_table(spark, data_dir, "areas"))
            .select("row_id", "stated", "located", verdict.alias("verdict")))


def nearest_of_each_kind(points: DataFrame, places: DataFrame, key: str = "row_id") -> DataFrame:
    """For each point and kind of place, the nearest place (the lowest id of equals) and its distance in metres.

    Points are compared with all places in blocks, so memory stays the same however many there are.
    """
    if places.count() > MAX_PLACES:
        raise ValueError(f"more than {MAX_PLACES} places")
    table = places.select("kind", "place_id", "x_m", "y_m").orderBy("kind", "place_id").toArrow()
    names = np.array(table["kind"].to_pylist(), dtype=object)
    ids, px, py = (table[c].to_numpy() for c in ["place_id", "x_m", "y_m"])
    kinds = [(kind, np.flatnonzero(names == kind)) for kind in sorted(set(names))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, own in kinds:
                step = max(1, DISTANCES_AT_ONCE // len(own))
                for start in range(0, batch.num_rows, step):
                    keys, x, y = batch.slice(start, step).columns
                    square = (x.to_numpy()[:, None] - px[own]) ** 2 + (y.to_numpy()[:, None] - py[own]) ** 2
                    best = square.argmin(1)
                    yield pa.RecordBatch.from_arrays([keys, pa.array([kind] * len(keys), pa.string()), pa.array(ids[own[best]]),
                                                      pa.array(np.sqrt(square[np.arange(len(best)), best]))], [key, "kind", "place_id", "distance_m"])

    return points.select(key, "x_m", "y_m").mapInArrow(find, f"{key} long, kind string, place_id long, distance_m double")


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station, school, park, market and hospital of each listing with a pin."""
    return nearest_of_each_kind(pinned_listings(spark, data_dir), read_table(spark, data_dir, "places"))
