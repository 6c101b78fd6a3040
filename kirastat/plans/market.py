"""Jobs that set rents and price requests side by side: comparable listings, the rent index, spellings and drift."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirastat.functions import encoders, requests
from kirastat.operators._util import broadcast_if_small
from kirastat.operators.effects import fit_effects
from kirastat.operators.score import MAX_OPTIONS
from kirastat.plans import cleaning, scoring
from kirastat.plans.encoding import HEATING_GROUP_SQL, LIVING_ROOMS_SQL, ROOMS_SQL
from kirastat.session import dataset_folder
from kirastat.sources.tables import read_table, write_table

# Areas are comparable within a tenth. A step of a quarter is wider than the whole span from 0.9 to 1.1,
# so a request meets its listings in two steps at most.
AREA_STEP = 1.25
QUARTILES = {"low_rent": 0.25, "median_rent": 0.5, "high_rent": 0.75}

COMPARABLE_RENTS_SQL = f"""
WITH asked AS (
  SELECT DISTINCT request_id, json_extract_string(body, '$.mahalle') AS mahalle, json_extract(body, '$.oda_sayisi')::DOUBLE AS rooms,
         json_extract(body, '$.salon_sayisi')::DOUBLE AS living, json_extract(body, '$.net_m2')::DOUBLE AS area
  FROM ({scoring.CHECKED_REQUESTS_SQL}) WHERE len(errors) = 0
), offered AS (
  SELECT mahalle, {ROOMS_SQL} AS rooms, {LIVING_ROOMS_SQL} AS living, net_m2, fiyat FROM ({cleaning.KEPT_LISTINGS_SQL}) kept
)
SELECT request_id, count(fiyat)::BIGINT AS comparables, quantile_cont(fiyat, 0.25) AS low_rent,
       quantile_cont(fiyat, 0.5) AS median_rent, quantile_cont(fiyat, 0.75) AS high_rent
FROM asked LEFT JOIN offered ON asked.mahalle = offered.mahalle AND asked.rooms = offered.rooms AND asked.living = offered.living
     AND 10 * abs(net_m2 - area) <= area AND fiyat IS NOT NULL
GROUP BY request_id
"""


def weighted_quantiles(rows: DataFrame, by: list[str], value: str, weight: str, quantiles: dict[str, float]) -> DataFrame:
    """``by``, ``n`` (the sum of weights) and exact quantiles of each group, interpolated between neighbours.

    ``weight`` says how many times a value counts. Groups are sorted, never held in memory.
    """
    group = Window.partitionBy(*by)
    ranked = rows.withColumns({"until": F.sum(weight).over(group.orderBy(value)), "n": F.sum(weight).over(group)})

    def at(quantile: float) -> Column:
        place = F.lit(quantile) * (F.col("n") - 1)
        low, high = (F.min(F.when(F.col("until") > F.floor(place) + k, F.col(value))) for k in (0, 1))
        return low + F.max(place - F.floor(place)) * F.coalesce(high - low, F.lit(0))

    return ranked.groupBy(*by).agg(F.max("n").alias("n"), *[at(p).cast("double").alias(name) for name, p in quantiles.items()])


def comparable_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the rents of listings like each valid request: same neighbourhood and rooms, area within a tenth.

    Requests that ask for the same flat are answered once, and listings alike in
    all that counts are one row with a number, so a popular kind of flat stays small.
    """
    kind = ["mahalle", "rooms", "living"]
    asked = scoring.valid_requests(spark, data_dir).select(
        "request_id", "mahalle", F.col("oda_sayisi").alias("rooms"), F.col("salon_sayisi").cast("double").alias("living"),
        F.col("net_m2").alias("area")).dropDuplicates(["request_id"])
    asked = write_table(asked, dataset_folder(spark, data_dir, "requests_to_compare"))
    rooms = encoders.rooms(F.col("oda_sayisi"))
    offered = (cleaning.cleaned(cleaning.listings(spark, data_dir)).filter("fiyat is not null and net_m2 > 0")
               .groupBy("mahalle", rooms["rooms"].alias("rooms"), rooms["living_rooms"].cast("double").alias("living"), "net_m2", "fiyat")
               .agg(F.count("*").alias("weight")))
    step = lambda area: F.floor(F.log(area) / math.log(AREA_STEP))
    # A little more than a tenth, so that rounding of the logarithm loses nothing; the exact test follows.
    steps = F.sequence(step(F.col("area") * 0.8999), step(F.col("area") * 1.1001))
    alike = (asked.select(*kind, "area").distinct().withColumn("step", F.explode(steps))
             .join(offered.withColumn("step", step(F.col("net_m2"))), [*kind, "step"])
             .filter("10 * abs(net_m2 - area) <= area")
             .groupBy(*kind, "area", "fiyat").agg(F.sum("weight").alias("weight")))
    rents = weighted_quantiles(alike, [*kind, "area"], "fiyat", "weight", QUARTILES)
    return asked.join(rents, [*kind, "area"], "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("long").alias("comparables"), *QUARTILES)


def hedonic_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rent index with the mix of flats held constant, beside the plain one; both are 100 in the first month.

    A least-squares fit explains the log rent by log area, month, neighbourhood, rooms,
    age and heating. A month that the data can't set apart from these has a null index.
    """
    kept = cleaning.kept_listings(cleaning.listings(spark, data_dir).select(
        "row_id", "ilan_no", "url", "tarih", "fiyat", "net_m2", "mahalle", "oda_sayisi", "bina_yasi", "isinma"))
    priced = kept.filter("fiyat > 0 and nanvl(net_m2, 0) > 0").withColumns({
        "month": F.trunc("tarih", "month"), "log_rent": F.log1p(F.col("fiyat").cast("double")), "log_area": F.log("net_m2")})
    fit = fit_effects(priced, "log_rent", "log_area", ["month", "mahalle", "oda_sayisi", "bina_yasi", "isinma"])
    months = sorted(value for family, value in fit.place if family == 0)
    index = []
    for month in months:
        at, first = fit.place[0, month], fit.place[0, months[0]]
        change = fit.difference(0, month, months[0])
        index.append((datetime.date.fromisoformat(month), int(fit.rows[at]),
                      100 * math.exp(fit.mean_target[at] - fit.mean_target[first]), None if change is None else 100 * math.exp(change)))
    return spark.createDataFrame(index, "month date, listings long, raw_index double, rent_index double")


def _spelling_key_sql(c: str) -> str:
    return f"lower(translate(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), 'Iİı', 'iii'))"


STANDARDISE_NEIGHBOURHOODS_SQL = f"""
WITH spellings AS (
  SELECT mahalle AS spelling, 1 AS listing FROM listings
  UNION ALL SELECT json_extract_string(body, '$.mahalle'), 0 FROM price_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.mahalle') = 'VARCHAR'
), labels AS (
  SELECT {_spelling_key_sql('label')} AS key, arg_min(label, option_id) AS label FROM form_options WHERE field = 'mahalle' GROUP BY 1
)
SELECT spelling, any_value(label) AS label, sum(listing)::BIGINT AS listings, sum(1 - listing)::BIGINT AS requests
FROM spellings LEFT JOIN labels ON key = {_spelling_key_sql('spelling')}
WHERE spelling IS NOT NULL GROUP BY spelling
"""


def spelling_key(c: Column) -> Column:
    """What two spellings of a name share: outer white space, case and the dots of i don't count."""
    return F.lower(F.translate(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), "Iİı", "iii"))


def with_catalogue_label(df: DataFrame, spelling: str, options: DataFrame, field: str = "mahalle") -> DataFrame:
    """Adds ``label``: the catalogue's label for a spelling, the first one if several match, else null."""
    labels = (options.filter(F.col("field") == field).groupBy(spelling_key(F.col("label")).alias("__key"))
              .agg(F.min_by("label", "option_id").alias("label")))
    return df.join(broadcast_if_small(labels, MAX_OPTIONS), spelling_key(F.col(spelling)) == F.col("__key"), "left").drop("__key")


def _sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.with_parsed_fields(read_table(spark, data_dir, "price_requests").select("received_at", "body"), F.col("body"))


def standardise_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a neighbourhood in listings and requests, with its catalogue label and how often it occurs."""
    listed = read_table(spark, data_dir, "listings").select(F.col("mahalle").alias("spelling"), F.lit(True).alias("listing"))
    sent = _sent(spark, data_dir).select(requests.typed_value("mahalle", "string").alias("spelling"), F.lit(False).alias("listing"))
    # Counting the spelling itself leaves nothing for null, which is then dropped without parsing bodies twice.
    counts = listed.union(sent).groupBy("spelling").agg(
        F.count(F.when(F.col("listing"), F.col("spelling"))).alias("listings"),
        F.count(F.when(~F.col("listing"), F.col("spelling"))).alias("requests")).filter("listings + requests > 0")
    return with_catalogue_label(counts, "spelling", read_table(spark, data_dir, "form_options")).select(
        "spelling", "label", "listings", "requests")


PRICE_REQUEST_DRIFT_SQL = f"""
WITH sent AS (
  SELECT received_at::DATE AS day, CASE WHEN json_type(body, '$.mahalle') = 'VARCHAR' THEN json_extract_string(body, '$.mahalle') END AS mahalle,
         CASE WHEN json_type(body, '$.isinma') = 'VARCHAR' THEN json_extract_string(body, '$.isinma') END AS heating_group
  FROM price_requests WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), listed AS (
  SELECT mahalle, {HEATING_GROUP_SQL} AS heating_group, count(*) AS n FROM ({cleaning.KEPT_LISTINGS_SQL}) kept
  WHERE fiyat IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT day, mahalle, heating_group, count(*) AS requests, 0 AS n FROM sent GROUP BY ALL
  UNION ALL SELECT day, mahalle, heating_group, 0, n FROM listed, (SELECT DISTINCT day FROM sent)
)
SELECT day, mahalle, heating_group, sum(requests)::BIGINT AS requests,
       sum(requests) / sum(sum(requests)) OVER (PARTITION BY day) AS request_share,
       coalesce(sum(n) / (SELECT sum(n) FROM listed), 0) AS listing_share
FROM pairs GROUP BY day, mahalle, heating_group
"""


def price_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how requests spread over neighbourhoods and heating groups, beside how the priced listings do.

    A pair with many requests and few listings is one where the price model has little to go by.
    """
    pair = ["mahalle", "heating_group"]
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    sent = _sent(spark, data_dir).select(
        day.alias("day"), requests.typed_value("mahalle", "string").alias("mahalle"),
        requests.typed_value("isinma", "string").alias("heating_group"), requests.is_object(F.col(requests.VARIANT)).alias("readable"))
    asked = write_table(sent.groupBy("day", *pair).agg(F.count_if("readable").alias("requests")).filter("requests > 0"),
                        dataset_folder(spark, data_dir, "requests_by_day"))
    days = asked.agg(F.collect_set("day").alias("days")).select("days").scalar()
    listed = (cleaning.cleaned(cleaning.listings(spark, data_dir)).filter("fiyat is not null")
              .groupBy("mahalle", encoders.heating_group("isinma").alias("heating_group")).agg(F.count("*").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    offered = listed.withColumn("listing_share", share).select(F.explode(days).alias("day"), *pair, F.lit(0).alias("requests"), "listing_share")
    both = (asked.withColumn("listing_share", F.lit(0.0)).unionByName(offered).groupBy("day", *pair)
            .agg(F.sum("requests").alias("requests"), F.sum("listing_share").alias("listing_share")))
    return both.select("day", *pair, "requests", (F.col("requests") / F.sum("requests").over(Window.partitionBy("day"))).alias("request_share"),
                       "listing_share")
