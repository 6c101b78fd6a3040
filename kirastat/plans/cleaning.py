"""Cleaning jobs: two-pass keep-first dedup of raw listings and fixed column drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.functions import vocab
from kirastat.operators import quality, ranks
from kirastat.session import dataset_folder
from kirastat.sources.tables import read_table, write_table

DEDUP_KEYS = ["ilan_no", "url"]
ORDER = "row_id"

# The rows kept by the two sequential keep-first passes (by listing id, then URL).
KEPT_LISTINGS_SQL = """
WITH by_id AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY ilan_no ORDER BY row_id) = 1
)
SELECT * FROM by_id
QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_id) = 1
"""

CLEAN_LISTINGS_SQL = f"""
SELECT row_id, mahalle, fiyat, net_m2, oda_sayisi, bina_yasi, bulundugu_kat, kat_sayisi,
       banyo_sayisi, balkon, asansor, otopark, esyali, site_icerisinde,
       kullanim_durumu, tapu_durumu, isinma
FROM ({KEPT_LISTINGS_SQL}) kept
ORDER BY row_id
"""

CLEANING_AUDIT_SQL = f"""
WITH by_id AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY ilan_no ORDER BY row_id) = 1
), kept AS ({KEPT_LISTINGS_SQL})
SELECT (SELECT count(*) FROM listings)::BIGINT AS rows_in,
       ((SELECT count(*) FROM listings) - (SELECT count(*) FROM by_id))::BIGINT AS removed_by_id,
       ((SELECT count(*) FROM by_id) - (SELECT count(*) FROM kept))::BIGINT AS removed_by_url,
       (SELECT count(*) FROM kept)::BIGINT AS rows_out,
       28::INT AS columns_in, 7::INT AS dropped_metadata, 4::INT AS dropped_constant,
       1::INT AS dropped_correlated, 16::INT AS columns_out
"""

RENT_BY_NEIGHBOURHOOD_SQL = f"""
SELECT mahalle, count(fiyat)::BIGINT AS listings, avg(fiyat) AS mean_rent,
       quantile_cont(fiyat, 0.5) AS median_rent
FROM ({KEPT_LISTINGS_SQL}) kept
WHERE mahalle IS NOT NULL
GROUP BY mahalle
ORDER BY mean_rent DESC NULLS LAST, mahalle
"""


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def kept_listings(raw: DataFrame) -> DataFrame:
    """All columns of the rows kept by the id pass, then the URL pass."""
    return quality.dedup_keep_first(raw, DEDUP_KEYS, ORDER)


def cleaned(raw: DataFrame) -> DataFrame:
    """Kept rows with the twelve non-feature columns dropped (row_id + 16 columns)."""
    wanted = quality.drop_columns(raw, vocab.DROP_GROUPS).columns
    # The passes read only their keys and the columns that stay.
    read = [*wanted, *(k for k in DEDUP_KEYS if k not in wanted)]
    return kept_listings(raw.select(*read)).select(*wanted)


def audit(raw: DataFrame) -> DataFrame:
    return quality.cleaning_audit(raw, DEDUP_KEYS, ORDER, vocab.DROP_GROUPS, pass_names=["id", "url"])


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings, drop fixed columns, write the cleaned table.

    The audit of rows and columns is written beside the table. Returns the
    cleaned table read back from storage.
    """
    raw = listings(spark, data_dir)
    write_table(audit(raw), dataset_folder(spark, data_dir, "cleaning_audit"))
    return write_table(cleaned(raw), dataset_folder(spark, data_dir, "cleaned"))


def cleaning_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape month: rows read, removed by the listing-id pass, removed by the URL pass, kept.

    Shows whether re-scrapes and relistings grow over time. Every row counts
    in the month of its own scrape time. The passes run on the key columns
    only; the three stages are tagged, unioned and counted in one aggregate,
    and the shared first pass is one shuffle that the plan reuses.
    """
    raw = listings(spark, data_dir).select("row_id", "ilan_no", "url", "tarih")
    by_id = quality.keep_first(raw, DEDUP_KEYS[0], ORDER)
    kept = quality.keep_first(by_id, DEDUP_KEYS[1], ORDER)
    month = F.date_format("tarih", "yyyy-MM").alias("month")
    tagged = (raw.select(month, F.lit(0).alias("stage"))
              .unionByName(by_id.select(month, F.lit(1).alias("stage")))
              .unionByName(kept.select(month, F.lit(2).alias("stage"))))
    counts = tagged.groupBy("month").agg(*[F.count_if(F.col("stage") == i).cast("long").alias(n)
                                           for i, n in enumerate(["rows_in", "after_id", "rows_out"])])
    return (counts.select("month", "rows_in",
                          (F.col("rows_in") - F.col("after_id")).alias("removed_by_id"),
                          (F.col("after_id") - F.col("rows_out")).alias("removed_by_url"),
                          "rows_out", (F.col("rows_out") * 100.0 / F.col("rows_in")).alias("kept_pct"))
            .orderBy("month"))


CLEANING_DRIFT_SQL = """
WITH raw AS (SELECT row_id, ilan_no, url, tarih FROM listings),
by_id AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY ilan_no ORDER BY row_id) = 1),
kept AS (SELECT * FROM by_id QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_id) = 1),
tagged AS (
  SELECT strftime(tarih, '%Y-%m') AS month, 0 AS stage FROM raw
  UNION ALL SELECT strftime(tarih, '%Y-%m'), 1 FROM by_id
  UNION ALL SELECT strftime(tarih, '%Y-%m'), 2 FROM kept
), counts AS (
  SELECT month, count(*) FILTER (WHERE stage = 0) AS rows_in, count(*) FILTER (WHERE stage = 1) AS after_id,
         count(*) FILTER (WHERE stage = 2) AS rows_out
  FROM tagged GROUP BY month
)
SELECT month, rows_in::BIGINT AS rows_in, (rows_in - after_id)::BIGINT AS removed_by_id,
       (after_id - rows_out)::BIGINT AS removed_by_url, rows_out::BIGINT AS rows_out,
       100.0 * rows_out / rows_in AS kept_pct
FROM counts ORDER BY month
"""


def rent_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median rent and priced listings per scrape month and neighbourhood, after dedup.

    Follows the market over the year. Neighbourhoods are taken as stored;
    rows without a neighbourhood are left out.
    """
    kept = kept_listings(listings(spark, data_dir).select("row_id", "ilan_no", "url", "mahalle", "fiyat", "tarih"))
    return (kept.filter(F.col("mahalle").isNotNull())
            .groupBy(F.date_format("tarih", "yyyy-MM").alias("month"), "mahalle")
            .agg(F.count("fiyat").cast("long").alias("listings"),
                 F.avg("fiyat").alias("mean_rent"),
                 F.median("fiyat").cast("double").alias("median_rent"))
            .orderBy("month", "mahalle"))


RENT_TREND_BY_MONTH_SQL = f"""
SELECT strftime(tarih, '%Y-%m') AS month, mahalle, count(fiyat)::BIGINT AS listings, avg(fiyat) AS mean_rent,
       quantile_cont(fiyat, 0.5) AS median_rent
FROM ({KEPT_LISTINGS_SQL}) kept
WHERE mahalle IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape day: rows, rows that arrived late and the longest delay in hours.

    A row is late when an earlier row (lower row_id) was scraped after it; its
    delay is the gap to the latest such earlier scrape. The longest delay is
    what a watermark on scrape time must allow for a stream to keep late rows.
    """
    flagged = quality.late_arrivals(listings(spark, data_dir).select("row_id", "tarih"))
    delay = F.when(F.col("is_late"), F.timestamp_diff("MICROSECOND", F.col("tarih"), F.col("prior_max")) / 3.6e9)
    per_day = flagged.groupBy(F.to_date("tarih").alias("scrape_day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("is_late")).cast("long").alias("late_rows"),
        F.max(delay).alias("max_delay_hours"))
    return (per_day.select("scrape_day", "rows", "late_rows",
                           (F.col("late_rows") * 100.0 / F.col("rows")).alias("late_pct"), "max_delay_hours")
            .orderBy("scrape_day"))


LATE_ARRIVALS_BY_DAY_SQL = """
WITH flagged AS (
  SELECT tarih, max(tarih) OVER (ORDER BY row_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM listings
)
SELECT CAST(tarih AS DATE) AS scrape_day, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE tarih < prior_max))::BIGINT AS late_rows,
       100.0 * count(*) FILTER (WHERE tarih < prior_max) / count(*) AS late_pct,
       max(CASE WHEN tarih < prior_max THEN date_diff('microseconds', tarih, prior_max) / 3.6e9 END) AS max_delay_hours
FROM flagged GROUP BY 1 ORDER BY 1
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, removed by the id and URL passes and out; columns dropped per reason."""
    return audit(listings(spark, data_dir))


def rent_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median rent and priced-listing count per neighbourhood, after dedup."""
    kept = kept_listings(listings(spark, data_dir).select("row_id", "ilan_no", "url", "mahalle", "fiyat"))
    return (kept.filter(F.col("mahalle").isNotNull())
            .groupBy("mahalle")
            .agg(F.count("fiyat").cast("long").alias("listings"),
                 F.avg("fiyat").alias("mean_rent"),
                 F.median("fiyat").cast("double").alias("median_rent"))
            .orderBy(F.desc_nulls_last("mean_rent"), "mahalle"))


REPAIR_RENT_TYPOS_SQL = f"""
WITH priced AS (SELECT row_id, mahalle, fiyat, fiyat / net_m2 AS per_m2 FROM ({KEPT_LISTINGS_SQL}) kept
                WHERE fiyat > 0 AND net_m2 > 0),
judged AS (SELECT *, round(log10(per_m2 / median(per_m2) OVER (PARTITION BY mahalle)))::INT AS power FROM priced)
SELECT row_id, mahalle, fiyat, power, fiyat / pow(10.0::DOUBLE, power) AS suggested_rent FROM judged WHERE power <> 0
"""


def repair_rent_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose rent is a power of ten off its neighbourhood's median per square metre.

    ``suggested_rent`` is the rent without the surplus or missing zeros.
    """
    priced = (cleaned(listings(spark, data_dir)).filter("fiyat > 0 and net_m2 > 0")
              .select("row_id", "mahalle", "fiyat", (F.col("fiyat") / F.col("net_m2")).alias("per_m2")))
    medians = ranks.group_medians(priced, "mahalle", "per_m2")
    power = F.round(F.log10(F.col("per_m2") / F.col("median"))).cast("int")
    return (priced.join(medians, priced["mahalle"].eqNullSafe(medians["group"])).withColumn("power", power)
            .filter("power <> 0")
            .select("row_id", "mahalle", "fiyat", "power", (F.col("fiyat") / F.pow(F.lit(10.0), "power")).alias("suggested_rent")))
