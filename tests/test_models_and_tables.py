"""Request bodies with odd JSON, stage tables, wide label sets and models on small tables."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from kirastat.operators import encode, target
from kirastat.plans import cleaning, reports
from kirastat.session import dataset_folder
from kirastat.sources.csv_files import read_listings_csv, write_listings_csv
from kirastat.sources.tables import latest_table, read_table, write_table
from tests.conftest import data_dir

# A request made up for the test.
REQUEST = {"net_m2": 90, "oda_sayisi": 2, "salon_sayisi": 1, "banyo_sayisi": 1, "bina_yasi": 3, "bulundugu_kat": 2,
           "kat_sayisi": 5, "balkon": True, "asansor": False, "otopark": False, "esyali": False,
           "site_icerisinde": False, "isinma": "A", "mahalle": "B"}


def test_a_returned_table_stays_readable_after_later_writes(spark, scratch_dir):
    path = f"{scratch_dir}/stage"
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count(), latest_table(spark, path).count()) == (3, 5, 5)
    with pytest.raises(FileNotFoundError):
        latest_table(spark, f"{scratch_dir}/nothing")


def test_data_folders_in_other_stores_keep_their_name(spark, monkeypatch, tmp_path):
    before = dataset_folder(spark, "store://tables/listings")
    monkeypatch.chdir(tmp_path)
    assert dataset_folder(spark, "store://tables/listings") == before


def test_more_than_a_thousand_labels(spark):
    df = spark.range(1001).select(F.col("id").alias("y"), F.format_string("label %04d", "id").alias("name"))
    assert len(encode.learn_vocabulary(df, "name")) == 1001
    assert target.target_by_label(df, {"name": F.col("name")}, "y").count() == 1001


def test_cleaning_reads_only_its_keys_and_the_columns_that_stay(spark):
    raw = read_table(spark, data_dir("sf0.001"), "listings")
    plan = cleaning.cleaned(raw)._jdf.queryExecution().executedPlan().toString()
    assert "baslik" not in plan and "ilan_no" in plan
    with pytest.raises(ValueError):
        cleaning.cleaned(raw.drop("baslik"))


def test_a_csv_with_other_columns_is_an_error(spark, scratch_dir):
    listings = read_table(spark, data_dir("sf0.001"), "listings").limit(5)
    write_listings_csv(listings.select(*reversed(listings.columns)), f"{scratch_dir}/reordered")
    with pytest.raises(ValueError):
        read_listings_csv(spark, f"{scratch_dir}/reordered").count()


@pytest.fixture(scope="module")
def table(spark):
    """A label that depends on one feature; the other is noise, and one value is missing."""
    df = spark.range(400).select(F.col("id").alias("row_id"), (F.col("id") % 5 + 1).cast("int").alias("fold"),
                                 F.when(F.col("id") > 0, F.col("id") % 7).alias("a"), F.rand(1).alias("b"))
    return df.withColumn("y", F.coalesce(F.col("a"), F.lit(3)) * 2.0 + F.col("b") / 10).cache()


def test_wide_tables_are_written_by_short_methods(spark, scratch_dir, monkeypatch):
    limits, save = [], DataFrameWriter.save
    limit = lambda: int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, path: limits.append(limit()) or save(self, path))
    before = limit()
    write_table(spark.range(3), f"{scratch_dir}/wide")
    assert limits == [8000] and limit() == before


def test_the_model_report_groups_rents_by_indicator_once(spark):
    report = reports.model_eda_report(spark, data_dir("sf0.001"))
    assert "explode(" not in report._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.item, r.metric): r.value for r in report.collect() if r.section in ("by_indicator", "group_spread")}
    assert int(found["mahalle", "groups"]) == sum(item.startswith("mahalle=") and metric == "rows" for item, metric in found)


def test_rents_by_indicator_count_a_row_for_each_that_is_true(spark):
    rows = spark.createDataFrame([(10, True, True), (20, True, None), (60, False, True), (90, None, False)], "y int, a boolean, b boolean")
    found = target.target_by_indicator(rows, {"f": [("a", "A")], "g": [("b", "B")]}, "y").collect()
    assert [tuple(r) for r in found] == [("f", "A", 15.0, 15.0, 2), ("g", "B", 35.0, 35.0, 2)]
