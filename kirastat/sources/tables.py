"""Reading the input tables and writing stage tables."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirastat.session import short_methods

LISTINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("evin_durumu", T.StringType()),
    T.StructField("il", T.StringType()),
    T.StructField("ilce", T.StringType()),
    T.StructField("mahalle", T.StringType()),
    T.StructField("baslik", T.StringType()),
    T.StructField("fiyat", T.LongType()),
    T.StructField("ilan_no", T.LongType()),
    T.StructField("emlak_tipi", T.StringType()),
    T.StructField("brut_m2", T.DoubleType()),
    T.StructField("net_m2", T.DoubleType()),
    T.StructField("oda_sayisi", T.StringType()),
    T.StructField("bina_yasi", T.StringType()),
    T.StructField("bulundugu_kat", T.StringType()),
    T.StructField("kat_sayisi", T.StringType()),
    T.StructField("banyo_sayisi", T.DoubleType()),
    T.StructField("balkon", T.StringType()),
    T.StructField("asansor", T.StringType()),
    T.StructField("otopark", T.StringType()),
    T.StructField("esyali", T.StringType()),
    T.StructField("site_icerisinde", T.StringType()),
    T.StructField("kullanim_durumu", T.StringType()),
    T.StructField("tapu_durumu", T.StringType()),
    T.StructField("isinma", T.StringType()),
    T.StructField("ilan_sahibi", T.StringType()),
    T.StructField("telefon_is", T.StringType()),
    T.StructField("telefon_cep", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("tarih", T.TimestampNTZType()),
])

LISTINGS_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# The 28 data columns: every listings column but the row identity.
LISTINGS_DATA_COLUMNS = [c for c in LISTINGS_COLUMNS if c != "row_id"]

PRICE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("body", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Projections and filters applied later are pushed into the scan by
    Catalyst, so callers select only the columns they need.
    """
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write a new version of a stage table and return it read back from storage.

    Each call writes its own folder below ``path``, so tables returned earlier
    stay readable. Reading back cuts the lineage: later stages start from the
    written files instead of recomputing the plan (and survive executor loss).
    """
    version = os.path.join(path, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    with short_methods(df.sparkSession):
        writer.save(version)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').schema(df.schema)
    return reader.load(version)


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest completely written version of a stage table."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [f.getPath().toString() for f in files.listStatus(where)] if files.exists(where) else []
    written = [v for v in versions if path_exists(spark, os.path.join(v, "_SUCCESS"))]
    if not written:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(max(written))


def stream_source(data_dir: str, name: str) -> str:
    """A path a file stream can watch for one table.

    File stream sources watch a folder or a glob pattern. A table stored as
    a folder of files is watched as is; a single-file table is watched
    through a glob that matches only that file.
    """
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
