"""Reading and writing raw listings as headed UTF-8 CSV.

The reader applies the declared listings schema (no type inference), parses
quoted fields that hold commas, quotes and line breaks, and turns the usual
missing-value tokens into nulls. The tokens are matched exactly, without
trimming, so values such as ``Yok``, padded text and case variants survive.

Quoted fields may span lines, so each file is parsed by one task
(``multiLine``); a large scrape is read in parallel as many CSV files, one
task per file, and everything after the scan is ordinary Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.sources.tables import LISTINGS_SCHEMA

# Text that stands for a missing value in a CSV field, matched exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Times keep their microseconds in both directions.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# About 100 MB of listings.
FILE_ROWS = 250_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def null_tokens(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Replace every string cell equal to a missing-value token with null."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_listings_csv(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Read headed listings CSV files (with or without a byte-order mark) under ``path``.

    Columns are taken in the declared order, so a header that names others or
    orders them differently is an error. A byte-order mark in front of it is
    ignored.
    """
    header = spark.read.format("csv").options(**_CSV_OPTIONS).option("multiLine", "true").load(path).columns
    names = [c.replace("\ufeff", "") for c in header]
    if names != schema.fieldNames():
        raise ValueError(f"unexpected columns in {path}: {names}")
    reader = spark.read.format("csv").options(**_CSV_OPTIONS).option("multiLine", "true")
    raw = reader.option("mode", "PERMISSIVE").schema(schema).load(path)
    return null_tokens(raw)


def write_listings_csv(df: DataFrame, path: str, byte_order_mark: bool = True) -> None:
    """Write listings as headed UTF-8 CSV, quoting only fields that need it.

    Nulls become empty fields, text is written untrimmed, and times keep
    microseconds. With ``byte_order_mark`` each file starts with U+FEFF,
    carried in front of the first header name. No file gets more than
    ``FILE_ROWS`` rows, since each is read by one task.
    """
    out = df
    if byte_order_mark:
        first = df.columns[0]
        out = df.withColumnRenamed(first, "\ufeff" + first)
    out.write.mode("overwrite").format("csv").options(**_CSV_OPTIONS).option("maxRecordsPerFile", FILE_ROWS).save(path)
