"""Data-quality audits and cleaning: null audits, keep-first dedup, drops, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirastat.operators._util import check_columns, q, rows_to_long


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows grouped by their number of null cells, with per-column null counts.

    One scan and one tiny shuffle (at most ``len(cols) + 1`` groups) carry
    everything the three null reports need: ``k`` (nulls in the row),
    ``rows`` and one ``n__<column>`` null count per column.
    """
    cols = cols or df.columns
    flags = [F.col(c).isNull().cast("int").alias(f"n__{c}") for c in cols]
    k = sum((F.col(f"n__{c}") for c in cols), F.lit(0)).cast("int")
    return (df.select(*flags)
            .withColumn("k", k)
            .groupBy("k")
            .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"n__{c}").alias(f"n__{c}") for c in cols]))


def nulls_by_column(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count, % of all rows and non-null count for columns with a null."""
    cols = cols or df.columns
    prof = null_profile(df, cols)
    totals = prof.agg(F.sum("rows").alias("rows"), *[F.sum(f"n__{c}").alias(c) for c in cols])
    long = rows_to_long(totals, [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(q(c), F.lit(0)).cast("long").alias("null_count"),
                 F.col("rows").cast("long").alias("rows"))
        for c in cols])
    return (long.filter(F.col("null_count") > 0)
            .select("column_name", "null_count",
                    (F.col("null_count") * 100.0 / F.col("rows")).alias("null_pct"),
                    (F.col("rows") - F.col("null_count")).alias("non_null"))
            .orderBy(F.desc("null_count"), "column_name"))


def nulls_by_row(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Histogram of null cells per row, complete rows left out, ascending."""
    prof = null_profile(df, cols)
    return (prof.filter(F.col("k") >= 1)
            .select(F.col("k").cast("int").alias("nulls_per_row"), F.col("rows").cast("long").alias("rows"))
            .orderBy("nulls_per_row"))


def null_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null cells of all cells, rows with and without nulls, columns with nulls."""
    cols = cols or df.columns
    prof = null_profile(df, cols)
    agg = prof.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.col("k") * F.col("rows")).cast("long").alias("null_cells"),
        F.sum(F.when(F.col("k") > 0, F.col("rows")).otherwise(0)).cast("long").alias("rows_with_nulls"),
        *[F.sum(f"n__{c}").alias(f"n__{c}") for c in cols])
    with_nulls = sum((F.when(F.col(f"n__{c}") > 0, 1).otherwise(0) for c in cols), F.lit(0))
    rows = F.coalesce(F.col("rows"), F.lit(0))
    total = rows * len(cols)
    return agg.select(
        total.cast("long").alias("total_cells"),
        F.coalesce(F.col("null_cells"), F.lit(0)).alias("null_cells"),
        F.try_divide(F.col("null_cells") * 100.0, total).alias("null_pct"),
        F.coalesce(F.col("rows_with_nulls"), F.lit(0)).alias("rows_with_nulls"),
        (rows - F.coalesce(F.col("rows_with_nulls"), F.lit(0))).cast("long").alias("complete_rows"),
        with_nulls.cast("int").alias("columns_with_nulls"))


def keep_first(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each value of ``key``.

    Null keys form one group, as in the original keep-first. Implemented as a
    grouped ``min_by`` over the whole row: partial aggregation collapses a hot
    key to one candidate per map task before the shuffle, so a key holding a
    large share of the rows never lands whole in one task. Exact copies of a
    row collapse to one.
    """
    cols = df.columns
    return (df.groupBy(q(key).alias("__key"))
            .agg(F.min_by(F.struct(*[q(c) for c in cols]), q(order_by)).alias("__row"))
            .select("__row.*"))


def dedup_keep_first(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Sequential keep-first passes: first per ``keys[0]``, then among those per ``keys[1]``..."""
    out = df
    for key in keys:
        out = keep_first(out, key, order_by)
    return out


def drop_columns(df: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    """Drop fixed lists of columns; a name that is not a column is an error."""
    names = [c for cols in groups.values() for c in cols]
    check_columns(df, names)
    return df.drop(*names)


def cleaning_audit(df: DataFrame, keys: list[str], order_by: str,
                   drops: dict[str, list[str]], pass_names: list[str] | None = None,
                   identity: str = "row_id") -> DataFrame:
    """Rows in, removed by each keep-first pass and out; columns dropped per reason.

    ``pass_names`` name the passes in the output (``removed_by_<name>``);
    they default to the key names. Column counts leave out ``identity``.
    """
    check_columns(df, [c for cols in drops.values() for c in cols])
    pass_names = pass_names or keys
    # Counting survivors needs only the keys and the order, never whole rows.
    stages = [df.select(*[q(c) for c in dict.fromkeys([*keys, order_by])])]
    for key in keys:
        stages.append(keep_first(stages[-1], key, order_by))
    survivors = [s.select(F.count(F.lit(1))).scalar() for s in stages[1:]]
    data_cols = [c for c in df.columns if c != identity]
    out = [F.col("rows_in")]
    before = F.col("rows_in")
    for name, after in zip(pass_names, survivors):
        out.append((before - after).cast("long").alias(f"removed_by_{name}"))
        before = after
    out.append(before.cast("long").alias("rows_out"))
    out.append(F.lit(len(data_cols)).cast("int").alias("columns_in"))
    for reason, cols in drops.items():
        out.append(F.lit(len(cols)).cast("int").alias(f"dropped_{reason}"))
    n_dropped = sum(len(cols) for cols in drops.values())
    out.append(F.lit(len(data_cols) - n_dropped).cast("int").alias("columns_out"))
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows_in")).select(*out)


def row_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that only equal rows have equal input.

    Columns hold numbers, texts, times or booleans, not nested values.
    """
    kinds = dict(df.dtypes)
    # Adding zero turns -0.0 into 0.0, which equals it.
    texts = [(q(c) + F.lit(0).cast(kinds[c]) if kinds[c] in ("float", "double") else q(c)).cast("string") for c in cols]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows equal to an earlier row on every one of ``cols`` (nulls equal nulls).

    Rows are grouped by the SHA-256 of their values, so that tasks hold 32 bytes a row and not its texts.
    """
    groups = df.select(row_digest(df, cols).alias("digest")).groupBy("digest").count()
    return (groups.agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("duplicate_rows"))
            .select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
                    F.try_divide(F.col("duplicate_rows") * 100.0, F.col("rows")).alias("duplicate_pct")))


def late_arrivals(df: DataFrame, order_col: str = "row_id", time_col: str = "tarih",
                  buckets: int = 4096) -> DataFrame:
    """Adds ``prior_max`` (latest ``time_col`` among rows earlier in ``order_col``) and ``is_late``.

    A row is late when its time is before that of some earlier row. A running
    maximum over the whole table in one ordered window would run in a single
    task, so the order range is cut into ``buckets`` equal ranges: the latest
    time per bucket gives each bucket the maximum of all earlier buckets (a
    window over the small bucket table, broadcast back), and the running
    maximum inside a bucket is a window partitioned by bucket. Copies (equal
    ``order_col``) do not count as earlier than each other.
    """
    bounds = df.agg(F.min(q(order_col)).alias("lo"), F.max(q(order_col)).alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    width = max(1, -(-(hi - lo + 1) // buckets))
    keyed = df.withColumn("__b", F.floor((q(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    per_bucket = keyed.groupBy("__b").agg(F.max(q(time_col)).alias("__bmax"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("__b", F.max("__bmax").over(before).alias("__prefix"))
    within = Window.partitionBy("__b").orderBy(q(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    joined = keyed.join(F.broadcast(prefix), "__b")
    prior = F.greatest(F.max(q(time_col)).over(within), F.col("__prefix"))
    return (joined.withColumn("prior_max", prior)
            .withColumn("is_late", F.coalesce(q(time_col) < F.col("prior_max"), F.lit(False)))
            .drop("__b", "__prefix"))
