"""Feature engineering: log target, ratios, floor and age flags, feature statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirastat.functions.stats import as_double
from kirastat.operators._util import q, rows_to_long

ENGINEERED = ["fiyat_log", "m2_per_room", "room_density", "bath_per_room", "floor_ratio",
              "is_top_floor", "is_ground_floor", "is_new", "is_old"]


def log_target(df: DataFrame, col: str = "fiyat", out: str = "fiyat_log", drop: bool = True) -> DataFrame:
    """``out = ln(1 + col)``; the source column is dropped unless ``drop=False``."""
    df = df.withColumn(out, F.log1p(as_double(q(col))))
    return df.drop(col) if drop else df


def inverse_target(c: Column) -> Column:
    """Back from log space: exp(c) - 1, with no bias correction."""
    return F.expm1(c)


def safe_ratio(num: Column, den: Column, on_zero: Column | None = None) -> Column:
    """num / den; null (or ``on_zero``) when den is 0 or an operand is null."""
    r = F.try_divide(as_double(num), as_double(den))
    if on_zero is None:
        return r
    return F.when(as_double(den) > 0, r).otherwise(on_zero)


def ratio_columns(area: Column, rooms: Column, baths: Column) -> dict[str, Column]:
    return {"m2_per_room": safe_ratio(area, rooms),
            "room_density": safe_ratio(rooms, area),
            "bath_per_room": safe_ratio(baths, rooms)}


def floor_ratio_column(floor: Column, count: Column, corrected: bool = False) -> Column:
    """Floor code over floor-count code, null unless the count code is above 0.

    ``corrected=True`` puts both on one scale first: the penthouse is 1,
    otherwise ``greatest(floor - 1, 0) / (count + 1)``.
    """
    if corrected:
        return F.when(floor == 9, F.lit(1.0)).when(
            floor.isNotNull() & count.isNotNull(),
            F.greatest(floor - 1, F.lit(0)).cast("double") / (count + 1))
    return F.when(count > 0, floor.cast("double") / count)


def flag(predicate: Column) -> Column:
    """0/1 integer flag; a null predicate gives 0."""
    return F.coalesce(predicate, F.lit(False)).cast("int")


def floor_flag_columns(floor: Column, count: Column, corrected: bool = False) -> dict[str, Column]:
    if corrected:
        return {"is_top_floor": flag((floor == 9) | (floor - 2 == count)),
                "is_ground_floor": flag(floor == 1)}
    return {"is_top_floor": flag(floor == count), "is_ground_floor": flag(floor == 0)}


def age_flag_columns(age: Column) -> dict[str, Column]:
    return {"is_new": flag(age == 0), "is_old": flag(age >= 4)}


def ratio_features(df: DataFrame, area: str = "net_m2", rooms: str = "toplam_oda",
                   baths: str = "banyo_sayisi") -> DataFrame:
    """Adds m2_per_room, room_density and bath_per_room, null where a denominator is 0 or null."""
    return df.withColumns(ratio_columns(q(area), q(rooms), q(baths)))


def floor_ratio(df: DataFrame, floor: str = "bulundugu_kat", count: str = "kat_sayisi",
                corrected: bool = False, out: str = "floor_ratio") -> DataFrame:
    """Adds the floor code over the floor-count code (see :func:`floor_ratio_column`)."""
    return df.withColumn(out, floor_ratio_column(q(floor), q(count), corrected))


def floor_flags(df: DataFrame, floor: str = "bulundugu_kat", count: str = "kat_sayisi",
                corrected: bool = False) -> DataFrame:
    """Adds is_top_floor and is_ground_floor; missing codes give 0."""
    return df.withColumns(floor_flag_columns(q(floor), q(count), corrected))


def age_flags(df: DataFrame, age: str = "bina_yasi") -> DataFrame:
    """Adds is_new (code 0) and is_old (code 4 and above); a missing code gives 0."""
    return df.withColumns(age_flag_columns(q(age)))


def engineer(transformed: DataFrame, corrected: bool = False) -> DataFrame:
    """Encoded listings to the modelling table: log target plus eight derived features."""
    return (log_target(transformed)
            .transform(ratio_features)
            .transform(floor_ratio, corrected=corrected)
            .transform(floor_flags, corrected=corrected)
            .transform(age_flags))


def feature_stats(df: DataFrame, cols: list[str] = ENGINEERED) -> DataFrame:
    """Mean, sample std, min, max and null count per feature, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = as_double(q(c))
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.count(x).alias(f"n{i}")]
    wide = df.agg(*aggs)
    return rows_to_long(wide, [F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"),
                                        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                                        F.col(f"hi{i}").alias("max"),
                                        (F.col("__rows") - F.col(f"n{i}")).cast("long").alias("nulls"))
                               for i, c in enumerate(cols)])
