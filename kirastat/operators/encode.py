"""Encoding listings for modelling: rooms, amenities, heating, ordinals, one-hot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirastat.functions import encoders, vocab
from kirastat.operators._util import q

# Encoders of the raw listing columns: column -> expression giving null when unmapped.
ENCODERS = {
    "oda_sayisi": lambda c: encoders.rooms(c)["total_rooms"],
    "isinma": encoders.heating_group,
    "bina_yasi": encoders.age_code,
    "kat_sayisi": encoders.floor_count_code,
    "bulundugu_kat": encoders.floor_code,
    **{a: encoders.yes_no for a in vocab.AMENITY_COLUMNS},
}



def parse_rooms(df: DataFrame, col: str = "oda_sayisi") -> DataFrame:
    """Adds rooms (double), living_rooms (int) and total_rooms (double) from a room label."""
    r = encoders.rooms(q(col))
    return df.withColumns({"rooms": r["rooms"], "living_rooms": r["living_rooms"],
                           "total_rooms": r["total_rooms"]})


def encode_boolean(df: DataFrame, cols: list[str], true: str = vocab.YES, false: str = vocab.NO) -> DataFrame:
    """Exact yes/no labels to booleans, anything else null; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: encoders.yes_no(q(c), true, false) for c in present})


def map_categories(df: DataFrame, col: str, mapping: dict[str, str], out: str | None = None) -> DataFrame:
    """Exact-label lookup in a literal map; unknown labels give null."""
    return df.withColumn(out or col, F.try_element_at(encoders.literal_map(mapping), q(col)))


def encode_building_age(df: DataFrame, col: str = "bina_yasi", out: str | None = None) -> DataFrame:
    """Building-age label to ordinal code 0-6; unknown labels give null."""
    return df.withColumn(out or col, encoders.age_code(q(col)))


def encode_floor_count(df: DataFrame, col: str = "kat_sayisi", out: str | None = None) -> DataFrame:
    """Storeys of the building to ordinal code 0-6; unknown values give null."""
    return df.withColumn(out or col, encoders.floor_count_code(q(col)))


def encode_floor(df: DataFrame, col: str = "bulundugu_kat", out: str | None = None,
                 corrected: bool = False) -> DataFrame:
    """The flat's floor, by name or number, to position code 0-9; unknown values give null."""
    return df.withColumn(out or col, encoders.floor_code(q(col), corrected))


def unmapped_values(df: DataFrame, encoders_by_column: dict = ENCODERS) -> DataFrame:
    """Per column, each non-null raw value its encoder turns into null, with row counts."""
    cols = [c for c in encoders_by_column if c in df.columns]
    entries = [F.when(q(c).isNotNull() & encoders_by_column[c](q(c)).isNull(),
                      F.struct(F.lit(c).alias("column_name"), q(c).alias("value")))
               for c in cols]
    long = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
    return (long.groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .orderBy("column_name", F.desc("rows"), "value"))


def learn_vocabulary(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of ``col`` (code-point order).

    The values name the columns of the encoded table, so they are collected.
    """
    values = df.select(q(col).alias("v")).filter(F.col("v").isNotNull()).distinct().orderBy("v").collect()
    return [r.v for r in values]


def one_hot_names(prefix: str, vocabulary: list[str]) -> list[str]:
    """Safe indicator names ``<prefix>_<position>``; labels can differ only in case or spaces."""
    return [f"{prefix}_{i}" for i in range(len(vocabulary))]


def one_hot_columns(value: Column, prefix: str, vocabulary: list[str]) -> dict[str, Column]:
    """One boolean per vocabulary entry; a null or unseen value gives all false."""
    return {name: F.coalesce(value == label, F.lit(False))
            for name, label in zip(one_hot_names(prefix, vocabulary), vocabulary)}


def one_hot(df: DataFrame, col: str, prefix: str | None = None,
            vocabulary: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Replace ``col`` by one boolean per sorted non-null value; returns (table, vocabulary)."""
    vocabulary = vocabulary if vocabulary is not None else learn_vocabulary(df, col)
    cols = one_hot_columns(q(col), prefix or col, vocabulary)
    return df.withColumns(cols).drop(col), vocabulary


def one_hot_fixed(df: DataFrame, col: str, vocabulary: list[str], prefix: str | None = None) -> DataFrame:
    """0/1 indicators against a given vocabulary; unseen values give all zeros."""
    cols = one_hot_columns(q(col), prefix or col, vocabulary)
    return df.withColumns({k: v.cast("int") for k, v in cols.items()})


def decode_one_hot(df: DataFrame, columns: list[str], labels: list[str], out: str) -> DataFrame:
    """Label of the first true indicator; a row with none true gets the first label."""
    if not columns:
        raise ValueError("no indicator columns to decode")
    whens = [F.when(F.coalesce(q(c), F.lit(False)), F.lit(l)) for c, l in zip(columns, labels)]
    return df.withColumn(out, F.coalesce(*whens, F.lit(labels[0])))


def transform_listings(cleaned: DataFrame, corrected: bool = False,
                       vocabularies: dict[str, list[str]] | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Cleaned listings to the encoded modelling table (row count unchanged).

    Drops the two profile-only columns; parses rooms into bedrooms, living
    rooms and total; encodes amenities, heating groups (one-hot), age,
    floor-count and floor ordinals; one-hot encodes the neighbourhood.
    Returns the table and the learned one-hot vocabularies.
    """
    df = cleaned.drop(*[c for c in vocab.PROFILE_ONLY_COLUMNS if c in cleaned.columns])
    r = encoders.rooms(q("oda_sayisi"))
    df = df.withColumns({
        "fiyat": q("fiyat").cast("long"),
        "net_m2": q("net_m2").cast("double"),
        "oda_sayisi": r["rooms"],
        "bina_yasi": encoders.age_code(q("bina_yasi")),
        "bulundugu_kat": encoders.floor_code(q("bulundugu_kat"), corrected),
        "kat_sayisi": encoders.floor_count_code(q("kat_sayisi")),
        "banyo_sayisi": q("banyo_sayisi").cast("double"),
        **{a: encoders.yes_no(q(a)) for a in vocab.AMENITY_COLUMNS},
        "salon_sayisi": r["living_rooms"],
        "toplam_oda": r["total_rooms"],
        "isinma": encoders.heating_group(q("isinma")),
    })
    vocabularies = dict(vocabularies or {})
    if "isinma" not in vocabularies:
        vocabularies["isinma"] = learn_vocabulary(df, "isinma")
    if "mahalle" not in vocabularies:
        vocabularies["mahalle"] = learn_vocabulary(df, "mahalle")
    df = df.withColumns(one_hot_columns(q("isinma"), "isinma", vocabularies["isinma"])).drop("isinma")
    df = df.withColumns(one_hot_columns(q("mahalle"), "mahalle", vocabularies["mahalle"])).drop("mahalle")
    return df, vocabularies
