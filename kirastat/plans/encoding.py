"""Encoding and feature jobs over listings, and the encoded and modelling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.functions import encoders, vocab
from kirastat.operators import encode, features
from kirastat.session import dataset_folder
from kirastat.sources.tables import latest_table, read_table, write_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _case(c: str, mapping: dict, cast: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN {v if not isinstance(v, str) else repr(v)}" for k, v in mapping.items())
    return f"(CASE {whens} END)::{cast}"


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _positive_int_sql(c: str) -> str:
    t = _trimmed(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) > 0 "
            f"THEN TRY_CAST({t} AS BIGINT) END)")


def _bins_sql(n: str, offset: int) -> str:
    whens = " ".join(f"WHEN {n} <= {u} THEN {offset + i}" for i, u in enumerate(vocab.STOREY_BIN_UPPER))
    return f"(CASE WHEN {n} IS NULL THEN NULL {whens} ELSE {offset + len(vocab.STOREY_BIN_UPPER)} END)"


def _count_code_sql(c: str) -> str:
    return (f"(CASE WHEN {_trimmed(c)} = '{vocab.THIRTY_PLUS}' THEN 6 "
            f"ELSE {_bins_sql(_positive_int_sql(c), 0)} END)::INT")


def _floor_code_sql(c: str) -> str:
    t = _trimmed(c)
    names = lambda xs: ", ".join(f"'{x}'" for x in xs)
    return (f"(CASE WHEN {t} IN ({names(vocab.BASEMENT_FLOORS)}) THEN 0 "
            f"WHEN {t} IN ({names(vocab.GROUND_FLOORS)}) THEN 1 WHEN {t} = '{vocab.PENTHOUSE_FLOOR}' THEN 9 "
            f"ELSE {_bins_sql(_positive_int_sql(c), 2)} END)::INT")


_ROOMS = {k: b for k, (b, _) in vocab.ROOM_LABELS.items()}
_LIVING = {k: l for k, (_, l) in vocab.ROOM_LABELS.items()}
_TOTAL = {k: b + l for k, (b, l) in vocab.ROOM_LABELS.items()}
_TOTAL_ROOMS_SQL = _case("oda_sayisi", _TOTAL, "DOUBLE")
_AGE_SQL = _case("bina_yasi", vocab.AGE_CODES, "INT")


def _yes_no_sql(c: str) -> str:
    return f"(CASE WHEN {c} = '{vocab.YES}' THEN true WHEN {c} = '{vocab.NO}' THEN false END)"


def _heating_sql(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in vocab.HEATING_GROUPS.items())
    return f"(CASE {whens} END)"


ROOMS_SQL = _case("oda_sayisi", _ROOMS, "DOUBLE")
LIVING_ROOMS_SQL = _case("oda_sayisi", _LIVING, "INT")
HEATING_GROUP_SQL = _heating_sql("isinma")

PARSE_ROOMS_SQL = f"""
SELECT row_id, oda_sayisi, {ROOMS_SQL} AS rooms, {LIVING_ROOMS_SQL} AS living_rooms, {_TOTAL_ROOMS_SQL} AS total_rooms
FROM listings
"""

ENCODE_AMENITIES_SQL = ("SELECT row_id, " + ", ".join(f"{_yes_no_sql(a)} AS {a}" for a in vocab.AMENITY_COLUMNS)
                        + " FROM listings")

GROUP_HEATING_SQL = f"SELECT row_id, isinma, {HEATING_GROUP_SQL} AS heating_group FROM listings"

ENCODE_BUILDING_AGE_SQL = f"SELECT row_id, bina_yasi, {_AGE_SQL} AS age_code FROM listings"

ENCODE_FLOOR_COUNT_SQL = f"SELECT row_id, kat_sayisi, {_count_code_sql('kat_sayisi')} AS count_code FROM listings"

ENCODE_FLOOR_SQL = f"SELECT row_id, bulundugu_kat, {_floor_code_sql('bulundugu_kat')} AS floor_code FROM listings"

_ENCODED_SQL = {
    "oda_sayisi": _TOTAL_ROOMS_SQL,
    "isinma": _heating_sql("isinma"),
    "bina_yasi": _AGE_SQL,
    "kat_sayisi": _count_code_sql("kat_sayisi"),
    "bulundugu_kat": _floor_code_sql("bulundugu_kat"),
    **{a: _yes_no_sql(a) for a in vocab.AMENITY_COLUMNS},
}

UNMAPPED_VALUES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows FROM listings "
    f"WHERE {c} IS NOT NULL AND {e} IS NULL GROUP BY {c}"
    for c, e in _ENCODED_SQL.items()) + ") ORDER BY column_name, rows DESC, value"

DECODE_ONE_HOT_SQL = """
SELECT row_id, mahalle, coalesce(mahalle, (SELECT min(mahalle) FROM listings)) AS decoded FROM listings
"""

LOG_TARGET_SQL = "SELECT row_id, fiyat, ln(1 + fiyat) AS fiyat_log FROM listings"

RATIO_FEATURES_SQL = f"""
SELECT row_id,
       CASE WHEN t <> 0 THEN net_m2 / t END AS m2_per_room,
       CASE WHEN net_m2 <> 0 THEN t / net_m2 END AS room_density,
       CASE WHEN t <> 0 THEN banyo_sayisi / t END AS bath_per_room
FROM (SELECT row_id, net_m2, banyo_sayisi, {_TOTAL_ROOMS_SQL} AS t FROM listings)
"""

_CODES_SQL = (f"SELECT row_id, {_floor_code_sql('bulundugu_kat')} AS floor_code, "
              f"{_count_code_sql('kat_sayisi')} AS count_code, {_AGE_SQL} AS age_code FROM listings")

FLOOR_RATIO_SQL = f"""
SELECT row_id, floor_code, count_code, CASE WHEN count_code > 0 THEN floor_code / count_code END AS floor_ratio
FROM ({_CODES_SQL})
"""

FLOOR_FLAGS_SQL = f"""
SELECT row_id, coalesce(floor_code = count_code, false)::INT AS is_top_floor,
       coalesce(floor_code = 0, false)::INT AS is_ground_floor
FROM ({_CODES_SQL})
"""

AGE_FLAGS_SQL = f"""
SELECT row_id, coalesce(age_code = 0, false)::INT AS is_new, coalesce(age_code >= 4, false)::INT AS is_old
FROM ({_CODES_SQL})
"""

FEATURE_STATS_SQL = f"""
WITH c AS (
  SELECT fiyat, net_m2, banyo_sayisi, {_TOTAL_ROOMS_SQL} AS t, {_floor_code_sql('bulundugu_kat')} AS floor_code,
         {_count_code_sql('kat_sayisi')} AS count_code, {_AGE_SQL} AS age_code
  FROM listings
), f AS (
  SELECT ln(1 + fiyat) AS fiyat_log,
         CASE WHEN t <> 0 THEN net_m2 / t END AS m2_per_room,
         CASE WHEN net_m2 <> 0 THEN t / net_m2 END AS room_density,
         CASE WHEN t <> 0 THEN banyo_sayisi / t END AS bath_per_room,
         CASE WHEN count_code > 0 THEN floor_code / count_code END AS floor_ratio,
         coalesce(floor_code = count_code, false)::INT AS is_top_floor,
         coalesce(floor_code = 0, false)::INT AS is_ground_floor,
         coalesce(age_code = 0, false)::INT AS is_new,
         coalesce(age_code >= 4, false)::INT AS is_old
  FROM c
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
    f"max({c})::DOUBLE AS max, (count(*) - count({c}))::BIGINT AS nulls FROM f"
    for c in features.ENGINEERED)


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedrooms, living rooms and total rooms from the closed list of room labels."""
    df = encode.parse_rooms(_listings(spark, data_dir).select("row_id", "oda_sayisi"))
    return df.select("row_id", "oda_sayisi", "rooms", "living_rooms", "total_rooms")


def encode_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five yes/no amenity columns as booleans; anything unexpected is null."""
    df = _listings(spark, data_dir).select("row_id", *vocab.AMENITY_COLUMNS)
    return encode.encode_boolean(df, vocab.AMENITY_COLUMNS)


def group_heating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating label folded into one of six heating groups."""
    df = _listings(spark, data_dir).select("row_id", "isinma")
    return encode.map_categories(df, "isinma", vocab.HEATING_GROUPS, out="heating_group")


def encode_building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building-age label to ordinal code 0-6."""
    df = _listings(spark, data_dir).select("row_id", "bina_yasi")
    return encode.encode_building_age(df, "bina_yasi", out="age_code")


def encode_floor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storey count of the building to ordinal code 0-6."""
    df = _listings(spark, data_dir).select("row_id", "kat_sayisi")
    return encode.encode_floor_count(df, "kat_sayisi", out="count_code")


def encode_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat's floor to ordinal position code 0-9."""
    df = _listings(spark, data_dir).select("row_id", "bulundugu_kat")
    return encode.encode_floor(df, "bulundugu_kat", out="floor_code")


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values each listing encoder cannot map, with row counts."""
    return encode.unmapped_values(_listings(spark, data_dir))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood expanded into one boolean column per sorted value (``mahalle_<i>``)."""
    df, _ = encode.one_hot(_listings(spark, data_dir).select("row_id", "mahalle"), "mahalle")
    return df


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood recovered from its one-hot indicators."""
    raw = _listings(spark, data_dir).select("row_id", "mahalle")
    hot, labels = encode.one_hot(raw.withColumn("__m", F.col("mahalle")), "__m", "mahalle")
    decoded = encode.decode_one_hot(hot, encode.one_hot_names("mahalle", labels), labels, "decoded")
    return decoded.select("row_id", "mahalle", "decoded")


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + rent) beside the rent."""
    return features.log_target(_listings(spark, data_dir).select("row_id", "fiyat"), drop=False)


def _coded(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _listings(spark, data_dir)
    return raw.select("row_id", "fiyat", "net_m2", "banyo_sayisi",
                      encoders.rooms(F.col("oda_sayisi"))["total_rooms"].alias("total_rooms"),
                      encoders.floor_code(F.col("bulundugu_kat")).alias("floor_code"),
                      encoders.floor_count_code(F.col("kat_sayisi")).alias("count_code"),
                      encoders.age_code(F.col("bina_yasi")).alias("age_code"))


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area per room, rooms per area and bathrooms per room; null where undefined."""
    df = features.ratio_features(_coded(spark, data_dir), "net_m2", "total_rooms", "banyo_sayisi")
    return df.select("row_id", "m2_per_room", "room_density", "bath_per_room")


def floor_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor code over floor-count code, as the original features compute it."""
    df = features.floor_ratio(_coded(spark, data_dir), "floor_code", "count_code")
    return df.select("row_id", "floor_code", "count_code", "floor_ratio")


def floor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-floor and ground-floor flags from the floor codes."""
    df = features.floor_flags(_coded(spark, data_dir), "floor_code", "count_code")
    return df.select("row_id", "is_top_floor", "is_ground_floor")


def age_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-building and old-building flags from the age code."""
    df = features.age_flags(_coded(spark, data_dir), "age_code")
    return df.select("row_id", "is_new", "is_old")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the nine engineered features over all listings rows."""
    df = _coded(spark, data_dir)
    engineered = df.select(
        F.log1p(F.col("fiyat").cast("double")).alias("fiyat_log"),
        *[v.alias(k) for k, v in features.ratio_columns(F.col("net_m2"), F.col("total_rooms"),
                                                        F.col("banyo_sayisi")).items()],
        features.floor_ratio_column(F.col("floor_code"), F.col("count_code")).alias("floor_ratio"),
        *[v.alias(k) for k, v in features.floor_flag_columns(F.col("floor_code"), F.col("count_code")).items()],
        *[v.alias(k) for k, v in features.age_flag_columns(F.col("age_code")).items()])
    return features.feature_stats(engineered)


# ------------------------------------------------------ encoded and modelling tables

def _vocab_path(spark: SparkSession, data_dir: str) -> str:
    return dataset_folder(spark, data_dir, "vocabularies")


def saved_vocabularies(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """One-hot vocabularies written by :func:`transform_listings` (family -> labels in order)."""
    rows = latest_table(spark, _vocab_path(spark, data_dir)).orderBy("family", "position").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.family, []).append(r.label)
    return out


def transform_listings(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """Encode the cleaned listings for modelling and write the encoded table.

    The one-hot vocabularies learned here are written beside the table, so
    that the modelling and scoring steps use exactly the same columns.
    """
    from kirastat.plans import cleaning
    return transform_cleaned(spark, data_dir, cleaning.clean_listings(spark, data_dir), corrected)


def transform_cleaned(spark: SparkSession, data_dir: str, cleaned: DataFrame, corrected: bool = False) -> DataFrame:
    """:func:`transform_listings` over an already cleaned table."""
    encoded, vocabularies = encode.transform_listings(cleaned, corrected)
    rows = [(family, i, label) for family, labels in vocabularies.items() for i, label in enumerate(labels)]
    vocab_df = spark.createDataFrame(rows, "family string, position int, label string")
    write_table(vocab_df.coalesce(1), _vocab_path(spark, data_dir))
    return write_table(encoded, dataset_folder(spark, data_dir, "transformed"))


def engineer_features(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """Derive the modelling table (log target and eight features) and write it.

    The statistics of the new features are written beside it.
    """
    from kirastat.plans import cleaning
    return engineer_cleaned(spark, data_dir, cleaning.clean_listings(spark, data_dir), corrected)


def engineer_cleaned(spark: SparkSession, data_dir: str, cleaned: DataFrame, corrected: bool = False) -> DataFrame:
    """:func:`engineer_features` over an already cleaned table."""
    encoded = transform_cleaned(spark, data_dir, cleaned, corrected)
    modelling = write_table(features.engineer(encoded, corrected), dataset_folder(spark, data_dir, "engineered"))
    write_table(features.feature_stats(modelling), dataset_folder(spark, data_dir, "feature_stats"))
    return modelling
