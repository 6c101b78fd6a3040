"""Column expressions that parse and validate JSON price requests.

A body is parsed once with ``try_parse_json`` into a VARIANT column; the
kind of each field (missing, JSON null, number, boolean, text) comes from
``schema_of_variant`` and its value from ``try_variant_get``. Everything
stays inside Spark SQL expressions: no Python per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request fields in validation order, with the kind each must have.
REQUEST_FIELDS = [
    ("net_m2", "number"),
    ("oda_sayisi", "number"),
    ("salon_sayisi", "integer"),
    ("banyo_sayisi", "number"),
    ("bina_yasi", "integer"),
    ("bulundugu_kat", "integer"),
    ("kat_sayisi", "integer"),
    ("balkon", "boolean"),
    ("asansor", "boolean"),
    ("otopark", "boolean"),
    ("esyali", "boolean"),
    ("site_icerisinde", "boolean"),
    ("isinma", "string"),
    ("mahalle", "string"),
]
FIELD_NAMES = [f for f, _ in REQUEST_FIELDS]
ENUM_FIELDS = ["isinma", "mahalle"]
POSITIVE_FIELDS = ["net_m2"]
NON_NEGATIVE_FIELDS = ["oda_sayisi", "salon_sayisi", "banyo_sayisi", "bina_yasi", "bulundugu_kat", "kat_sayisi"]

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_PREFIXES = ["DECIMAL", "DOUBLE", "FLOAT"]

SPARK_TYPES = {"number": "double", "integer": "bigint", "boolean": "boolean", "string": "string"}


VARIANT = "__v"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def raw_name(field: str) -> str:
    return f"__raw_{field}"


def kind_name(field: str) -> str:
    return f"__kind_{field}"


def parsed(body: Column) -> Column:
    """The body as a VARIANT; null when it is not one JSON value and nothing else.

    The parser stops after the first complete value and ignores what follows.
    So the body is parsed as the value of a field, where further text is an
    error, and it must also be the only element of an array, which catches a
    body that closes the field's object itself.
    """
    inner = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"x":'), body, F.lit("}"))), "$.x", "variant")
    return F.when(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, inner)


def with_parsed_fields(df: DataFrame, body: Column) -> DataFrame:
    """Adds the parsed body, each field's raw VARIANT and each field's kind as columns.

    Each layer is its own projection, so a body is parsed once and each field
    extracted once; the rule expressions then only read columns. (An
    expression used in many conditional branches would otherwise be
    evaluated again in each.)

    Of a repeated key the last value counts. The parser takes that setting from
    the session when the column is made, so it is changed only for that moment.
    """
    conf = df.sparkSession.conf
    before = conf.get(REPEATED_KEYS, "false")
    conf.set(REPEATED_KEYS, "true")
    try:
        out = df.withColumn(VARIANT, parsed(body))
    finally:
        conf.set(REPEATED_KEYS, before)
    out = out.withColumns({raw_name(n): F.try_variant_get(F.col(VARIANT), f"$.{n}", "variant") for n in FIELD_NAMES})
    return out.withColumns({kind_name(n): F.schema_of_variant(F.col(raw_name(n))) for n in FIELD_NAMES})


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop(VARIANT, *[raw_name(n) for n in FIELD_NAMES], *[kind_name(n) for n in FIELD_NAMES])


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def _is_number(kind: Column) -> Column:
    cond = kind.isin(*_INTEGER_KINDS)
    for p in _NUMBER_PREFIXES:
        cond = cond | F.startswith(kind, F.lit(p))
    return cond


def kind_ok(field: str, expected: str) -> Column:
    raw, kind = F.col(raw_name(field)), F.col(kind_name(field))
    if expected == "number":
        return _is_number(kind)
    if expected == "integer":
        value = F.try_variant_get(raw, "$", "double")
        return kind.isin(*_INTEGER_KINDS) | (_is_number(kind) & (value == F.floor(value)))
    if expected == "boolean":
        return kind == "BOOLEAN"
    return kind == "STRING"


def typed_value(field: str, expected: str) -> Column:
    """The field's value in its Spark type, null unless its kind is right."""
    return F.when(kind_ok(field, expected), F.try_variant_get(F.col(raw_name(field)), "$", SPARK_TYPES[expected]))


def field_error(name: str, expected: str, allowed: dict[str, Column]) -> Column:
    """At most one code for a field: missing, type, range or enum (in that order)."""
    ok = F.coalesce(kind_ok(name, expected), F.lit(False))
    err = F.when(F.col(raw_name(name)).isNull(), F.lit(f"{name}:missing")).when(~ok, F.lit(f"{name}:type"))
    value = typed_value(name, expected)
    if name in POSITIVE_FIELDS:
        err = err.when(value <= 0, F.lit(f"{name}:range"))
    elif name in NON_NEGATIVE_FIELDS:
        err = err.when(value < 0, F.lit(f"{name}:range"))
    if name in allowed:
        err = err.when(~F.coalesce(F.array_contains(allowed[name], value), F.lit(False)), F.lit(f"{name}:enum"))
    return err


def floor_above_count(floor: Column, count: Column, corrected: bool = False) -> Column:
    """Whether a flat lies above its building, by ordinal codes.

    By default the two codes are compared as they are. Floor codes start two
    higher than floor-count codes, and 9 is the penthouse of any building;
    ``corrected=True`` allows for both.
    """
    return (floor > count + 2) & (floor != 9) if corrected else floor > count


def validation_errors(allowed: dict[str, Column], corrected: bool = False) -> Column:
    """Every reason a request fails, in rule order; an empty array when it is valid.

    Reads the columns of :func:`with_parsed_fields`. ``allowed`` maps each
    enumerated field to an array column of the labels it may take.
    Cross-field rules apply only when every field passed: first the floor
    against the floor count (see :func:`floor_above_count`), then the room total.
    """
    field_errors = F.array_compact(F.array(*[field_error(n, k, allowed) for n, k in REQUEST_FIELDS]))

    def number(n: str) -> Column:
        return F.try_variant_get(F.col(raw_name(n)), "$", "double")

    floor, count = number("bulundugu_kat"), number("kat_sayisi")
    rooms = number("oda_sayisi") + number("salon_sayisi")
    cross = F.when(floor_above_count(floor, count, corrected), F.array(F.lit("floor_above_count"))) \
        .when(rooms <= 0, F.array(F.lit("no_rooms"))).otherwise(F.array().cast("array<string>"))
    return (F.when(~is_object(F.col(VARIANT)), F.array(F.lit("malformed")))
            .when(F.size(field_errors) > 0, field_errors)
            .otherwise(cross))


def request_columns() -> dict[str, Column]:
    """The 14 fields as typed columns (null when absent or of the wrong kind), from the parsed columns."""
    return {n: typed_value(n, k) for n, k in REQUEST_FIELDS}
