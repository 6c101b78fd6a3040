"""Column expressions that encode listing labels.

Each encoder is a pure column expression (a literal map lookup or a CASE
chain), so it runs inside whole-stage code generation with no Python per row.
Unknown labels become null; callers can list them with
``operators.encode.unmapped_values``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from kirastat.functions import vocab

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A literal MapType column; Catalyst folds it into a constant."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def rooms(c: Column | str) -> Column:
    """Struct(rooms double, living_rooms int, total_rooms double) from a room label."""
    entries = []
    for label, (bed, living) in vocab.ROOM_LABELS.items():
        entries.append(F.lit(label))
        entries.append(F.struct(F.lit(bed).cast("double").alias("rooms"),
                                F.lit(living).cast("int").alias("living_rooms"),
                                F.lit(bed + living).cast("double").alias("total_rooms")))
    return F.try_element_at(F.create_map(*entries), _col(c))


def yes_no(c: Column | str, true_label: str = vocab.YES, false_label: str = vocab.NO) -> Column:
    """True for the exact yes label, false for the exact no label, else null."""
    col = _col(c)
    return F.when(col == true_label, F.lit(True)).when(col == false_label, F.lit(False))


def heating_group(c: Column | str) -> Column:
    """Heating group of a heating label; unknown labels give null."""
    return F.try_element_at(literal_map(vocab.HEATING_GROUPS), _col(c))


def age_code(c: Column | str) -> Column:
    """Ordinal 0-6 of a building-age label, matched exactly."""
    return F.try_element_at(literal_map(vocab.AGE_CODES), _col(c)).cast("int")


def _storey_bin(n: Column, offset: int) -> Column:
    """Bin a positive storey number: 1-5, 6-10, ..., 26-29, 30+ to offset..offset+6."""
    expr = None
    for i, upper in enumerate(vocab.STOREY_BIN_UPPER):
        cond = n <= upper
        expr = F.when(cond, F.lit(offset + i)) if expr is None else expr.when(cond, F.lit(offset + i))
    return expr.otherwise(F.lit(offset + len(vocab.STOREY_BIN_UPPER)))


def _positive_integer(text: Column) -> Column:
    """The value of a decimal-integer text when it is positive, else null."""
    n = F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))
    return F.when(n > 0, n)


def floor_count_code(c: Column | str) -> Column:
    """Ordinal 0-6 of the building's storey count (``30 ve üzeri`` is 6)."""
    text = strip_whitespace(c)
    n = _positive_integer(text)
    return (F.when(text == vocab.THIRTY_PLUS, F.lit(6))
            .when(n.isNotNull(), _storey_bin(n, 0))
            .cast("int"))


def floor_code(c: Column | str, corrected: bool = False) -> Column:
    """Ordinal 0-9 of the flat's floor.

    Basements give 0, ground-level names 1, numbered floors 2-8 in the storey
    bins and the penthouse 9. By default ``30 ve üzeri`` stays unmapped, as the
    original encoder does; ``corrected=True`` maps it to 8.
    """
    text = strip_whitespace(c)
    n = _positive_integer(text)
    expr = (F.when(text.isin(*vocab.BASEMENT_FLOORS), F.lit(0))
            .when(text.isin(*vocab.GROUND_FLOORS), F.lit(1))
            .when(text == vocab.PENTHOUSE_FLOOR, F.lit(9)))
    if corrected:
        expr = expr.when(text == vocab.THIRTY_PLUS, F.lit(8))
    return expr.when(n.isNotNull(), _storey_bin(n, 2)).cast("int")
