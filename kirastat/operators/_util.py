"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def rows_to_long(wide: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a wide one-row (or grouped) aggregate into long rows.

    ``structs`` are struct columns with identical fields; each becomes one
    output row. This is a projection plus ``inline``, with no shuffle.
    """
    return wide.select(F.inline(F.array(*structs)))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup table only after checking that it is small.

    The table is cached and counted; above ``max_rows`` it is returned as is
    and the planner chooses a shuffle join instead.
    """
    cached = df.cache()
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached


def check_columns(df: DataFrame, names: list[str]) -> None:
    """Fail when any of ``names`` is not a column of ``df``."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
