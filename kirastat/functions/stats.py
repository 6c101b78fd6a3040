"""Aggregate expressions with the exact semantics the reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    """Cast to double, mapping NaN to null so it never counts as a value."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("double")
    return F.when(~F.isnan(d), d)


def pearson_parts(x: Column, y: Column, name: str) -> list[Column]:
    """Aggregates for a pairwise-complete Pearson correlation of x and y.

    The regr_* aggregates only consider rows where both inputs are non-null.
    """
    return [
        F.regr_count(y, x).alias(f"{name}__n"),
        F.regr_sxy(y, x).alias(f"{name}__sxy"),
        F.regr_sxx(y, x).alias(f"{name}__sxx"),
        F.regr_syy(y, x).alias(f"{name}__syy"),
    ]


def pearson_from_parts(name: str) -> Column:
    """r from :func:`pearson_parts`; null when fewer than two pairs or a constant side."""
    sxy, sxx, syy = F.col(f"{name}__sxy"), F.col(f"{name}__sxx"), F.col(f"{name}__syy")
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when((F.col(f"{name}__n") >= 2) & (sxx > 0) & (syy > 0), r)
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def corrected_skew(g1: Column, n: Column) -> Column:
    """Bias-corrected sample skewness G1 from the population g1."""
    nd = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected sample excess kurtosis G2 from the population g2."""
    nd = n.cast("double")
    return F.when(n >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))


def exact_percentiles(c: Column, ps: list[float]) -> Column:
    """Exact linearly interpolated percentiles as an array.

    Spark's ``percentile`` keeps a map of distinct value counts per group and
    merges partial maps, so it is exact and combines map-side; memory grows
    with the number of distinct values, not rows.
    """
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in ps]))
