"""Least squares over many category effects, from counts of the pairs of values that occur together."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirastat.operators._util import q

# The normal equations are solved in one place, so the number of effects must be one that fits there.
MAX_EFFECTS = 5000
# Directions with less than this share of the largest eigenvalue are ones that the data say nothing about.
UNDETERMINED = 1e-10


@dataclass
class Effects:
    """Fitted effects: one place for each (family, value), with its rows and mean target."""
    place: dict[tuple[int, str | None], int]
    rows: np.ndarray
    mean_target: np.ndarray
    effect: np.ndarray
    scale: np.ndarray
    unknown: np.ndarray        # directions, as columns, along which effects can move without changing the fit

    def difference(self, family: int, value: str | None, base: str | None) -> float | None:
        """Effect of one value less that of another; null when the data leave it undetermined."""
        a, b = self.place[family, value], self.place[family, base]
        if a == b:
            return 0.0
        moved = self.scale[a] * self.unknown[a] - self.scale[b] * self.unknown[b]
        if np.linalg.norm(moved) > 1e-6 * np.hypot(self.scale[a], self.scale[b]):
            return None
        return float(self.effect[a] - self.effect[b])


def fit_effects(rows: DataFrame, target: str, measure: str, families: list[str], max_effects: int = MAX_EFFECTS) -> Effects:
    """Unweighted least squares of ``target`` on ``measure`` and one effect per value of each text column.

    Null is a value of its own. The rows are reduced to sums for each pair of
    values that occurs, so what leaves the cluster depends on the number of
    different values, not of rows; more than ``max_effects`` values are an error.
    """
    x, y = q(measure), q(target)
    cells = rows.groupBy(*[q(f).cast("string").alias(f"v{i}") for i, f in enumerate(families)]).agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    pairs = [F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("a"), F.lit(j).alias("j"), F.col(f"v{j}").alias("b"))
             for i, j in combinations_with_replacement(range(len(families)), 2)]
    sums = (cells.select(F.explode(F.array(*pairs)).alias("pair"), "n", "x", "y", "xx", "xy").groupBy("pair.i", "pair.a", "pair.j", "pair.b")
            .agg(*[F.sum(c).alias(c) for c in ["n", "x", "y", "xx", "xy"]]).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        found = sums.filter("i = j").count()
        if found > max_effects:
            raise ValueError(f"{found} different values in {families}; at most {max_effects} effects can be fitted")
        return _solve(sums.collect())
    finally:
        sums.unpersist()


def _solve(sums: list) -> Effects:
    own = sorted((s for s in sums if s.i == s.j), key=lambda s: (s.i, s.a is not None, s.a or ""))
    place = {(s.i, s.a): k for k, s in enumerate(own)}
    n, sum_x, sum_y = (np.array([s[c] for s in own], dtype=float) for c in ["n", "x", "y"])
    once = [s for s in own if s.i == 0]
    total, all_x, all_y, all_xx, all_xy = (sum(s[c] for s in once) for c in ["n", "x", "y", "xx", "xy"])
    mean_x, mean_y = (all_x / total, all_y / total) if once else (0.0, 0.0)

    # The last place is the measure's. Both it and the target are taken from their means.
    k = len(own)
    normal, right = np.zeros((k + 1, k + 1)), np.zeros(k + 1)
    for s in sums:
        a, b = place[s.i, s.a], place[s.j, s.b]
        normal[a, b] = normal[b, a] = s.n
    right[:k] = sum_y - n * mean_y
    spread = all_xx - total * mean_x ** 2
    if spread > 1e-12 * all_xx:
        normal[k, :k] = normal[:k, k] = sum_x - n * mean_x
        normal[k, k], right[k] = spread, all_xy - total * mean_x * mean_y

    size = np.diag(normal)
    scale = np.divide(1.0, np.sqrt(size), out=np.zeros(k + 1), where=size > 0)
    value, vector = np.linalg.eigh(normal * np.outer(scale, scale))
    known = value > UNDETERMINED * max(value[-1], 1e-300)
    solved = vector[:, known] @ ((vector[:, known].T @ (scale * right)) / value[known])
    return Effects(place, n, np.divide(sum_y, n), scale * solved, scale, vector[:, ~known])
