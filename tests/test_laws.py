"""Laws of the jobs whose results are not fixed rows: estimates, splits and folds."""

import math

import pytest

from kirastat.plans import reports
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cardinality_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(reports.category_cardinality(spark, path).collect())
    approx = dict(reports.approx_category_cardinality(spark, path).collect())
    assert set(approx) == set(reports.TEXT_COLUMNS)
    for column, estimate in approx.items():
        truth = exact.get(column, 0)
        if truth == 0:
            assert estimate == 0
        else:
            assert abs(estimate - truth) <= 0.05 * truth, (column, estimate, truth)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_five_percent_and_monotone(spark, folder):
    path = data_dir(folder)
    exact = {(r["column_name"], r["percentile"]): r["value"]
             for r in reports.percentile_table(spark, path).collect()}
    rows = reports.approx_percentile_table(spark, path).collect()
    assert len(rows) == 27
    by_column = {}
    for r in rows:
        truth = exact[(r["column_name"], r["percentile"])]
        if truth is None:
            assert r["value"] is None
            continue
        assert abs(r["value"] - truth) <= 0.05 * abs(truth) + 1e-9, (r, truth)
        by_column.setdefault(r["column_name"], []).append((r["percentile"], r["value"]))
    for values in by_column.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered)


def _expected_train_quotas(sizes: dict) -> dict:
    n = sum(sizes.values())
    n_train = n - math.ceil(0.2 * n)
    base = {s: (c * n_train) // n for s, c in sizes.items()}
    left = n_train - sum(base.values())
    order = sorted(sizes, key=lambda s: (-((sizes[s] * n_train) % n), s is not None, s or ""))
    for s in order[:left]:
        base[s] += 1
    return base
