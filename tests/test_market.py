"""The rent index against a dense least-squares fit, spellings, and prices on corrected floors."""

import json
import math

import numpy as np
import pytest
from kirastat.operators import encode, features
from kirastat.operators.effects import fit_effects
from kirastat.plans import cleaning, market
from tests.conftest import data_dir, duck

FAMILIES = ["month", "mahalle", "oda_sayisi", "bina_yasi", "isinma"]


def dense_index(rows):
    """The index from a full design matrix with one column per value."""
    columns = {}
    for r in rows:
        for f in FAMILIES:
            columns.setdefault((f, r[f]), len(columns) + 2)
    design = np.zeros((len(rows), len(columns) + 2))
    design[:, 0], design[:, 1] = 1, [math.log(r["net_m2"]) for r in rows]
    for i, r in enumerate(rows):
        for f in FAMILIES:
            design[i, columns[f, r[f]]] = 1
    y = np.array([math.log1p(r["fiyat"]) for r in rows])
    solved = np.linalg.lstsq(design, y, rcond=None)[0]
    rank = np.linalg.matrix_rank(design)
    months = sorted({r["month"] for r in rows})
    mean = {m: np.mean([v for v, r in zip(y, rows) if r["month"] == m]) for m in months}
    for m in months:
        contrast = np.zeros(design.shape[1])
        contrast[columns["month", m]] += 1
        contrast[columns["month", months[0]]] -= 1
        known = np.linalg.matrix_rank(np.vstack([design, contrast])) == rank
        yield (m, sum(r["month"] == m for r in rows), 100 * math.exp(mean[m] - mean[months[0]]),
               100 * math.exp(contrast @ solved) if known else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_equals_a_dense_fit(spark, folder):
    rows = duck(data_dir(folder)).execute(
        f"SELECT *, date_trunc('month', tarih)::DATE AS month FROM ({cleaning.KEPT_LISTINGS_SQL}) k WHERE fiyat > 0 AND net_m2 > 0"
    ).to_arrow_table().to_pylist()
    got = sorted(tuple(r) for r in market.hedonic_rent_index(spark, data_dir(folder)).collect())
    want = list(dense_index(rows))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:], rel=1e-7)


def test_effects_that_the_data_do_not_tell_apart_are_null(spark):
    # Value c occurs only together with z, which nothing else has.
    rows = [("a", "x", 1.0, 1.0), ("a", None, 2.0, 3.0), ("b", "x", 1.5, 4.0), ("b", None, 3.0, 7.5), ("c", "z", 2.0, 9.0), ("c", "z", 1.0, 8.0)]
    table = spark.createDataFrame(rows, "one string, two string, size double, y double")
    fit = fit_effects(table, "y", "size", ["one", "two"])
    assert fit.difference(0, "c", "a") is None and fit.difference(0, "a", "a") == 0
    assert fit.difference(0, "b", "a") is not None and fit.difference(1, None, "x") is not None
    with pytest.raises(ValueError, match="different values"):
        fit_effects(table, "y", "size", ["one", "two"], max_effects=5)


def test_spellings_differ_only_in_case_dots_and_outer_space(spark):
    options = spark.createDataFrame([(3, "mahalle", "Işıklı Mah."), (2, "mahalle", "IŞIKLI MAH."), (1, "isinma", "x")],
                                    "option_id int, field string, label string")
    names = ["işıklı mah.", "\tİŞİKLİ MAH. ", "Işıklı  Mah.", "Isikli Mah.", "", None]
    table = spark.createDataFrame([(n,) for n in names], "name string")
    found = {r["name"]: r["label"] for r in market.with_catalogue_label(table, "name", options).collect()}
    assert found == {names[0]: "IŞIKLI MAH.", names[1]: "IŞIKLI MAH.", names[2]: None, names[3]: None, "": None, None: None}
