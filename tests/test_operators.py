"""Operators on small rows built here, against brute-force Python versions."""

import json
import math
import random

from pyspark.sql import functions as F

from kirastat.operators import profile, quality

SCHEMA = "row_id long, ilan_no long, url string, fiyat long"


def _listing_rows():
    rnd = random.Random(7)
    rows = []
    for rid in range(1, 301):
        # A third of the rows share one listing id; some ids and urls are null.
        ilan = 1 if rid % 3 == 0 else (None if rid % 17 == 0 else rnd.randint(2, 60))
        url = None if rid % 29 == 0 else f"u{rnd.randint(1, 40)}"
        rows.append((rid, ilan, url, rnd.randint(1000, 50000)))
    rows += rows[:25]  # exact copies of earlier rows
    rnd.shuffle(rows)
    return rows


def _brute_keep_first(rows, key_index):
    seen, kept = set(), []
    for r in sorted(set(rows), key=lambda r: r[0]):
        if r[key_index] not in seen:
            seen.add(r[key_index])
            kept.append(r)
    return kept


def test_two_pass_keep_first_matches_brute_force(spark):
    rows = _listing_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in quality.dedup_keep_first(df, ["ilan_no", "url"], "row_id").collect())
    want = sorted(_brute_keep_first(_brute_keep_first(rows, 1), 2))
    assert got == want


def test_audit_counts_add_up(spark):
    rows = _listing_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    audit = quality.cleaning_audit(df, ["ilan_no", "url"], "row_id", {"metadata": ["url"]},
                                   pass_names=["id", "url"]).first()
    first = _brute_keep_first(rows, 1)
    assert audit["rows_in"] == len(rows)
    assert audit["removed_by_id"] == len(rows) - len(first)
    assert audit["rows_out"] == len(_brute_keep_first(first, 2))


def _quota_rule(sizes, test_size=0.2):
    n = sum(sizes.values())
    n_train = n - math.ceil(test_size * n)
    base = {s: c * n_train // n for s, c in sizes.items()}
    order = sorted(sizes, key=lambda s: (-((sizes[s] * n_train) % n), s is not None, s or ""))
    for s in order[:n_train - sum(base.values())]:
        base[s] += 1
    return base


def _body(**overrides):
    body = {"net_m2": 100, "oda_sayisi": 3, "salon_sayisi": 1, "banyo_sayisi": 1, "bina_yasi": 2,
            "bulundugu_kat": 2, "kat_sayisi": 3, "balkon": True, "asansor": False, "otopark": True,
            "esyali": False, "site_icerisinde": True, "isinma": "Kombi", "mahalle": "Moda"}
    body.update(overrides)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def test_late_arrivals_cross_bucket_boundaries(spark):
    import datetime as dt
    rnd = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows = [(i, start + dt.timedelta(hours=i + rnd.choice([0, 0, 0, -30, -200]))) for i in range(1, 120)]
    rows += [rows[10], rows[50]]  # copies share their row_id and are not late against each other
    df = spark.createDataFrame(rows, "row_id long, tarih timestamp_ntz")
    got = {(r["row_id"], r["is_late"]) for r in quality.late_arrivals(df, buckets=5).collect()}
    want = set()
    for rid, t in rows:
        earlier = [u for r, u in rows if r < rid]
        want.add((rid, bool(earlier) and t < max(earlier)))
    assert got == want


def _odd_rows(spark):
    """Rows that differ only in where a value ends, in the sign of zero or in what is missing."""
    rows = [(1, "a", "b", 0.0), (2, "a", "b", -0.0), (3, "ab", "", 0.0), (4, "", "ab", 0.0), (5, None, "ab", 0.0),
            (6, "-", "ab", 0.0), (7, None, "ab", None), (8, None, "ab", None), (9, "1:a", "b", math.nan), (10, "1:a", "b", math.nan)]
    return spark.createDataFrame(rows, "row_id long, a string, b string, x double")


def _grouped_by_digest(df) -> bool:
    return "hashpartitioning(digest" in df._jdf.queryExecution().executedPlan().toString()


def test_the_summary_groups_rows_by_digests_that_keep_values_apart(spark):
    summary = profile.dataset_summary(_odd_rows(spark))
    row = summary.first()
    assert (row.rows, row.duplicate_rows, row.missing_cells) == (10, 3, 5) and _grouped_by_digest(summary)


def test_duplicates_are_grouped_by_digests_that_keep_values_apart(spark):
    counted = quality.duplicate_rows(_odd_rows(spark), ["a", "b", "x"])
    assert tuple(counted.first()) == (10, 3, 30.0) and _grouped_by_digest(counted)
