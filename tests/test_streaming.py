"""Streaming jobs equal their batch counterparts, across stops and restarts."""

import os
import tempfile
import time

from pyspark.sql import functions as F
from kirastat.plans.cleaning import KEPT_LISTINGS_SQL
from kirastat.sources.tables import read_table
from kirastat.streaming import dedup, request_health
from tests.conftest import assert_same_rows, data_dir, duck


def _write_chunks(df, order_col: str, n_chunks: int, folder: str) -> list[str]:
    """Write ``df`` as ``n_chunks`` single-file parquet tables cut by ``order_col`` ranges."""
    bounds = df.approxQuantile(order_col, [i / n_chunks for i in range(1, n_chunks)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(n_chunks):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        path = os.path.join(folder, f"chunk-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return paths


def _publish(files: list[str], source: str, start: int) -> None:
    """Move chunk files into the watched folder with increasing modification times."""
    for i, f in enumerate(files):
        target = os.path.join(source, f"part-{start + i:03d}.parquet")
        os.replace(f, target)
        stamp = time.time() - 1000 + start + i
        os.utime(target, (stamp, stamp))


def test_stream_dedup_equals_batch_across_restart(spark):
    path = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="kirastat-stream-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = _write_chunks(read_table(spark, path, "listings"), "row_id", 4, os.path.join(scratch, "chunks"))
    output, work = os.path.join(scratch, "kept"), os.path.join(scratch, "work")
    _publish(files[:2], source, 0)
    dedup.run_dedup(spark, source, output, work, max_files_per_trigger=1)
    first = dedup.read_kept(spark, output).count()
    _publish(files[2:], source, 2)
    dedup.run_dedup(spark, source, output, work, max_files_per_trigger=1)
    got = dedup.read_kept(spark, output)
    assert got.count() > first
    want = duck(path).execute(f"SELECT * FROM ({KEPT_LISTINGS_SQL}) k").fetchall()
    assert_same_rows(got.collect(), want)
    dedup.run_dedup(spark, source, output, work, max_files_per_trigger=1)
    assert dedup.read_kept(spark, output).count() == len(want)


def test_only_new_keys_are_kept_and_null_is_a_key(spark):
    rows = spark.createDataFrame([(5, "a"), (4, "a"), (6, "b"), (8, None), (7, None), (9, "c")], "row_id long, url string")
    seen = lambda *urls: spark.createDataFrame([(u,) for u in urls], "url string")
    kept = lambda history: sorted(r.row_id for r in dedup.keep_new(rows, "url", history).collect())
    assert kept(None) == [4, 6, 7, 9]
    assert kept(seen("b", "x")) == [4, 7, 9]
    assert kept(seen(None, "a", "a")) == [6, 9]


def test_late_requests_correct_their_hour_across_restart(spark):
    path = data_dir("odd")
    requests, options = read_table(spark, path, "price_requests"), read_table(spark, path, "form_options")
    scratch = tempfile.mkdtemp(prefix="kirastat-stream-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    # Cut by an order that has nothing to do with time, so every hour gets more rows later.
    files = _write_chunks(requests.withColumn("cut", F.xxhash64("request_id", "body")), "cut", 4, os.path.join(scratch, "chunks"))
    output, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "checkpoint")
    _publish(files[:2], source, 0)
    request_health.start_counting(spark, source, options, output, checkpoint, max_files_per_trigger=1).awaitTermination()
    first = {(r.hour, r.channel): r.requests for r in request_health.read_health(spark, output).collect()}
    _publish(files[2:], source, 2)
    for _ in range(2):
        request_health.start_counting(spark, source, options, output, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = request_health.read_health(spark, output).collect()
    assert sum(r.requests for r in got) == requests.count()
    assert any(first.get((r.hour, r.channel), r.requests) < r.requests for r in got)
    assert_same_rows(got, duck(path).execute(request_health.STREAM_REQUEST_HEALTH_SQL).fetchall())
