"""Near-duplicate texts by an n-gram Jaccard join with the chosen-path method.

A text is the set of its five-word shingles. Sets are split recursively: under a
random hash that depends on the path so far, each set goes to the bucket of its
lowest token. Two sets of similarity ``s`` choose the same token with probability
``s``, unrelated sets hardly ever, and a passage that many documents share parts
again at the next level. After ``DEPTH`` levels the buckets are small and all their
pairs are compared exactly. ``RUNS`` independent runs find a pair at similarity 0.8
with probability 1 - (1 - 0.8**3)**10 = 0.999, and more similar ones almost surely.

Equal texts count as one. Sets travel only when they share a bucket with another
text. Buckets with thousands of near copies are cut into tiles, and each pair of
tiles is a task's work. Pairs are counted where they are found, never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm.textbatch import TextBatch, mix, running_sums, span_hashes, text_chunks
from kirastat.operators.components import connected_components
from kirastat.session import work_root

SHINGLE = 5
SIMILARITY = 0.8
RUNS = 10
DEPTH = 3
TILE = 1500
COLUMNS_AT_ONCE = 4096

SEEDS = mix(np.arange(1, RUNS + 1, dtype=np.uint64))
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(chunk: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and their rows, in the order of rows.

    A text of one to four words is a single shingle.
    """
    starts, hashes = chunk.shingles(SHINGLE)
    words = np.diff(chunk.word_bounds)
    short = np.flatnonzero((words > 0) & (words < SHINGLE))
    rows = np.concatenate([chunk.word_rows[starts], short])
    whole = span_hashes(running_sums(chunk.word_hashes), chunk.word_bounds[short], chunk.word_bounds[short + 1])
    order = np.argsort(rows, kind="stable")
    return np.concatenate([hashes, whole])[order], rows[order]


def paths(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have shingles, and the bucket of each in every run."""
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else rows
    sizes = np.diff(first, append=len(rows))
    found = np.zeros((len(first), RUNS), np.uint64)
    for run, seed in enumerate(SEEDS if len(first) else []):
        path = np.full(len(first), seed)
        for _ in range(DEPTH):
            path = mix(np.minimum.reduceat((hashes ^ np.repeat(path, sizes)) * SPREAD, first) + seed)
        found[:, run] = path
    return rows[first], found


def shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of common tokens of any two sets."""
    n = len(sets)
    member = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renamed = np.cumsum(count > 1) - 1
    useful = count[column] > 1
    member, column = member[useful], renamed[column[useful]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        present, row = np.unique(member[low:high], return_inverse=True)
        table = np.zeros((len(present), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - start)), np.float32)
        table[row, column[low:high] - start] = 1
        total[np.ix_(present, present)] += table @ table.T
    return total


def compare_tile(sets: list[np.ndarray], buckets: np.ndarray, bucket: int, across: np.ndarray | None,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set its number of links found here, and the first member linked to it by any path.

    A pair counts in the first run that brings it together, so no link counts
    twice. ``across`` marks members of the second tile; only pairs between the
    tiles are then compared.
    """
    n = len(sets)
    run = int(np.flatnonzero(buckets[0] == bucket)[0])
    new = np.ones((n, n), bool)
    for earlier in range(run):
        new &= buckets[:, None, earlier] != buckets[None, :, earlier]
    if across is not None:
        new &= across[:, None] != across[None, :]
    np.fill_diagonal(new, False)
    group = np.arange(n)
    if not new.any():
        return np.zeros(n, np.int64), group
    size = np.array([len(s) for s in sets], np.float32)
    common = shared_tokens(sets)
    linked = new & (common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3)
    while True:
        lower = np.minimum(group, np.where(linked, group, n).min(1))
        if (lower == group).all():
            return linked.sum(1), group
        group = lower


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Class and links of every document.

    Returns one row per input row: ``doc_id``; ``text_md5``; ``class_text``, the
    MD5 of one text of its class; ``class_id``, the lowest id among all documents
    that are linked to it directly or through others; and ``n_links``, the number
    of different texts it is similar to.

    Equal texts are in one class, without a link. Texts without any word
    (null, empty or white space) have no ``class_text`` and their own id. Rows with a
    null id take part, but do not name a class unless all its ids are null.
    Further columns are ignored.
    """
    work_root(docs.sparkSession)
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in text_chunks(batch.column(2)):
                rows, found = paths(*shingle_sets(chunk))
                buckets = np.full(chunk.rows, None, object)
                buckets[rows] = list(found.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, chunk.rows).columns[:2], pa.array(buckets, pa.list_(pa.int64()))],
                    ["doc_id", "text_md5", "buckets"])

    digest = F.md5(F.encode("text", "UTF-8"))
    chosen = (source.select("doc_id", digest.alias("text_md5"), "text")
              .mapInArrow(choose, "doc_id long, text_md5 string, buckets array<long>").checkpoint())
    texts = (chosen.filter("buckets is not null").groupBy("text_md5")
             .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")))

    in_bucket = texts.select("text_md5", "first_id", "buckets", F.explode("buckets").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    met = (in_bucket.join(shared, "bucket").groupBy("text_md5", "first_id")
           .agg(F.first("buckets").alias("buckets"), F.collect_list(F.struct("bucket", "members")).alias("met")))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in text_chunks(batch.column(0)):
                hashes, rows = shingle_sets(chunk)
                cuts = np.searchsorted(rows, np.arange(chunk.rows + 1))
                tokens = (hashes >> np.uint64(32)).astype(np.uint32)
                sets = [np.unique(tokens[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, chunk.rows).columns[1:], pa.array(sets, pa.binary())],
                    ["text_md5", "buckets", "met", "tokens"])

    schema = T.StructType([*(met.schema[c] for c in ("text_md5", "buckets", "met")), T.StructField("tokens", T.BinaryType())])
    same_text = (digest == F.col("text_md5")) & source.doc_id.eqNullSafe(F.col("first_id"))
    sets = source.join(met, same_text).select("text", "text_md5", "buckets", "met").mapInArrow(to_sets, schema)
    tiles = F.ceil(F.col("met.members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("text_md5"), F.col("tiles")).cast("int")
    placed = (sets.withColumn("met", F.explode("met")).withColumn("tiles", tiles).withColumn("tile", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select(F.col("met.bucket").alias("bucket"), F.least("tile", "other").alias("low"),
                      F.greatest("tile", "other").alias("high"), "tile", "text_md5", "buckets", "tokens"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tasks' rows are sorted by bucket and tiles; a group may go on in the next batch."""
        def result(group: dict[str, tuple]) -> tuple[list, list, list]:
            names = sorted(group)
            if len(names) < 2:
                return [], [], []
            tile, buckets, tokens = zip(*(group[x] for x in names))
            across = np.array(tile) != key[1] if key[1] != key[2] else None
            links, first = compare_tile([np.frombuffer(t, np.uint32) for t in tokens],
                                        np.array(buckets), key[0], across, similarity)
            some = np.flatnonzero(links)
            return [names[i] for i in some], [names[first[i]] for i in some], links[some].tolist()

        key, group = None, {}
        for batch in batches:
            found = [], [], []
            for bucket, low, high, tile, name, buckets, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, low, high) != key:
                    for x, y in zip(found, result(group)):
                        x.extend(y)
                    key, group = (bucket, low, high), {}
                group[name] = tile, buckets, tokens
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()),
                                              pa.array(found[2], pa.int64())], ["a", "b", "links"])
        last = result(group)
        yield pa.RecordBatch.from_arrays([pa.array(last[0], pa.string()), pa.array(last[1], pa.string()),
                                          pa.array(last[2], pa.int64())], ["a", "b", "links"])

    links = (placed.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
             .mapInArrow(compare, "a string, b string, links long").checkpoint())

    counts = links.groupBy(F.col("a").alias("text_md5")).agg(F.sum("links").alias("n_links"))
    roots = connected_components(links.select("a", "b")).select(F.col("node").alias("text_md5"), "root")
    classes = (texts.select("text_md5", "first_id").join(roots, "text_md5", "left")
               .withColumn("root", F.coalesce("root", "text_md5")))
    named = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    by_text = classes.join(named, "root").join(counts, "text_md5", "left").select(
        "text_md5", F.col("root").alias("class_text"), "class_id", "n_links")
    own_class = F.when(F.col("buckets").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return (chosen.join(by_text, "text_md5", "left")
            .select("doc_id", "text_md5", "class_text", own_class.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
