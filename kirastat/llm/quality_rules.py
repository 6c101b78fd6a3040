"""Quality rules: plain counts, and a likelihood ratio against trusted text.

Each text is compared with two multinomials over hashed byte n-grams, one from
trusted documents and one from the whole corpus. The mean logarithm of their
ratio per n-gram says how much more a text looks like trusted text, whatever its
length. Every document below a fixed value is rejected; nothing is drawn at random.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm.textbatch import IS_SPACE, TextBatch, mix, span_hashes, text_chunks, window_hashes

GRAM_BYTES = 4
GRAM_BUCKETS = 1 << 15
LEAST_RATIO = -0.4
IDS_AT_ONCE = 1_000_000
LEAST_WORDS = 50
MOST_REPEATED = 0.5

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def text_counts(chunk: TextBatch) -> dict[str, np.ndarray]:
    """Per row: words, their characters, symbols, repeated lines, words in repeated triples."""
    words = np.diff(chunk.word_bounds)
    is_space = IS_SPACE[chunk.data]
    chars = chunk.row_sums(~is_space & (chunk.data & 0xC0 != 0x80))

    newline = np.flatnonzero(chunk.data == 0x0A)
    line_start = np.unique(np.concatenate([chunk.bounds[:-1], newline + 1]))
    line_start = line_start[line_start < len(chunk.data)]
    line_end = np.append(line_start[1:], len(chunk.data))
    line_row = np.searchsorted(chunk.bounds, line_start, "right") - 1
    line_end = line_end - (chunk.data[line_end - 1] == 0x0A)
    full = np.searchsorted(chunk.starts, line_end) > np.searchsorted(chunk.starts, line_start)
    keys = mix(span_hashes(chunk.byte_sums, line_start[full], line_end[full]) + line_row[full].astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    lines = np.bincount(line_row[full], minlength=chunk.rows)
    distinct = np.bincount(line_row[full][first], minlength=chunk.rows)

    starts, hashes = chunk.shingles(3)
    starts = starts[repeated(mix(hashes + chunk.word_rows[starts].astype(np.uint64)))]
    in_triple = np.zeros(len(chunk.starts) + 2, bool)
    for k in range(3):
        in_triple[starts + k] = True
    in_triple = np.concatenate([[0], np.cumsum(in_triple[:len(chunk.starts)])])
    return {"n_words": words, "word_chars": chars, "n_symbols": chunk.row_sums(IS_SYMBOL[chunk.data]),
            "n_dup_lines": lines - distinct, "n_repeat_words": np.diff(in_triple[chunk.word_bounds])}


def _grams(chunk: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram within a row, and the row ranges among them."""
    buckets = (window_hashes(chunk.byte_sums, GRAM_BYTES) >> np.uint64(20)).astype(np.int64) % GRAM_BUCKETS
    inside = np.ones(len(buckets), bool)
    for k in range(1, GRAM_BYTES):
        cut = chunk.bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(buckets))]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return buckets[inside], before[np.minimum(chunk.bounds, len(buckets))]


def gram_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
                ids_at_once: int = IDS_AT_ONCE) -> np.ndarray:
    """Logarithm of trusted against raw frequency for each n-gram bucket.

    ``trusted`` has the ids of trusted documents in ``doc_id``; nulls and
    repeated ids there do no harm. All of them are counted as trusted text, and all
    documents as raw text. About ``ids_at_once`` ids are sent to every task in each
    pass over the documents, so that no text is shuffled. Without trusted text
    every ratio is 0.
    """
    good = trusted.select(F.col(f"`{doc_id}`").alias("id")).filter("id is not null").distinct()
    passes = max(1, math.ceil(good.count() / ids_at_once * 1.1))
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, GRAM_BUCKETS), np.int64)
        for batch in batches:
            is_good = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            for row, chunk in text_chunks(batch.column(0)):
                buckets, bounds = _grams(chunk)
                total[0] += np.bincount(buckets, minlength=GRAM_BUCKETS)
                own = np.repeat(is_good[row:row + chunk.rows], np.diff(bounds))
                total[1] += np.bincount(buckets[own], minlength=GRAM_BUCKETS)
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[0][some]),
                                          pa.array(total[1][some])], ["gram", "raw", "good"])

    frequency = np.ones((2, GRAM_BUCKETS))
    for number in range(passes):
        part = good.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).withColumn("trusted", F.lit(True))
        # The first pass counts all documents, the others only their own trusted ones.
        rows = source.join(F.broadcast(part), "id", "inner" if number else "left").select("text", "trusted")
        counted = (rows.mapInArrow(count, "gram int, raw long, good long")
                   .groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))).toArrow()
        grams = counted["gram"].to_numpy()
        frequency[1, grams] += counted["good"].to_numpy()
        if number == 0:
            frequency[0, grams] += counted["raw"].to_numpy()
    if not frequency[1].max() > 1:
        return np.zeros(GRAM_BUCKETS, np.float32)
    raw, good = np.log(frequency / frequency.sum(1, keepdims=True))
    return (good - raw).astype(np.float32)


def judge_quality(docs: DataFrame, ratios: np.ndarray, text: str = "text",
                  least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the counts, ``base_failed``, ``ratio`` and ``kept`` to each document.

    ``base_failed`` marks texts under 50 words, or with more than half of the
    words in triples that repeat. ``ratio`` is the mean of ``ratios`` over the
    text's n-grams, 0 if it has none. ``kept`` needs a passed base and a ratio
    of ``least_ratio`` or more. A null text counts as empty. Columns of
    ``docs`` with the names of new ones are replaced.
    """
    new = [*((c, T.LongType()) for c in COUNTS), ("base_failed", T.BooleanType()),
           ("ratio", T.DoubleType()), ("kept", T.BooleanType())]
    others = [c for c in docs.columns if c not in dict(new)]
    schema = T.StructType([*(docs.schema[c] for c in others), *(T.StructField(*x) for x in new)])
    position = others.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in text_chunks(batch.column(position)):
                found = text_counts(chunk)
                failed = ((found["n_words"] < LEAST_WORDS)
                          | (found["n_repeat_words"] > MOST_REPEATED * found["n_words"]))
                buckets, bounds = _grams(chunk)
                sums = np.diff(np.concatenate([[0], np.cumsum(ratios[buckets], dtype=float)])[bounds])
                ratio = np.round(sums / np.maximum(np.diff(bounds), 1), 6)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, chunk.rows).columns, *(pa.array(found[c], pa.int64()) for c in COUNTS),
                     pa.array(failed), pa.array(ratio), pa.array(~failed & (ratio >= least_ratio))], schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in others)).mapInArrow(judge, schema)
