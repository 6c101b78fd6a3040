"""Finding passages of benchmark items in documents.

Every item is compared with windows of its own length in words, and with the
whole of each document that is shorter:

1. A window gets a 64-bit SimHash of its five-word shingles. Windows without any
   shingle of an item of that length have similarity 0 and are left out.
2. A multi-index finds the items whose fingerprint differs in at most ``RADIUS``
   bits: cut into ``RADIUS + 1`` blocks, two such fingerprints agree in one block
   at least, so looking up each block misses none of them.
3. For these the similarity is computed exactly, with shingles weighted by how
   often they occur: the sum of the lower counts over the sum of the higher ones.

Fingerprints of passages at a similarity of exactly 0.8 differ in about 10 bits,
and in more than ``RADIUS`` for about one in forty; at 0.9 practically never.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm.blocks import is_in
from kirastat.llm.textbatch import TextBatch, running_sums, text_batch, text_chunks, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
ITEMS_AT_ONCE = 20_000
WINDOWS_AT_ONCE = 4096

BITS = np.arange(64, dtype=np.uint64)


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """SimHash of the ``size`` shingles from each of ``starts`` on; one size for all, or one for each."""
    votes = (shingles[:, None] >> BITS & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(votes, axis=0, out=sums[1:])
    return (sums[starts + size] - sums[starts] > 0) @ (np.uint64(1) << BITS)


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Sum of lower counts over sum of higher counts of the two shingle lists."""
    every, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    a = np.bincount(place[:len(one)], minlength=len(every))
    b = np.bincount(place[len(one):], minlength=len(every))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class SameLength:
    """Items with the same number of words, indexed by blocks of their fingerprints."""

    def __init__(self, words: int, items: list[tuple[int, np.ndarray]]) -> None:
        self.words = words
        self.numbers = np.array([number for number, _ in items])
        self.shingles = [shingles for _, shingles in items]
        self.known = np.unique(np.concatenate(self.shingles))
        self.size = len(self.shingles[0])
        self.prints = np.concatenate([fingerprints(s, np.zeros(1, np.int64), self.size) for s in self.shingles])

    @cached_property
    def blocks(self) -> list[tuple[np.uint64, np.uint64, np.ndarray, np.ndarray]]:
        """For each block its shift and mask, and the items sorted by its value."""
        cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
        found = []
        for low, high in zip(cuts, cuts[1:]):
            shift, mask = np.uint64(low), np.uint64((1 << int(high - low)) - 1)
            values = self.prints >> shift & mask
            order = np.argsort(values, kind="stable")
            found.append((shift, mask, order, values[order]))
        return found

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (fingerprint, item) that differ in at most ``RADIUS`` bits."""
        pairs = []
        for shift, mask, order, values in self.blocks:
            own = prints >> shift & mask
            first = np.searchsorted(values, own)
            count = np.searchsorted(values, own, "right") - first
            left = np.repeat(np.arange(len(prints)), count)
            within = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
            item = order[np.repeat(first, count) + within]
            close = np.bitwise_count(prints[left] ^ self.prints[item]) <= RADIUS
            pairs.append(left[close] * len(self.prints) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))


class Items:
    """A bounded number of benchmark items, prepared for comparison."""

    def __init__(self, texts: list[str]) -> None:
        batch = text_batch(pa.array(texts, pa.string()))
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for number in range(batch.rows):
            words = batch.word_hashes[batch.word_bounds[number]:batch.word_bounds[number + 1]]
            if len(words):
                shingles = window_hashes(running_sums(words), min(SHINGLE, len(words)))
                by_length.setdefault(len(words), []).append((number, shingles))
        self.lengths = [SameLength(words, items) for words, items in by_length.items()]
        self.known = {width: np.unique(np.concatenate([x.known for x in self.lengths
                                                       if min(SHINGLE, x.words) == width]))
                      for width in {min(SHINGLE, x.words) for x in self.lengths}}

    def find(self, chunk: TextBatch) -> Iterator[tuple[int, int, int, int, float]]:
        """Row, item number, first word, end word and similarity of each similar window."""
        for width, known in self.known.items():
            shingles = window_hashes(running_sums(chunk.word_hashes), width)
            hits = np.flatnonzero(is_in(shingles, known))
            if not len(hits):
                continue
            for same in (x for x in self.lengths if min(SHINGLE, x.words) == width):
                own = hits[is_in(shingles[hits], same.known)]
                for part in np.array_split(own, max(1, len(own) // 64)):
                    if len(part):
                        yield from self._windows(chunk, shingles, part, same)
                yield from self._short_rows(chunk, shingles, own, same)

    def _windows(self, chunk: TextBatch, shingles: np.ndarray, hits: np.ndarray,
                 same: SameLength) -> Iterator[tuple[int, int, int, int, float]]:
        starts = np.unique(hits[:, None] - np.arange(same.size))
        starts = starts[(starts >= 0) & (starts + same.words <= len(chunk.word_rows))]
        rows = chunk.word_rows
        starts = starts[rows[starts] == rows[starts + same.words - 1]]
        for i in range(0, len(starts), WINDOWS_AT_ONCE):
            part = starts[i:i + WINDOWS_AT_ONCE]
            # Only the shingles that these windows use, run together without the gaps.
            used = np.unique(part[:, None] + np.arange(same.size))
            prints = fingerprints(shingles[used], np.searchsorted(used, part), same.size)
            for window, item in zip(*same.near(prints)):
                start = int(part[window])
                similarity = weighted_similarity(shingles[start:start + same.size], same.shingles[item])
                if similarity >= SIMILARITY:
                    row = int(rows[start])
                    first = start - int(chunk.word_bounds[row])
                    yield row, int(same.numbers[item]), first, first + same.words, similarity

    def _short_rows(self, chunk: TextBatch, shingles: np.ndarray, hits: np.ndarray,
                    same: SameLength) -> Iterator[tuple[int, int, int, int, float]]:
        """Rows with fewer words than the items, each compared as one window."""
        rows = np.unique(chunk.word_rows[hits])
        starts, words = chunk.word_bounds[rows], np.diff(chunk.word_bounds)[rows]
        sizes = words - (same.words - same.size)
        # The similarity is at most the ratio of the numbers of shingles.
        fits = np.flatnonzero((sizes < same.size) & (sizes / same.size >= SIMILARITY))
        for part in np.array_split(fits, math.ceil(len(fits) * same.size / WINDOWS_AT_ONCE) or 1):
            if not len(part):
                continue
            ends = np.cumsum(sizes[part])
            begins = ends - sizes[part]
            used = np.arange(ends[-1]) + np.repeat(starts[part] - begins, sizes[part])
            for window, item in zip(*same.near(fingerprints(shingles[used], begins, sizes[part]))):
                similarity = weighted_similarity(shingles[used[begins[window]:ends[window]]], same.shingles[item])
                if similarity >= SIMILARITY:
                    yield int(rows[part[window]]), int(same.numbers[item]), 0, int(words[part[window]]), similarity


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that contain a passage similar to a benchmark item.

    Returns one row per document row and item: ``doc_id``, ``item_id``,
    ``similarity`` of the best window (the first of equals), and its words
    ``first_word`` to ``end_word`` (exclusive), counted from 0.

    Whole texts are searched; one with fewer words than an item is a single window.
    Items of fewer than five words are one shingle.
    Null or empty texts and items match nothing; null ids are kept. The
    benchmark may have any size: ``ITEMS_AT_ONCE`` items are compared in each
    pass over the documents. Without items the result is empty.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").cast("string").alias("text"))
    items = items.filter("trim(text) != ''").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE * 1.1))
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], items.schema["item_id"], T.StructField("similarity", T.DoubleType()),
                           T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType())])

    def search(part: pa.Table) -> DataFrame:
        ids, texts = part["item_id"].combine_chunks(), part["text"].to_pylist()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prepared = Items(texts)
            for batch in batches:
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for start, chunk in text_chunks(batch.column(1)):
                    for row, item, first, end, similarity in prepared.find(chunk):
                        known = best.get((start + row, item))
                        if known is None or (similarity, -first) > (known[0], -known[1]):
                            best[start + row, item] = similarity, first, end
                if best:
                    rows, numbers = zip(*best)
                    similarity, first, end = zip(*best.values())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), ids.take(pa.array(numbers)), pa.array(similarity),
                         pa.array(first, pa.int64()), pa.array(end, pa.int64())], schema.names)

        return source.mapInArrow(run, schema)

    found = None
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        own = search(part)
        found = own if found is None else found.union(own)
    return found
