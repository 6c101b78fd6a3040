"""Exact ranked search: the best documents of the whole corpus for each query text.

The score is a sum over the query's terms of the term's rarity times its saturated,
length-adjusted frequency in the document, all in whole numbers, so that it is the same
however the corpus is dealt.

A dual-tree search finds the best without scoring every pair. Queries lie in a hierarchy
of groups, and so do the documents of a chunk; a group holds the maximum of every
coordinate over its members. The product of two groups' maxima is a bound for every pair
in them. If it is below the weakest of the current best scores of all queries in the
group, the whole batch of pairs is skipped. Each task keeps its own best lists, and a
shuffle of only those merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm.blocks import is_in
from kirastat.llm.textbatch import TextBatch, text_batch, text_chunks

QUERIES_AT_ONCE = 1000
FAN_OUT = 8
LEVELS = 3
MATRIX_CELLS = 1 << 22
CHUNK_BYTES = 1 << 22
EXACT_DOUBLE = 1 << 53
NO_ID = np.iinfo(np.int64).min

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = np.array([x + 32 if 65 <= x <= 90 else x if x > 127 or chr(x).isalnum() else 32 for x in range(256)], np.uint8)


def terms_of(chunk: TextBatch) -> TextBatch:
    """The chunk with its terms as words."""
    return TextBatch(TERM_BYTES[chunk.data], chunk.bounds)


@dataclass
class Queries:
    """Some queries, ordered so that neighbours share terms, and the terms that they hold."""

    ids: list
    terms: np.ndarray     # sorted hashes
    columns: np.ndarray   # the column of each of these terms
    counts: np.ndarray    # query by column: how often the query holds the term


def _likeness_order(counts: np.ndarray) -> np.ndarray:
    """Rows in an order in which similar ones are neighbours: halved again and again between two far rows."""
    waiting, order = [np.arange(len(counts))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= FAN_OUT // 2:
            order.append(rows)
            continue
        own = counts[rows] / np.maximum(1e-9, np.linalg.norm(counts[rows], axis=1))[:, None]
        one = own[np.argmin(own @ own[0])]
        other = own[np.argmin(own @ one)]
        by_side = rows[np.argsort(own @ (other - one), kind="stable")]
        waiting += [by_side[len(rows) // 2:], by_side[:len(rows) // 2]]
    return np.concatenate(order) if order else np.zeros(0, np.int64)


def _queries(table: pa.Table) -> Queries:
    batch = terms_of(text_batch(table["text"]))
    terms, column = np.unique(batch.word_hashes, return_inverse=True)
    counts = np.zeros((batch.rows, len(terms)))
    np.add.at(counts, (batch.word_rows, column), 1)
    order = _likeness_order(counts)
    counts = counts[order]
    # Columns follow the first query that holds them, so that like terms are neighbours too.
    by_query = np.argsort((counts > 0).argmax(0), kind="stable") if len(counts) else np.zeros(0, np.int64)
    columns = np.empty(len(terms), np.int64)
    columns[by_query] = np.arange(len(terms))
    ids = table["id"].to_pylist()
    return Queries([ids[k] for k in order], terms, columns, counts[:, by_query])


def _hits(chunk: TextBatch, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and frequencies of the queries' terms in a chunk of documents."""
    known = np.flatnonzero(is_in(chunk.word_hashes, queries.terms))
    column = queries.columns[np.searchsorted(queries.terms, chunk.word_hashes[known])]
    width = max(1, len(queries.terms))
    cells, times = np.unique(chunk.word_rows[known] * width + column, return_counts=True)
    return cells // width, cells % width, times


def _corpus_counts(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each of the queries' terms."""
    width = len(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(width + 2, np.int64)
        for batch in batches:
            for _, raw in text_chunks(batch.column(1)):
                chunk = terms_of(raw)
                found[:width] += np.bincount(_hits(chunk, queries)[1], minlength=width)
                found[width] += np.count_nonzero(np.diff(chunk.word_bounds))
                found[width + 1] += len(chunk.starts)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["at", "n"])

    summed = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(width + 2, np.int64)
    total[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return int(total[width]), int(total[width + 1]), total[:width]


def _maxima(rows: np.ndarray) -> list[np.ndarray]:
    """The rows, then the coordinate maxima of their groups, of the groups of these, and so on."""
    levels = [rows]
    for _ in range(LEVELS):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT)))
    return levels


class BestLists:
    """The best documents so far for each query."""

    def __init__(self, weights: np.ndarray, k: int) -> None:
        self.k = k
        self.levels = _maxima(weights)
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.weakest = np.ones(len(weights), np.int64)
        self.scored_pairs = 0

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search a chunk: ``values`` has a row for each document, in an order that keeps like ones together."""
        documents = _maxima(values)
        alive = np.ones((len(documents[-1]), len(self.levels[-1])), bool)
        for level in range(LEVELS, 0, -1):
            weakest = np.minimum.reduceat(self.weakest, np.arange(0, len(self.weakest), FAN_OUT ** level))
            rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            bound = documents[level][rows] @ self.levels[level][columns].T
            alive[np.ix_(rows, columns)] &= bound >= weakest[columns]
            below = documents[level - 1], self.levels[level - 1]
            alive = alive.repeat(FAN_OUT, 0)[:len(below[0])].repeat(FAN_OUT, 1)[:, :len(below[1])]
        found = [(self.query, self.id, self.score)]
        for first in range(0, len(self.weakest), FAN_OUT):
            rows = np.flatnonzero(alive[:, first])
            score = (values[rows] @ self.levels[0][first:first + FAN_OUT].T).astype(np.int64)
            self.scored_pairs += score.size
            row, query = np.nonzero(score >= self.weakest[first:first + FAN_OUT])
            found.append((query + first, ids[rows[row]], score[row, query]))
        query, own, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((own, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < self.k]
        self.query, self.id, self.score = query[order], own[order], score[order]
        full = np.flatnonzero(place[place < self.k] == self.k - 1)
        self.weakest[self.query[full]] = self.score[full]


def _search(texts: DataFrame, table: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for the queries in ``table``: ``item_id``, ``doc_id`` and ``score``."""
    queries = _queries(table)
    documents, all_terms, holders = _corpus_counts(texts, queries)
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in holders.tolist()], float)
    weights = np.empty_like(queries.counts)
    weights[:] = queries.counts * rarity
    # A frequency counts for less than a million, and doubles add whole numbers exactly up to their limit.
    if len(weights) and weights.sum(1).max() * 1_000_000 >= EXACT_DOUBLE:
        weights = weights.astype(np.int64)
    rows_at_once = max(FAN_OUT ** 2, MATRIX_CELLS // max(1, len(queries.terms)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(weights, k)
        for batch in batches:
            own = batch.column(0).fill_null(NO_ID).to_numpy()
            for start, raw in text_chunks(batch.column(1), CHUNK_BYTES, rows_at_once):
                chunk = terms_of(raw)
                row, column, times = _hits(chunk, queries)
                if not len(row):
                    continue
                length = 25 + 75 * np.diff(chunk.word_bounds) * documents // all_terms
                value = 1_000_000_000 * times // (1000 * times + 8 * length[row])
                # Documents go next to those with the same most telling term.
                telling = np.lexsort((-value * rarity[column], row))
                first = telling[np.searchsorted(row, np.unique(row))]
                order = row[first[np.argsort(column[first], kind="stable")]]
                place = np.empty(chunk.rows, np.int64)
                place[order] = np.arange(len(order))
                values = np.zeros((len(order), len(queries.terms)), weights.dtype)
                values[place[row], column] = value
                best.add(own[start + order], values)
        yield pa.RecordBatch.from_arrays(
            [pa.array([queries.ids[q] for q in best.query], table["id"].type),
             pa.array(best.id, mask=best.id == NO_ID), pa.array(best.score)], ["item_id", "doc_id", "score"])

    if not len(queries.terms) or not all_terms:
        return texts.sparkSession.createDataFrame([], f"item_id {_spark_type(table)}, doc_id long, score long")
    return texts.mapInArrow(search, f"item_id {_spark_type(table)}, doc_id long, score long")


def _spark_type(table: pa.Table) -> str:
    return "string" if pa.types.is_string(table["id"].type) else "long"


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                     query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Ranks count from 1; equal scores go by ascending ``doc_id``, a null id first. Only scores
    above 0 count, so a query without a known term has no rows. All documents are searched,
    with their whole texts. Queries are taken ``QUERIES_AT_ONCE`` at a time, which bounds
    what is sent to the tasks. A null text has no terms. Repeated rows of ``queries`` count
    once; repeated rows of ``docs`` each hold a rank. Further columns are ignored.
    """
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = "long" if isinstance(queries.schema[query_id].dataType, T.IntegralType) else "string"
    asked = queries.select(F.col(f"`{query_id}`").cast(kind).alias("id"),
                           F.col(f"`{query_text}`").cast("string").alias("text")).distinct()
    parts = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    found = reduce(DataFrame.union, [_search(texts, asked.filter(part == n).orderBy("id", "text").toArrow(), k)
                                     for n in range(parts)])
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
