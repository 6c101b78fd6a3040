"""A learned quality score for texts: a factorisation machine.

Features are word frequencies in hashed buckets, statistics of the text's
structure, and its size. Besides a weight, each feature has a short vector; the
dot product of two features' vectors weighs their joint occurrence. The sum over
all pairs equals half of (square of the sum minus sum of the squares), so scoring
takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm.quality_rules import text_counts
from kirastat.llm.textbatch import TextBatch, text_chunks

WORD_BUCKETS = 2048
STATISTICS = 12
ROWS_AT_ONCE = 256
TRAINING_ROWS = 4000
FACTORS = 8

_KINDS = np.zeros((4, 256), bool)
_KINDS[0, ord("A"):ord("Z") + 1] = True
_KINDS[1, ord("0"):ord("9") + 1] = True
_KINDS[2, list(b"!?.,;:'\"()-")] = True
_KINDS[3, 0x0A] = True


class Machine(NamedTuple):
    """Bias, weights and vectors, with the scaling of the structure statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def features(chunk: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Per row: word frequencies by bucket (of length 1), and structure statistics."""
    bucket = (chunk.word_hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    words = np.bincount(chunk.word_rows * WORD_BUCKETS + bucket, minlength=chunk.rows * WORD_BUCKETS)
    words = words.reshape(chunk.rows, WORD_BUCKETS).astype(np.float32)
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)
    found = text_counts(chunk)
    n, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    kinds = [chunk.row_sums(kind[chunk.data]) for kind in _KINDS]
    distinct = (words > 0).sum(1)
    statistics = np.stack([
        np.log1p(found["n_words"]), np.log1p(np.diff(chunk.bounds)), chars / n,
        found["n_symbols"] / chars, found["n_dup_lines"] / (kinds[3] + 1), found["n_repeat_words"] / n,
        kinds[0] / chars, kinds[1] / chars, kinds[2] / chars, np.log1p(kinds[3]),
        distinct / np.minimum(n, WORD_BUCKETS), found["n_words"] == 0], axis=1)
    return words, statistics.astype(np.float32)


def probability(machine: Machine, words: np.ndarray, statistics: np.ndarray) -> np.ndarray:
    x = np.concatenate([words, np.clip((statistics - machine.mean) / machine.scale, -5, 5)], axis=1)
    pairs = ((x @ machine.factors) ** 2 - x ** 2 @ machine.factors ** 2).sum(1) / 2
    return 1 / (1 + np.exp(-np.clip(machine.bias + x @ machine.weights + pairs, -30, 30)))


def fit(words: np.ndarray, statistics: np.ndarray, label: np.ndarray, passes: int = 40,
        rate: float = 0.02, penalty: float = 1e-4) -> Machine:
    """Minimise logistic loss with Adam; both classes count alike. The result is repeatable."""
    random = np.random.default_rng(0)
    machine = Machine(0.0, np.zeros(words.shape[1] + statistics.shape[1], np.float32),
                      random.normal(0, 0.01, (words.shape[1] + statistics.shape[1], FACTORS)).astype(np.float32),
                      statistics.mean(0), statistics.std(0) + 1e-3)
    x = np.concatenate([words, np.clip((statistics - machine.mean) / machine.scale, -5, 5)], axis=1)
    share = np.clip(label.mean(), 0.01, 0.99)
    importance = np.where(label > 0, 0.5 / share, 0.5 / (1 - share))
    values = [np.zeros(1, np.float32), machine.weights, machine.factors]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(passes):
        for part in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            own, squares = x[part], x[part] ** 2
            summed = own @ values[2]
            logit = values[0] + own @ values[1] + (summed ** 2 - squares @ values[2] ** 2).sum(1) / 2
            error = (importance[part] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label[part]) / len(part)
                     ).astype(np.float32)
            gradients = [error.sum(keepdims=True), own.T @ error + penalty * values[1],
                         own.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * values[2]
                         + penalty * values[2]]
            for value, gradient, (first, second) in zip(values, gradients, moments):
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return machine._replace(bias=float(values[0][0]))


def train(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> Machine:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without an id or a label are left out; of several labels
    for one id the highest counts. With labels of one class only, or none, the
    result scores every text the same.
    """
    chosen = (labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("float").alias("label"))
              .dropna().groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in text_chunks(batch.column(1), rows=ROWS_AT_ONCE):
                words, statistics = features(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, chunk.rows), batch.column(2).slice(row, chunk.rows),
                     pa.array([x.tobytes() for x in words.astype(np.float16)], pa.binary()),
                     pa.array([x.tobytes() for x in statistics], pa.binary())],
                    ["id", "label", "words", "statistics"])

    # A broadcast of at most `rows` ids and labels.
    schema = T.StructType([texts.schema["id"], *T._parse_datatype_string(
        "label float, words binary, statistics binary")])
    # Of several texts for one id, the one with the lowest features counts.
    found = (texts.join(F.broadcast(chosen), "id").mapInArrow(extract, schema)
             .groupBy("id").agg(F.min(F.struct("words", "statistics", "label")).alias("x"))
             .select("id", "x.*").toArrow().sort_by("id"))
    if not found.num_rows:
        return fit(np.zeros((1, WORD_BUCKETS), np.float32), np.zeros((1, STATISTICS), np.float32), np.zeros(1))
    read = lambda name, kind: np.stack([np.frombuffer(x, kind) for x in found[name].to_pylist()]).astype(np.float32)
    return fit(read("words", np.float16), read("statistics", np.float32), found["label"].to_numpy())


def score_quality(docs: DataFrame, machine: Machine, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every document; higher means label 1 is likelier.

    Null counts as the empty text, which has a score like any other. The whole
    text is read. An existing column of that name is replaced.
    """
    others = [c for c in docs.columns if c != score]
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(score, T.DoubleType())])
    position = others.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in text_chunks(batch.column(position), rows=ROWS_AT_ONCE):
                values = np.round(probability(machine, *features(chunk)).astype(float), 6)
                yield pa.RecordBatch.from_arrays([*batch.slice(row, chunk.rows).columns, pa.array(values)],
                                                 schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in others)).mapInArrow(run, schema)
