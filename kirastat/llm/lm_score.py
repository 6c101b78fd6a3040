"""Scoring documents with a masked language model trained on the corpus itself.

A small network predicts each word from two words on either side, with the word
itself hidden. The sum of the words' log-probabilities is the document's
pseudo-likelihood.

The network predicts classes. Each of the most frequent words of the whole corpus
has its own; other words share hashed classes, and a word's probability is that of
its class times its share of the class's occurrences in the corpus. The counts of all
words stay in a distributed table, which blocks of documents ask for their words.
Documents are dealt into training blocks by their content. The network is trained on
each block from the same start, and the corpus's model is the mean of all blocks'
models, weighted by their words. Averages are taken slice by slice in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm import blocks
from kirastat.llm.textbatch import TextBatch, text_chunks
from kirastat.session import work_root

GROUPS = 64
CLASSES = GROUPS * GROUPS
FREQUENT_WORDS = 3000
OUTSIDE = CLASSES
WINDOW = (-2, -1, 1, 2)
HIDDEN = 24
SLICE = 1 << 15
COUNT_FLUSH = 1 << 20
STEP_WORDS = 1 << 13
PIECE = 128
RATE = 0.2
SAFE = 40.0
# Occurrences that all words unseen in the corpus have together in each shared class.
UNSEEN = 0.5

SHAPES = [(len(WINDOW), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, GROUPS), (GROUPS,),
          (GROUPS, HIDDEN, GROUPS), (GROUPS, GROUPS)]


def new_model() -> list[np.ndarray]:
    """Context vectors, hidden bias, then weights and biases of the group and of the class in it."""
    random = np.random.default_rng(11)
    return [(random.normal(0, 0.1, s) if len(s) > 1 and s != (GROUPS, GROUPS) else np.zeros(s)).astype(np.float32)
            for s in SHAPES]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word``, the hash of each word of all documents, and ``times``, how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = [], 0
            for _, chunk in text_chunks(batch.column(0)):
                waiting.append(chunk.word_hashes)
                size += len(chunk.starts)
                if size > COUNT_FLUSH:
                    yield counted(waiting)
                    waiting, size = [], 0
            if waiting:
                yield counted(waiting)

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, times = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    work_root(docs.sparkSession)
    return (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word long, times long")
            .groupBy("word").agg(F.sum("times").alias("times")).checkpoint())


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, in the order of their rank."""
    top = counts.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS)
    return np.array([r[0] for r in top.select("word").collect()], np.int64).view(np.uint64)


def classes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class of each word hash: its rank if it is frequent, else one of the hashed classes."""
    order = np.argsort(frequent)
    rare = len(frequent) + (words >> np.uint64(32)).astype(np.int64) % (CLASSES - len(frequent))
    if not len(frequent):
        return rare
    at = np.minimum(np.searchsorted(frequent[order], words), len(frequent) - 1)
    # Neighbouring ranks go to different groups, so that groups are about equally frequent.
    return np.where(frequent[order][at] == words, order[at], rare) * 65 % CLASSES


def class_totals(counts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often the words of each class occur in the corpus."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            own = classes(batch.column(0).to_numpy().view(np.uint64), frequent)
            total += np.bincount(own, batch.column(1).to_numpy(), CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(total)], ["class", "times"])

    found = counts.mapInArrow(add, "class int, times double").groupBy("class").agg(F.sum("times").alias("times")).toArrow()
    totals = np.zeros(CLASSES)
    totals[found["class"].to_numpy()] = found["times"].to_numpy()
    return totals


def contexts(chunk: TextBatch, word: np.ndarray) -> np.ndarray:
    """Classes of the neighbours of each word; ``OUTSIDE`` beyond the document."""
    around = np.full((len(word), len(WINDOW)), OUTSIDE)
    for column, step in enumerate(WINDOW):
        here = slice(max(0, -step), len(word) - max(0, step))
        there = slice(max(0, step), len(word) - max(0, -step))
        if len(word) > abs(step):
            same = chunk.word_rows[here] == chunk.word_rows[there]
            around[here, column] = np.where(same, word[there], OUTSIDE)
    return around


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix`` in pieces so small that each is one thread's work.

    Tasks share the cores already; threads within them would mostly wait for each other.
    """
    whole = len(rows) // PIECE * PIECE
    out = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    np.matmul(rows[:whole].reshape(-1, PIECE, rows.shape[1]), matrix, out=out[:whole].reshape(-1, PIECE, matrix.shape[1]))
    np.matmul(rows[whole:], matrix, out=out[whole:])
    return out


def _summed_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``one.T @ other`` in such pieces."""
    whole = len(one) // PIECE * PIECE
    pieces = one[:whole].reshape(-1, PIECE, one.shape[1]).transpose(0, 2, 1) @ other[:whole].reshape(-1, PIECE, other.shape[1])
    return pieces.sum(0) + one[whole:].T @ other[whole:]


def _bounded(scores: np.ndarray, weights: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """Scores whose exponentials can be added up.

    Hidden values lie between -1 and 1, so weights bound the scores. Only if they allow very
    large ones does each row need its maximum taken off, which leaves all shares as they are.
    """
    if (np.abs(weights).sum(-2) + np.abs(biases)).max() > SAFE:
        scores -= scores.max(1, keepdims=True)
    return scores


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials, in place of the scores, and the sum of each row."""
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def _by_class(classes: np.ndarray) -> np.ndarray:
    """The stable order of small numbers, which are sorted faster if narrow."""
    return np.argsort(classes.astype(np.uint16), kind="stable")


def _hidden(model: list[np.ndarray], around: np.ndarray) -> np.ndarray:
    total = model[1] + model[0][0].take(around[:, 0], 0)
    for column in range(1, len(WINDOW)):
        total += model[0][column].take(around[:, column], 0)
    return np.tanh(total, out=total)


def _by_group(group: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group that occurs in the sorted ``group``, with its rows."""
    cuts = np.searchsorted(group, np.arange(GROUPS + 1))
    return ((g, slice(cuts[g], cuts[g + 1])) for g in range(GROUPS) if cuts[g] < cuts[g + 1])


def _group_scores(model: list[np.ndarray], hidden: np.ndarray) -> np.ndarray:
    scores = _times(hidden, model[2])
    scores += model[3]
    return _bounded(scores, model[2], model[3])


def _class_scores(model: list[np.ndarray], hidden: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Scores of the classes within each row's group; ``group`` is sorted."""
    scores = np.empty((len(hidden), GROUPS), np.float32)
    for g, rows in _by_group(group):
        np.add(_times(hidden[rows], model[4][g]), model[5][g], out=scores[rows])
    return _bounded(scores, model[4], model[5])


def log_probabilities(model: list[np.ndarray], word: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability given its neighbours."""
    order = _by_class(word // GROUPS)
    hidden, row = _hidden(model, around[order]), np.arange(len(word))
    group, inner = word[order] // GROUPS, word[order] % GROUPS
    found = np.empty(len(word), np.float32)
    own = np.zeros(len(word), np.float32)
    for scores, chosen in ((_group_scores(model, hidden), group), (_class_scores(model, hidden, group), inner)):
        own += scores[row, chosen] - np.log(_exponentials(scores)[1])
    found[order] = own
    return found


def train_step(model: list[np.ndarray], squares: list[np.ndarray], word: np.ndarray, around: np.ndarray,
               rate: float = RATE) -> None:
    """One AdaGrad step on the negative log-probability of the hidden words."""
    n = len(word)
    order = _by_class(word // GROUPS)
    word, around = word[order], around[order]
    hidden = _hidden(model, around)
    group, inner = word // GROUPS, word % GROUPS
    error, total = _exponentials(_group_scores(model, hidden))
    error *= (1 / (n * total))[:, None]
    error[np.arange(n), group] -= np.float32(1 / n)
    gradient = [None, None, _summed_products(hidden, error), error.sum(0), np.zeros(SHAPES[4], np.float32),
                np.zeros(SHAPES[5], np.float32)]
    back = _times(error, model[2].T)
    own, total = _exponentials(_class_scores(model, hidden, group))
    own *= (1 / (n * total))[:, None]
    own[np.arange(n), inner] -= np.float32(1 / n)
    for g, rows in _by_group(group):
        gradient[4][g], gradient[5][g] = _summed_products(hidden[rows], own[rows]), own[rows].sum(0)
        back[rows] += _times(own[rows], model[4][g].T)
    back *= 1 - hidden ** 2
    gradient[1] = back.sum(0)
    for k in range(1, len(model)):
        squares[k] += gradient[k] ** 2
        model[k] -= rate * gradient[k] / np.sqrt(squares[k] + 1e-8)
    for column in range(len(WINDOW)):
        order = _by_class(around[:, column])
        context = around[order, column]
        first = np.flatnonzero(np.diff(context, prepend=-1))
        used, summed = context[first], np.add.reduceat(back.take(order, 0), first)
        squares[0][column][used] += summed ** 2
        model[0][column][used] -= rate * summed / np.sqrt(squares[0][column][used] + 1e-8)


def train(docs: DataFrame, frequent: np.ndarray, text: str = "text") -> list[np.ndarray]:
    """The mean of the models learned from all blocks of documents.

    Every word of every document is hidden once and predicted. Blocks and the order in them
    follow from the rows alone, so the model is the same however they are partitioned.
    """
    def learn(table: pa.Table) -> pa.Table:
        model, seen = new_model(), 0
        squares = [np.zeros_like(x) for x in model]
        for _, chunk in text_chunks(table.sort_by("place")["text"]):
            word = classes(chunk.word_hashes, frequent)
            around = contexts(chunk, word)
            for part in np.array_split(np.arange(len(word)), max(1, len(word) // STEP_WORDS)):
                if len(part):
                    train_step(model, squares, word[part], around[part])
            seen += len(word)
        flat = np.concatenate([x.ravel() for x in model])
        parts = [flat[i:i + SLICE] for i in range(0, len(flat), SLICE)] if seen else []
        return pa.table({"slice": pa.array(range(len(parts)), pa.int32()), "words": pa.array([seen] * len(parts), pa.int64()),
                         "values": pa.array([p.tobytes() for p in parts], pa.binary())})

    def average(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Running sums, so that one task holds one model per slice, however many there are."""
        sums: dict[int, list] = {}
        for batch in table:
            for number, words, values in zip(*(c.to_pylist() for c in batch.columns)):
                own = sums.setdefault(number, [0, 0.0])
                own[0] += words
                own[1] = own[1] + words * np.frombuffer(values, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([x[0] for x in sums.values()], pa.int64()),
             pa.array([(x[1] / x[0]).astype(np.float32).tobytes() for x in sums.values()], pa.binary())],
            ["slice", "words", "values"])

    schema = "slice int, words long, values binary"
    own = F.col(f"`{text}`").cast("string")
    size = docs.agg(F.sum(F.octet_length(own))).first()[0] or 0
    keys = [F.col(f"`{x.name}`") for x in docs.schema if isinstance(x.dataType, T.AtomicType)]
    placed = docs.select(own.alias("text"), F.xxhash64(*keys).alias("place"))
    block = F.pmod("place", F.lit(max(1, math.ceil(size / blocks.BLOCK_BYTES))))
    means = (placed.groupBy(block.alias("block")).applyInArrow(learn, schema)
             .repartition("slice").mapInArrow(average, schema).orderBy("slice").toArrow())
    if not means.num_rows:
        return new_model()
    flat = np.concatenate([np.frombuffer(x, np.float32) for x in means["values"].to_pylist()])
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES])
    return [x.reshape(s) for x, s in zip(np.split(flat, ends[:-1]), SHAPES)]


def score_likelihood(docs: DataFrame, model: list[np.ndarray], frequent: np.ndarray, counts: DataFrame,
                     text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (the sum) and ``mean_log_likelihood``.

    ``counts`` are the corpus's word counts. Words that it lacks share ``UNSEEN``
    occurrences in their class. Whole texts are scored, all words of them. A null or
    empty text has no tokens, a sum of 0 and a null mean. Columns of those names are
    replaced.
    """
    new = [("n_tokens", T.LongType()), ("log_likelihood", T.DoubleType()), ("mean_log_likelihood", T.DoubleType())]
    others = [c for c in docs.columns if c not in dict(new)]
    schema = T.StructType([*(docs.schema[c] for c in others), *(T.StructField(*x) for x in new)])
    names = [f"c{k}" for k in range(len(others))]
    own_text = names[others.index(text)]
    plain = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in zip(others, names)))
    count = blocks.block_count(plain, own_text)
    keys = [x.name for x in plain.schema if isinstance(x.dataType, T.AtomicType)]
    dealt = plain.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int"))
    totals, alone = class_totals(counts, frequent), np.sort(frequent)

    def shared_words(table: pa.Table) -> np.ndarray:
        """Sorted distinct words of a block that share their class with others."""
        found = np.unique(np.concatenate([np.unique(chunk.word_hashes) for _, chunk in text_chunks(table[own_text])]))
        return found[~blocks.is_in(found, alone)]

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return blocks.hash_requests(key[0].as_py(), shared_words(table), count, "uint64")

    def answer(requests: pa.Table, known: pa.Table) -> pa.Table:
        words, times = known["word"].to_numpy().view(np.uint64), known["times"].to_numpy()
        order = np.argsort(words)
        words, times = words[order], times[order]
        payloads = []
        for payload in requests["payload"].to_pylist():
            asked = np.frombuffer(payload, np.uint64)
            seen = blocks.is_in(asked, words)
            found = np.full(len(asked), UNSEEN, np.float32)
            found[seen] = times[np.searchsorted(words, asked[seen])]
            payloads.append(found.tobytes())
        return pa.table({"block": requests["block"], "bucket": requests["bucket"],
                         "payload": pa.array(payloads, pa.binary())})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        shared = shared_words(table)
        cuts, times = blocks.bucket_cuts(shared, count), np.zeros(len(shared))
        for bucket, payload in zip(replies["bucket"].to_pylist(), replies["payload"].to_pylist()):
            times[cuts[bucket]:cuts[bucket + 1]] = np.frombuffer(payload, np.float32)
        shares = np.log(times / (totals[classes(shared, frequent)] + UNSEEN))
        n_words, sums = [], []
        for _, chunk in text_chunks(table[own_text]):
            word = classes(chunk.word_hashes, frequent)
            around = contexts(chunk, word)
            found = np.concatenate([np.zeros(0), *(log_probabilities(model, word[i:i + STEP_WORDS], around[i:i + STEP_WORDS])
                                                   for i in range(0, len(word), STEP_WORDS))])
            rows = np.flatnonzero(blocks.is_in(chunk.word_hashes, shared))
            found[rows] += shares[np.searchsorted(shared, chunk.word_hashes[rows])]
            n_words.append(np.diff(chunk.word_bounds))
            sums.append(np.diff(np.concatenate([[0], np.cumsum(found)])[chunk.word_bounds]))
        words, total = np.concatenate(n_words), np.round(np.concatenate(sums), 4)
        mean = pa.array(np.round(total / np.maximum(words, 1), 6), mask=words == 0)
        return pa.Table.from_arrays([*(table[name] for name in names), pa.array(words, pa.int64()), pa.array(total), mean],
                                    schema.names)

    by_block = dealt.groupBy("block")
    bucket = F.shiftright(F.shiftrightunsigned("word", 32) * count, 32).cast("int")
    replies = (by_block.applyInArrow(ask, blocks.REQUEST).groupBy("bucket")
               .cogroup(counts.withColumn("bucket", bucket).groupBy("bucket"))
               .applyInArrow(answer, "block int, bucket int, payload binary"))
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(score, schema)
