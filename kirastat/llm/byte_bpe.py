"""Byte-level byte-pair encoding and decoding with a given vocabulary.

A text is split by a pattern, and in each piece the adjacent pair of tokens
with the lowest rank is merged until no pair is in the vocabulary. For each
piece a segment tree over its byte positions holds the lowest pair rank; walking
down from the root finds the leftmost minimum. A merge changes the pairs of two
live neighbours, which takes a logarithmic number of updates. The trees of many
pieces are kept as rows of one array, so one step merges a pair in each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.iinfo(np.int32).max
REMEMBERED_PIECES = 60_000
TREE_CELLS = 1 << 21
TEXTS_AT_ONCE = 256


class Vocabulary:
    """Tokens by rank, read from the lines of a rank file (base64 token, space, rank)."""

    def __init__(self, lines: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def shared_ids(self) -> np.ndarray:
        """One Python integer per rank, so that remembered pieces need none of their own."""
        return np.arange(max(self.ranks.values()) + 1).astype(object)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens that form a token, as sorted ``left << 32 | right``, and its rank."""
        found = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int32)

    @cached_property
    def token_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in a row; each rank's start and length there."""
        size = max(self.ranks.values()) + 1
        lengths = np.zeros(size, np.int64)
        ordered = sorted(self.ranks.items(), key=lambda x: x[1])
        lengths[[rank for _, rank in ordered]] = [len(token) for token, _ in ordered]
        return (np.frombuffer(b"".join(token for token, _ in ordered), np.uint8),
                np.cumsum(lengths) - lengths, lengths)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self.pairs
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes], leaves: int) -> list[tuple[int, ...]]:
        """Encode pieces of at most ``leaves`` bytes, a power of two."""
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        inside = np.arange(leaves) < lengths[:, None]
        token = np.full((n, leaves + 1), -1, np.int32)
        token[:, :-1][inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, leaves + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, leaves, dtype=np.int32), (n, 1))
        tree = np.full((n, 2 * leaves), NO_PAIR, np.int32)
        paired = np.zeros((n, leaves), bool)
        paired[:, :-1] = inside[:, 1:]
        row, at = np.nonzero(paired)
        tree[row, leaves + at] = self.pair_ranks(token[row, at], token[row, at + 1])
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            lowest = tree[live, 1]
            node = np.ones(len(live), np.int64)
            while node[0] < leaves:
                node = 2 * node + (tree[live, 2 * node] != lowest)
            at = node - leaves
            gone = after[live, at]
            following, previous = after[live, gone], before[live, at]
            token[live, at] = lowest
            token[live, gone] = -1
            after[live, at] = following
            before[live, np.minimum(following, leaves)] = at
            self._set(tree, live, leaves + gone, np.full(len(live), NO_PAIR))
            right = token[live, np.minimum(following, leaves)]
            self._set(tree, live, leaves + at,
                      np.where(right >= 0, self.pair_ranks(token[live, at], right), NO_PAIR))
            some = np.flatnonzero(previous >= 0)
            rows, previous = live[some], previous[some]
            self._set(tree, rows, leaves + previous,
                      self.pair_ranks(token[rows, previous], token[rows, at[some]]))
            live = live[tree[live, 1] != NO_PAIR]

        left = token[:, :-1] >= 0
        ids, ends = self.shared_ids[token[:, :-1][left]].tolist(), np.cumsum(left.sum(1)).tolist()
        return [tuple(ids[start:end]) for start, end in zip([0, *ends], ends)]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, node: np.ndarray, value: np.ndarray) -> None:
        """Point update: change a leaf of each row and the minima above it."""
        tree[rows, node] = value
        while len(node) and node[0] > 1:
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def learn_pieces(self, pieces: set[str]) -> None:
        """Encode the pieces that are not remembered.

        When many are remembered, those not used since the last such time are forgotten.
        """
        if len(self.remembered) > REMEMBERED_PIECES:
            self.older, self.remembered = self.remembered, {}
        by_size: dict[int, list[str]] = {}
        for piece in [p for p in pieces if p not in self.remembered]:
            data = piece.encode()
            if piece in self.older:
                self.remembered[piece] = self.older[piece]
            elif data in self.ranks:
                self.remembered[piece] = (self.ranks[data],)
            else:
                by_size.setdefault(1 << (len(data) - 1).bit_length(), []).append(piece)
        for leaves, same in by_size.items():
            step = max(1, TREE_CELLS // leaves // 8)
            for i in range(0, len(same), step):
                part = same[i:i + step]
                self.remembered.update(zip(part, self.merge([p.encode() for p in part], leaves)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = regex.compile(SPLIT_PATTERN).findall
        pieces = [split(text) for text in texts]
        self.learn_pieces(set(chain.from_iterable(pieces)))
        known = self.remembered
        return [list(chain.from_iterable([known[p] for p in own])) for own in pieces]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, and the end of each token among them."""
        data, starts, lengths = self.token_bytes
        size = lengths[ids]
        ends = np.cumsum(size)
        return data[np.repeat(starts[ids] - ends + size, size) + np.arange(size.sum())], ends


def read_rank_file(spark: SparkSession, path: str):
    """The lines of a rank file as a broadcast value; a vocabulary has about a megabyte."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


_loaded: dict[int, Vocabulary] = {}


def _vocabulary(lines) -> Vocabulary:
    """One vocabulary per Python worker, with the pieces it remembers."""
    key = hash(lines.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(lines.value)
    return _loaded[key]


def encode_texts(docs: DataFrame, ranks, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace ``text`` by ``ids``, the token ids of the whole text, without special tokens.

    ``ranks`` comes from ``read_rank_file``. All rows and other columns stay.
    A null or empty text has no tokens. A column of the new name is replaced.
    """
    others = [c for c in docs.columns if c not in (text, ids)]
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                found = vocabulary.encode([x or "" for x in part.column(len(others)).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = pa.array(np.fromiter(chain.from_iterable(found), np.int32, ends[-1]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(ends, flat)],
                                                 schema.names)

    return docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids``; null and no ids give no bytes.

    A column of that name is replaced.
    """
    encoded = encoded.drop(decoded)
    schema = T.StructType([*encoded.schema, T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                lists = part.column(part.schema.get_field_index(ids))
                data, ends = vocabulary.decode(lists.flatten().to_numpy())
                counts = np.cumsum([0, *(x or 0 for x in lists.value_lengths().to_pylist())])
                offsets = np.concatenate([[0], ends])[counts].astype(np.int32)
                own = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows,
                                                  [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, own], schema.names)

    return encoded.mapInArrow(run, schema)
