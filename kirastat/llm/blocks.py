"""Finding sequences that repeat anywhere in a corpus, by questions between blocks.

The documents are dealt into blocks of bounded size. A block sends the hashes
it wants to know about to buckets (ranges of the hash), each hash once however
often the block holds it. A bucket sees one request from every block at most,
so even a passage that stands in a third of all documents costs it only one
entry per block. It answers with one bit for each hash: whether another block
asked for it too. Requests and answers are packed into binary columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
REQUEST = "bucket int, block int, payload binary"
REPLY = "block int, step int, bucket int, payload binary"


def block_count(docs: DataFrame, text: str) -> int:
    """Blocks so that each holds about ``BLOCK_BYTES`` of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               math.ceil(size / BLOCK_BYTES))


def in_blocks(docs: DataFrame, doc_id: str, text: str, count: int) -> DataFrame:
    """Columns ``doc_id``, ``text`` and ``block``; other columns are left out."""
    return (docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                        F.col(f"`{text}`").cast("string").alias("text"))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")))


def bucket_cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted hashes begins, and the end."""
    high = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(high, np.arange(buckets + 1, dtype=np.uint64))


def hash_requests(block: int, hashes: np.ndarray, buckets: int, kind: str) -> pa.Table:
    """Requests for sorted distinct hashes; ``kind`` is the type sent.

    With ``uint32`` the lower half is sent, which halves the volume and now
    and then takes a unique hash for a repeated one.
    """
    cuts = bucket_cuts(hashes, buckets)
    full = np.flatnonzero(np.diff(cuts))
    sent = hashes.astype(kind)
    return pa.table({"bucket": pa.array(full, pa.int32()),
                     "block": pa.array(np.full(len(full), block), pa.int32()),
                     "payload": pa.array([sent[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())})


def answer_hashes(step: int, kind: str) -> Callable[[tuple, pa.Table], pa.Table]:
    """A function that answers a bucket's requests with packed bits."""
    def answer(key: tuple, requests: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, kind) for x in requests["payload"].to_pylist()]
        every = np.concatenate(asked)
        order = np.argsort(every)
        same = every[order][1:] == every[order][:-1]
        repeated = np.zeros(len(every), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        ends = np.cumsum([len(x) for x in asked])
        bits = [np.packbits(part).tobytes() for part in np.split(repeated, ends[:-1])]
        n = len(asked)
        return pa.table({"block": requests["block"], "step": pa.array([step] * n, pa.int32()),
                         "bucket": requests["bucket"], "payload": pa.array(bits, pa.binary())})
    return answer


def answered(replies: pa.Table, step: int, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to one step's requests, one boolean for each sorted hash."""
    out = np.zeros(len(hashes), bool)
    cuts = bucket_cuts(hashes, buckets)
    for at, bucket, payload in zip(replies["step"].to_pylist(), replies["bucket"].to_pylist(),
                                   replies["payload"].to_pylist()):
        if at == step:
            start, end = cuts[bucket], cuts[bucket + 1]
            out[start:end] = np.unpackbits(np.frombuffer(payload, np.uint8), count=end - start)
    return out


def distinct_with_repeats(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a block, and which of them it holds twice or more."""
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
    return values, counts > 1


def is_in(hashes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Membership in a sorted array."""
    if not len(chosen):
        return np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
    return chosen[at] == hashes


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the stretches ``starts[i]:ends[i]``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(ends, 0, size), -1)
    return np.cumsum(change[:-1]) > 0
