"""Removing byte strings that already stand in an earlier document.

The method is a distributed suffix array. Sorting the suffixes of a corpus
brings equal strings together. A suffix for every byte would be many times the
corpus, so only suffixes that can matter are sorted:

1. Every string of ``length`` bytes has a seed, its substring of half that
   length with the lowest hash. Equal strings have equal seeds at the same
   offset. Blocks of documents ask which of their seeds also occur elsewhere.
2. For such a seed the suffix that starts there is sorted, together with the
   few bytes before it. Sampled splitters deal the suffixes into buckets by
   their leading bytes, as long as a seed. Suffixes that share a string also
   share those, so no match crosses the boundary between two buckets.
3. A bucket sorts its suffixes by multikey quicksort. Neighbours' common
   prefixes then show which strings around a seed are equal, and the lowest
   document id among them decides.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kirastat.llm import blocks
from kirastat.llm.textbatch import TextBatch, mix, sliding, span_hashes, text_chunks, window_hashes

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
SUFFIXES = "bucket int, block int, contexts binary, ids binary"
OUTSIDE = 0xFF  # never occurs in UTF-8
SAMPLED_ROWS = 2000
FIRST_ID = np.iinfo(np.int64).min


class Suffixes(NamedTuple):
    """Distinct contexts of known seeds: key, lowest document id, bytes around the seed."""

    keys: np.ndarray
    ids: np.ndarray
    contexts: np.ndarray


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].combine_chunks().fill_null(int(FIRST_ID)).to_numpy(zero_copy_only=False)


def _seeds(chunk: TextBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds of all strings within a row."""
    size = length // 2
    hashes = window_hashes(chunk.byte_sums, size)
    reach = length - size + 1
    if len(hashes) < reach:
        return np.zeros(0, np.int64), hashes[:0]
    lowest = sliding(hashes, reach, np.minimum)
    inner = chunk.bounds[1:-1]
    crosses = blocks.covered(inner - length + 1, inner, len(chunk.data))
    lowest[crosses[:len(lowest)]] = 0
    edge = np.zeros(reach - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), reach, np.maximum) == hashes)
    return at, hashes[at]


def _around(chunk: TextBatch, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each seed, and the bounds of the bytes that strings around it can use."""
    row = np.searchsorted(chunk.bounds, at, "right") - 1
    first = np.maximum(at - (length - length // 2), chunk.bounds[row])
    return row, first, np.minimum(at + length, chunk.bounds[row + 1])


def _context_keys(chunk: TextBatch, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(span_hashes(chunk.byte_sums, first, last) + (at - first).astype(np.uint64))


def _lowest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, sorted, the place of a row with its lowest id; and each row's key number."""
    order = np.lexsort((ids, keys))
    first = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(first) - 1
    return order[first], number


def _suffixes(table: pa.Table, known: np.ndarray, length: int) -> Suffixes:
    ids, parts = _ids(table), []
    left = length - length // 2
    for start, chunk in text_chunks(table["text"]):
        at, hashes = _seeds(chunk, length)
        at = at[blocks.is_in(hashes, known)]
        row, first, last = _around(chunk, at, length)
        keys, owner = _context_keys(chunk, at, first, last), ids[start + row]
        best, _ = _lowest(keys, owner)
        place = at[best, None] + np.arange(-left, length)
        outside = (place < first[best, None]) | (place >= last[best, None])
        contexts = chunk.data[np.clip(place, 0, max(len(chunk.data) - 1, 0))]
        contexts[outside] = OUTSIDE
        parts.append(Suffixes(keys[best], owner[best], contexts))
    every = Suffixes(*map(np.concatenate, zip(*parts)))
    best, _ = _lowest(every.keys, every.ids)
    return Suffixes(*(x[best] for x in every))


def _leading(contexts: np.ndarray, length: int) -> np.ndarray:
    """The seed, with which the suffix begins, as one comparable value."""
    left, size = length - length // 2, length // 2
    return np.ascontiguousarray(contexts[:, left:left + size]).view(f"S{size}").ravel()


def multikey_sort(strings: np.ndarray) -> np.ndarray:
    """Order of equally long byte strings, by 8-byte digits.

    Only strings that are still tied are compared by the next digit.
    """
    n, width = strings.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    digits = padded.view(">u8").astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)
    tied = np.arange(n)
    for digit in digits.T:
        inner = np.lexsort((digit[order[tied]], group[tied]))
        order[tied] = order[tied][inner]
        new = np.zeros(n, bool)
        new[tied[1:]] = digit[order[tied[1:]]] != digit[order[tied[:-1]]]
        new[1:] |= group[1:] != group[:-1]
        group = np.cumsum(new)
        alone = np.ones(n + 1, bool)
        alone[1:-1] = group[1:] != group[:-1]
        tied = np.flatnonzero(~(alone[:-1] & alone[1:]))
        if not len(tied):
            break
    return order


def shared_strings(contexts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each context a bit per offset: the string that starts so many bytes
    before the seed also starts in a document with a lower id."""
    left = length - length // 2
    order = multikey_sort(contexts[:, left:])
    contexts, ids = contexts[order], ids[order]
    n = len(ids)
    differs = contexts[1:, left:] != contexts[:-1, left:]
    common = np.where(differs.any(1), differs.argmax(1), length)
    found = np.zeros(n, np.uint64)
    before = np.zeros(n, np.uint64)
    for offset in range(left + 1):
        if offset:
            before = before * np.uint64(0x100000001B3) + contexts[:, left - offset] + np.uint64(1)
        interval = np.concatenate([[0], np.cumsum(common < length - offset)]).astype(np.uint64)
        whole = (contexts[:, left - offset] != OUTSIDE) & (contexts[:, left - offset + length - 1] != OUTSIDE)
        rows = np.flatnonzero(whole)
        best, number = _lowest(mix(mix(before[rows]) + interval[rows]), ids[rows])
        lower = ids[rows][best][number] < ids[rows]
        found[rows[lower]] |= np.uint64(1 << offset)
    back = np.empty(n, np.uint64)
    back[order] = found
    return back


def _splitters(docs: DataFrame, text: str, length: int, buckets: int) -> np.ndarray:
    """Leading bytes that cut the suffixes into even buckets, from a sample of rows."""
    def leading(batches):
        for batch in batches:
            for _, chunk in text_chunks(batch.column(0)):
                at, _ = _seeds(chunk, length)
                at = at[::64]
                place = at[:, None] + np.arange(length // 2)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in chunk.data[place]], pa.binary())],
                                                 ["lead"])

    rows = docs.count()
    sample = docs.select(text).sample(min(1.0, SAMPLED_ROWS / max(rows, 1)), seed=1)
    leads = sample.mapInArrow(leading, "lead binary").limit(100 * buckets).toArrow()["lead"].to_pylist()
    leads = np.sort(np.array([bytes(x) for x in leads], f"S{length // 2}"))
    return leads[np.linspace(0, len(leads), buckets + 1).astype(int)[1:-1]] if len(leads) else leads


def _answer_suffixes(length: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def answer(key: tuple, table: pa.Table) -> pa.Table:
        width = 2 * length - length // 2
        ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
        contexts = np.concatenate([np.frombuffer(x, np.uint8) for x in table["contexts"].to_pylist()])
        found = shared_strings(contexts.reshape(-1, width), np.concatenate(ids), length)
        parts = np.split(found, np.cumsum([len(x) for x in ids])[:-1])
        return pa.table({"block": table["block"], "step": pa.array([2] * len(ids), pa.int32()),
                         "bucket": table["bucket"], "payload": pa.array([x.tobytes() for x in parts], pa.binary())})
    return answer


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            length: int = 50) -> DataFrame:
    """Drop every byte of a ``length``-byte string that also starts in a document with a lower id.

    Texts are taken as UTF-8; strings never cross documents, may overlap, and
    are judged on the input. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes, which may cut a character in two.

    ``length`` is from 16 to 120. A null text counts as empty; shorter texts
    stay whole. Rows with the same id never remove from each other. A null id
    counts as lower than all others. Further columns are ignored; an empty
    table gives an empty result.
    """
    if not 16 <= length <= 120:
        raise ValueError("length must be from 16 to 120")
    count = blocks.block_count(docs, text)
    dealt = blocks.in_blocks(docs, doc_id, text, count)
    splitters = _splitters(docs, text, length, count)

    def seeds_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return blocks.distinct_with_repeats(
            [_seeds(chunk, length)[1] for _, chunk in text_chunks(table["text"])])

    def ask_seeds(key: tuple, table: pa.Table) -> pa.Table:
        return blocks.hash_requests(key[0].as_py(), seeds_of(table)[0], count, "uint32")

    def suffixes_of(table: pa.Table, replies: pa.Table) -> tuple[np.ndarray, Suffixes, np.ndarray, np.ndarray]:
        """Known seeds; suffixes, the order in which they are sent, and where each bucket's begin."""
        seeds, twice = seeds_of(table)
        known = seeds[twice | blocks.answered(replies, 1, seeds, count)]
        suffixes = _suffixes(table, known, length)
        bucket = np.searchsorted(splitters, _leading(suffixes.contexts, length), "right")
        order = np.argsort(bucket, kind="stable")
        return known, suffixes, order, np.searchsorted(bucket[order], np.arange(len(splitters) + 2))

    def send_suffixes(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        _, suffixes, order, cuts = suffixes_of(table, replies)
        full = np.flatnonzero(np.diff(cuts))
        parts = [order[cuts[b]:cuts[b + 1]] for b in full]
        return pa.table({"bucket": pa.array(full, pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(full), pa.int32()),
                         "contexts": pa.array([suffixes.contexts[x].tobytes() for x in parts], pa.binary()),
                         "ids": pa.array([suffixes.ids[x].tobytes() for x in parts], pa.binary())})

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        known, suffixes, order, cuts = suffixes_of(table, replies)
        found = np.zeros(len(order), np.uint64)
        for step, bucket, payload in zip(*(replies[c].to_pylist() for c in ("step", "bucket", "payload"))):
            if step == 2:
                found[order[cuts[bucket]:cuts[bucket + 1]]] = np.frombuffer(payload, np.uint64)
        ids, sizes, gone_bytes, spans, kept = _ids(table), [], [], [], []
        for start, chunk in text_chunks(table["text"]):
            at, hashes = _seeds(chunk, length)
            at = at[blocks.is_in(hashes, known)]
            row, first, last = _around(chunk, at, length)
            place = np.searchsorted(suffixes.keys, _context_keys(chunk, at, first, last))
            later = ids[start + row] > suffixes.ids[place] if len(at) else np.zeros(0, bool)
            starts = [np.zeros(0, np.int64)]
            for offset in range(length - length // 2 + 1):
                hit = (later | (found[place] >> np.uint64(offset) & np.uint64(1) > 0)
                       ) & (at - offset >= first) & (at - offset + length <= last)
                starts.append(at[hit] - offset)
            starts = np.unique(np.concatenate(starts))
            gone = blocks.covered(starts, starts + length, len(chunk.data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            cut = chunk.bounds[:-1][chunk.bounds[:-1] < len(gone)]
            begins[cut] = gone[cut]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[chunk.bounds])
            sizes.append(np.diff(chunk.bounds))
            gone_bytes.append(total(gone))
            spans.append(total(begins))
            offsets = np.concatenate([[0], np.cumsum(~gone)])[chunk.bounds].astype(np.int32)
            kept.append(pa.BinaryArray.from_buffers(pa.binary(), chunk.rows, [
                None, pa.py_buffer(offsets), pa.py_buffer(chunk.data[~gone])]))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.concatenate(sizes).astype(np.int64),
                         "n_removed": np.concatenate(gone_bytes).astype(np.int64),
                         "n_spans": np.concatenate(spans).astype(np.int64),
                         "kept": pa.chunked_array(kept, pa.binary())})

    by_block = dealt.groupBy("block")
    known = (by_block.applyInArrow(ask_seeds, blocks.REQUEST)
             .groupBy("bucket").applyInArrow(blocks.answer_hashes(1, "uint32"), blocks.REPLY))
    sorted_out = (by_block.cogroup(known.groupBy("block")).applyInArrow(send_suffixes, SUFFIXES)
                  .groupBy("bucket").applyInArrow(_answer_suffixes(length), blocks.REPLY))
    return by_block.cogroup(known.union(sorted_out).groupBy("block")).applyInArrow(remove, RESULT)
