"""Removing passages of words that occur more than once in a corpus.

The method is relative Lempel-Ziv parsing: a document is written as factors,
stretches that can be copied from a reference text. Here the reference is the
whole corpus, indexed by phrases of ``window // 2 + 1`` words. Every window
stands in the index with the phrase whose hash is lowest, so equal windows
have the same phrase, and neighbouring windows mostly share one.

1. Every block of documents asks the index which of its phrases also occur
   elsewhere.
2. It parses each document greedily: a factor goes on as long as the phrase of
   each further window is in the index. Windows outside factors cannot repeat.
3. Windows within a factor are checked whole, since neighbouring phrases may
   be known from different places; this settles the words at factor ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kirastat.llm import blocks
from kirastat.llm.textbatch import TextBatch, kept_text, running_sums, sliding, text_chunks, window_hashes

RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _phrases(chunk: TextBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows within a row, each with the hash of its phrase; running sums.

    A window's phrase is the one with the lowest hash.
    """
    size = window // 2 + 1
    sums = running_sums(chunk.word_hashes)
    n = len(sums) - window
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    lowest = sliding(window_hashes(sums, size), window - size + 1, np.minimum)
    row_end = np.repeat(chunk.word_bounds[1:], np.diff(chunk.word_bounds))[:n]
    starts = np.flatnonzero(np.arange(window, n + window) <= row_end)
    return starts, lowest[starts], sums


def _factor_windows(chunk: TextBatch, window: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose phrase is known elsewhere."""
    starts, phrases, sums = _phrases(chunk, window)
    if not len(starts):
        return starts, phrases
    first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]]))
    in_factor = np.repeat(blocks.is_in(phrases[first], known), np.diff(first, append=len(phrases)))
    starts = starts[in_factor]
    return starts, window_hashes(sums, window)[starts]


def remove_repeated_phrases(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = 35) -> DataFrame:
    """Drop every word in a window of ``window`` words that also starts elsewhere.

    All occurrences go, also within one document; windows are judged on the
    input. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the other words joined by one space.

    A null text counts as empty: no words, and an empty ``kept_text``. Texts
    shorter than a window stay whole. Repeated rows are each other's copies.
    Null ids are kept. Further columns are ignored; an empty table gives an
    empty result.
    """
    count = blocks.block_count(docs, text)
    dealt = blocks.in_blocks(docs, doc_id, text, count)

    def phrases_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return blocks.distinct_with_repeats(
            [_phrases(chunk, window)[1] for _, chunk in text_chunks(table["text"])])

    def ask_phrases(key: tuple, table: pa.Table) -> pa.Table:
        return blocks.hash_requests(key[0].as_py(), phrases_of(table)[0], count, "uint32")

    def factors(table: pa.Table, replies: pa.Table) -> Iterator[tuple[int, TextBatch, np.ndarray, np.ndarray]]:
        phrases, twice = phrases_of(table)
        known = phrases[twice | blocks.answered(replies, 1, phrases, count)]
        for row, chunk in text_chunks(table["text"]):
            yield row, chunk, *_factor_windows(chunk, window, known)

    def ask_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        windows, _ = blocks.distinct_with_repeats([x[3] for x in factors(table, replies)])
        return blocks.hash_requests(key[0].as_py(), windows, count, "uint64")

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        parsed = [(row, len(chunk.starts), starts, hashes)
                  for row, chunk, starts, hashes in factors(table, replies)]
        windows, twice = blocks.distinct_with_repeats([x[3] for x in parsed])
        repeated = windows[twice | blocks.answered(replies, 2, windows, count)]
        words, removed, kept = [], [], []
        for (_, chunk), (_, size, starts, hashes) in zip(text_chunks(table["text"]), parsed):
            starts = starts[blocks.is_in(hashes, repeated)]
            gone = blocks.covered(starts, starts + window, size)
            before = np.concatenate([[0], np.cumsum(gone)])
            words.append(np.diff(chunk.word_bounds))
            removed.append(np.diff(before[chunk.word_bounds]))
            kept.append(kept_text(chunk, gone))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.concatenate(words).astype(np.int64),
                         "n_removed": np.concatenate(removed).astype(np.int64),
                         "kept_text": pa.chunked_array(kept, pa.string())})

    by_block = dealt.groupBy("block")
    known = (by_block.applyInArrow(ask_phrases, blocks.REQUEST)
             .groupBy("bucket").applyInArrow(blocks.answer_hashes(1, "uint32"), blocks.REPLY))
    checked = (by_block.cogroup(known.groupBy("block")).applyInArrow(ask_windows, blocks.REQUEST)
               .groupBy("bucket").applyInArrow(blocks.answer_hashes(2, "uint64"), blocks.REPLY))
    return by_block.cogroup(known.union(checked).groupBy("block")).applyInArrow(remove, RESULT)
