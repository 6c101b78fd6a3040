"""Finding stretches of text that repeat with a fixed period, such as a looping generator leaves.

The text is read word by word. Whenever two neighbouring blocks of a power of two
words are complete, a catcher is set on them. It compares every following suffix of
the text with its blocks; the first suffix that equals them, ``period`` words later,
closes a square. Squares of neighbouring catchers merge into one run, which then
grows word by word to its full extent.

Catchers over ``span`` words catch the periods from half their span up to it. A run of
four periods or more always holds a whole catcher and its return, so none is missed,
and the first return is the smallest period. All catchers of one span advance together
in NumPy, so a level costs time in proportion to the text, and there are as many
levels as the longest text has doublings. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirastat.llm.blocks import covered
from kirastat.llm.textbatch import TextBatch, kept_text, running_sums, text_chunks, window_hashes

LEAST_PERIODS = 4
LEAST_WORDS = 6
COMPARED_AT_ONCE = 1 << 20

RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])


def _catchers(bounds: np.ndarray, span: int) -> np.ndarray:
    """First words of all catchers: every half span, in texts long enough for a run at this level."""
    size = np.diff(bounds)
    enough = size >= max(LEAST_WORDS, LEAST_PERIODS * (span // 2 + (span > 2)))
    count = np.where(enough, (size - span - 1) // (span // 2) + 1, 0)
    first = np.repeat(bounds[:-1] - (np.cumsum(count) - count) * (span // 2), count)
    return first + np.arange(count.sum()) * (span // 2)


def _squares(words: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             span: int) -> tuple[np.ndarray, np.ndarray]:
    """The catchers whose words return within ``span`` words, and after how many they do first."""
    hashes = np.concatenate([window_hashes(sums, span), np.zeros(2 * span, np.uint64)])
    following = np.lib.stride_tricks.sliding_window_view(hashes, span)
    caught, periods = [starts[:0]], [starts[:0]]
    step = max(1, COMPARED_AT_ONCE // span)
    for i in range(0, len(starts), step):
        own = starts[i:i + step]
        same = following[own + 1] == hashes[own][:, None]
        period = same.argmax(1) + 1
        good = same[np.arange(len(own)), period - 1] & (own + period + span <= ends[i:i + step])
        good &= (period > span // 2) | (span == 2)
        caught.append(own[good])
        periods.append(period[good])
    return np.concatenate(caught), np.concatenate(periods)


def _growth(words: np.ndarray, edge: np.ndarray, room: np.ndarray, period: np.ndarray, side: int,
            reach: int) -> np.ndarray:
    """How many words beyond ``edge``, at most ``room``, keep the period; ``side`` is -1 or 1."""
    grown = np.zeros(len(edge), np.int64)
    step = max(1, COMPARED_AT_ONCE // (reach + 1))
    for i in range(0, len(edge), step):
        part = slice(i, i + step)
        offset = np.arange(reach + 1)
        at = edge[part, None] + side * offset
        inside = offset < room[part, None]
        at = np.where(inside, at, edge[part, None] - side)
        grown[part] = (~(inside & (words[at] == words[at - side * period[part, None]]))).argmax(1)
    return grown


def chunk_runs(chunk: TextBatch) -> np.ndarray:
    """Row, start, length and period of every run, by row, start and period.

    Starts count from the row's first word.
    """
    words, bounds = chunk.word_hashes, chunk.word_bounds
    sums, found, span = running_sums(words), [np.zeros((0, 4), np.int64)], 2
    while len(starts := _catchers(bounds, span)):
        row = chunk.word_rows[starts]
        start, period = _squares(words, sums, starts, bounds[row + 1], span)
        row = chunk.word_rows[start]
        joined = np.zeros(len(start) + 1, bool)
        joined[1:-1] = ((np.diff(start) == span // 2) & (np.diff(period) == 0) & (np.diff(row) == 0))
        first, last = np.flatnonzero(~joined[:-1]), np.flatnonzero(~joined[1:])
        begin, end, period, row = start[first], start[last] + span + period[last], period[first], row[first]
        least = np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        wide = end - begin + span >= least
        begin, end, period, row, least = (x[wide] for x in (begin, end, period, row, least))
        begin = begin - _growth(words, begin - 1, begin - bounds[row], period, -1, span // 2)
        end = end + _growth(words, end, bounds[row + 1] - end, period, 1, span // 2)
        full = end - begin >= least
        found.append(np.stack([row, begin - bounds[row], end - begin, period], 1)[full])
        span *= 2
    every = np.concatenate(found)
    return every[np.lexsort((every[:, 3], every[:, 1], every[:, 0]))]


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of repeated words in every document, and the text without the repeats.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times its
    smallest period, in which words one period apart are equal and which no neighbouring
    word extends. Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (an array
    of ``start``, ``length`` and ``period`` in words, by start and then period) and
    ``collapsed``, the words joined by one space, of each run only the first period.

    Whole texts are read. A null text counts as empty: no words, no runs and an empty
    ``collapsed``. Null and repeated ids are kept. Further columns are ignored.
    """
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([own.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk in text_chunks(batch.column(1)):
                runs, bounds = chunk_runs(chunk), chunk.word_bounds
                at = bounds[runs[:, 0]] + runs[:, 1]
                repeats = covered(at + runs[:, 3], at + runs[:, 2], len(chunk.starts))
                offsets = np.searchsorted(runs[:, 0], np.arange(chunk.rows + 1)).astype(np.int32)
                structs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], RUN.names)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, chunk.rows), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), structs), kept_text(chunk, repeats)], schema.names)

    return own.mapInArrow(search, schema)
