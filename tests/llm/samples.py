"""Small tables for the corpus tests. All texts, credentials and URLs are made up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, block int, words string"


def words(count: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdeéß") for _ in range(r.randint(2, 8))) for _ in range(count)]


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, shared passages, nulls, blanks, ties, one long text and repeated rows."""
    passage = " ".join(words(60, 1))
    base = words(200, 2)
    near = base[:100] + ["changed"] + base[101:]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, f"{' '.join(words(30, 3))} {passage} end"),
            (5, f"start {passage}\n{' '.join(words(40, 4))}"), (6, None), (7, ""), (8, " \n\t "), (9, "two words"),
            (10, "two words"), (11, "日本 😀 " * 40), (12, "x" * 300), (13, " ".join(words(9000, 5)) + " " + passage),
            (None, " ".join(words(80, 6))), (14, " ".join(words(70, 7))), (14, " ".join(words(70, 7)))]
    return rows


def documents(spark, rows=None):
    """The rows with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, f"owner{(i or 0) % 3}", 7, "extra") for i, t in
                                  (texts() if rows is None else rows)], SCHEMA)


def split(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def by_id(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
