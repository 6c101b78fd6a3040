"""Finding credentials, and telling live ones from examples that everybody copies.

Three kinds are known by their shape. Other long strings of mixed letters and
digits are candidates only. For the hash of every candidate value, the whole corpus
is asked in how many repositories and by how many owners it is used. A value that
few owners have in few repositories looks live; one that many owners have, or that
stands in many repositories, is an example from a manual.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirastat.session import work_root

# Kind, pattern, the group that holds the value, and the least length of the value.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
# A whole run of these characters, with a letter and a digit in it.
OTHER = ("other", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}+", 0, 20)
FEW_OWNERS = 2
FEW_REPOSITORIES = 10
MARK = "[SECRET]"


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start and end of each match, from the lengths of the matches and of the text between them."""
    regex = F.lit(pattern)
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("all"),
                          F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<start: int, ord: int, end: int, kind: string, value: bigint>>)").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("ord"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.xxhash64(piece["value"]).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(F.regexp_like(text, F.lit(_long_enough(pattern, least))),
                  F.aggregate(pieces, begin, step, lambda x: x["found"])).otherwise(begin["found"])


def _long_enough(pattern: str, least: int) -> str:
    """The pattern with a last run of at least ``least`` characters, less the fixed start.

    Every match that is long enough also matches this, so most texts need only one pass.
    """
    if not pattern.endswith("]+"):
        return pattern
    fixed = len("AKIA") if pattern.startswith("AKIA") else 0
    return f"{pattern[:-1]}{{{least - fixed},}}"


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """All spans of secrets in every document.

    Returns one row per input row: ``doc_id``; ``text_md5``; ``spans``, an array of ``start``,
    ``end`` (exclusive, in characters), ``kind``, ``live`` and ``repositories``, by
    start and then kind. The three known kinds are always there. A candidate of kind
    ``other`` is there if at most ``FEW_OWNERS`` owners use its value, in at most
    ``FEW_REPOSITORIES`` repositories, and it does not touch a span of a known kind.
    ``live`` says the same of any span's value; ``repositories`` is in how many it is.

    Whole texts are searched; a null text counts as empty. A null owner or
    repository counts as one more. Further columns are ignored.
    """
    work_root(docs.sparkSession)
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{owner}`").cast("string").alias("owner"),
                      F.col(f"`{repository}`").cast("string").alias("repository"),
                      F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    found = [_spans(F.col("text"), order, *kind) for order, kind in enumerate([*KINDS, OTHER])]
    # The row number is written with the rows, so it stays the same when a task runs again.
    rows = (own.select("doc_id", "owner", "repository", F.md5(F.encode("text", "UTF-8")).alias("text_md5"), F.concat(*found[:-1]).alias("known"), found[-1].alias("other"))
            .withColumn("other", F.filter("other", lambda x: ~F.exists(
                "known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))))
            .select("doc_id", "text_md5", "owner", "repository", F.concat("known", "other").alias("candidates"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    candidates = rows.select("row", "owner", "repository", F.explode("candidates").alias("span"))
    owners = (candidates.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1))
              .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    few = (F.col("owners") <= FEW_OWNERS) & (F.col("repositories") <= FEW_REPOSITORIES)
    live = owners.select("value", few.alias("live"), "repositories")
    judged = (candidates.select("row", "span", F.col("span.value").alias("value")).join(live, "value")
              .filter((F.col("span.kind") != "other") | F.col("live"))
              .groupBy("row").agg(F.collect_list(F.struct("span.start", "span.ord", "span.end", "span.kind", "live", "repositories")).alias("spans")))
    ordered = F.transform(F.array_sort("spans"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                                    x["kind"].alias("kind"), x["live"].alias("live"),
                                                                    x["repositories"].alias("repositories")))
    empty = F.expr("cast(array() as array<struct<start: int, end: int, kind: string, live: boolean, repositories: bigint>>)")
    return (rows.select("row", "doc_id", "text_md5").join(judged, "row", "left")
            .select("doc_id", "text_md5", F.coalesce(ordered, empty).alias("spans")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column, mark: str = MARK) -> Column:
    """The text with ``mark`` in place of each span; spans within others vanish with them."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - state["at"], F.lit(0))
        longer = F.struct(span["end"].alias("at"), F.concat(
            state["out"], F.substr(text, state["at"] + 1, gap), F.lit(mark)).alias("out"))
        return F.when(span["end"] > state["at"], longer).otherwise(state)

    return F.aggregate(spans, begin, step, lambda x: F.concat(x["out"], F.substr(text, x["at"] + 1)))
