"""Near-duplicate classes, components and benchmark leaks."""

import numpy as np

from kirastat.llm import jaccard_join
from kirastat.operators.components import connected_components
from kirastat.llm.decontaminate import RADIUS, SameLength, find_leaks
from kirastat.llm.jaccard_join import near_duplicate_classes
from tests.llm.samples import documents, split, texts, words


def similarity(one: str, other: str) -> float:
    a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in (split(one), split(other)))
    return len(a & b) / len(a | b)


def test_classes_and_links_match_brute_force(spark):
    base = words(300, 20)
    rows = [*texts(), *((100 + k, " ".join(base[:k * 9] + ["other"] + base[k * 9:])) for k in range(12))]
    got = {(r.doc_id, r.class_id, r.n_links) for r in near_duplicate_classes(documents(spark, rows)).collect()}
    distinct = {t for _, t in rows if split(t)}
    links = {t: {u for u in distinct if u != t and similarity(t, u) >= 0.8} for t in distinct}

    def members(text: str) -> set[str]:
        reached, new = {text}, {text}
        while new:
            new = set().union(*(links[t] for t in new)) - reached
            reached |= new
        return reached

    expected = set()
    for i, t in rows:
        ids = [j for j, u in rows if split(t) and j is not None and u in members(t)]
        expected.add((i, min(ids, default=None) if split(t) else i, len(links.get(t, ()))))
    assert got == expected


def test_large_groups_in_tiles_give_the_same_links(spark, monkeypatch):
    base = words(300, 21)
    rows = [(k, " ".join(base[:k * 9] + ["other"] + base[k * 9:])) for k in range(20)]
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    got = near_duplicate_classes(documents(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 19)}


def test_no_documents_have_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(f"p{k:02}", f"p{k + 1:02}") for k in range(30)] + [("s0", f"s{k}") for k in range(1, 9)] + [("s3", "s3")]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {f"p{k:02}": "p00" for k in range(31)} | {f"s{k}": "s0" for k in range(9)}


def test_leaks_are_found_with_their_place(spark):
    item, other, short = " ".join(words(40, 30)), " ".join(words(40, 31)), "only three words"
    changed = item.split()
    changed[0] = "altered"
    rows = [(1, f"some text before {item} and after"), (2, " ".join(changed)), (3, " ".join(words(400, 32))),
            (4, None), (5, ""), (6, "here are only three words again"), (1, f"some text before {item} and after")]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, short), (4, None), (5, ""), (1, item)],
                                      "item_id long, text string")
    got = sorted(map(tuple, find_leaks(documents(spark, rows), benchmark).collect()))
    assert [(r[0], r[1], r[3], r[4]) for r in got] == [(1, 1, 3, 43), (1, 1, 3, 43), (2, 1, 0, 40), (6, 3, 2, 5)]
    assert got[0][2] == 1 and 0.8 <= got[2][2] < 1
    assert find_leaks(documents(spark, rows), benchmark.filter("false")).count() == 0


def test_documents_shorter_than_an_item_are_compared_whole(spark):
    item = words(59, 33)
    rows = [(1, " ".join(item[:-1])), (2, " ".join(item[3:-2])), (3, " ".join(item[:40])), (4, " ".join(words(58, 34))),
            (5, " ".join(item[:3]))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = sorted(map(tuple, find_leaks(documents(spark, rows), benchmark).collect()))
    assert got == [(1, 1, 54 / 55, 0, 58), (2, 1, 50 / 55, 0, 54)]


def test_index_finds_every_fingerprint_within_the_radius():
    random = np.random.default_rng(1)
    items = SameLength(9, [(k, random.integers(0, 1 << 63, 5, dtype=np.uint64)) for k in range(50)])
    prints = np.concatenate([items.prints ^ np.bitwise_or.reduce(np.uint64(1) << random.choice(
        64, flips, replace=False).astype(np.uint64)) for flips in (1, 7, RADIUS, RADIUS + 1)])
    distance = np.bitwise_count(prints[:, None] ^ items.prints[None, :])
    assert set(zip(*map(list, items.near(prints)))) == set(zip(*np.nonzero(distance <= RADIUS)))
