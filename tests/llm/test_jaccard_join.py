"""Groups of near copies, against a comparison of all pairs of sets."""

import random
import re

import numpy as np
import pytest

from denryu.llm.components import components
from denryu.llm.jaccard_join import linked_cluster, near_duplicate_groups


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, max(1, len(words)))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {(doc, len(s), group[doc]) for doc, s in sets.items()}


def made_up_rows():
    rng = random.Random(3)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randint(0, 30)) for _ in range(n)]
    rows, doc = [], 0
    for length in (1, 2, 3, 5, 9, 12, 14, 20, 40, 90, 200, 700):
        for _ in range(3):
            base = words(length)
            for copy in range(9):
                text = list(base)
                for _ in range(rng.randint(0, max(1, length // 60))) if copy else ():
                    if rng.random() < 0.5:
                        text[rng.randrange(len(text))] = "new" + str(doc)
                    else:
                        text = text[rng.randint(0, 1) : len(text) - rng.randint(0, 2)] or text
                rows.append((doc, " ".join(text).upper() if copy == 2 else " ".join(text)))
                doc += 1
    rng.shuffle(rows)
    return [*rows, (9001, None), (9002, "  \n"), (9003, "")]


@pytest.mark.parametrize(("size", "percent", "block", "hot"), [(3, 90, 1_000_000, 1_000_000), (5, 80, 1_000_000, 1_000_000), (3, 90, 300, 1), (5, 80, 300, 1)])
def test_matches_brute_force(spark, size, percent, block, hot):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, n_shingles int")
    got = near_duplicate_groups(docs, shingle_words=size, percent=percent, block_shingles=block, hot_key=hot)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, size, percent)


def test_a_chain_of_copies_in_which_only_neighbours_link(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(3 * i, 3 * i + 100))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1_000_000, 150):
        got = near_duplicate_groups(docs, shingle_words=3, percent=90, block_shingles=block)
        assert {tuple(r) for r in got.collect()} == brute_force(rows, 3, 90) == {(i, 98, 0) for i in range(40)}


def test_sets_far_from_the_first_one_ask_again():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 2, 8, 50)]
    links, far = linked_cluster(sets, 90)
    assert sorted(map(sorted, links)) == [[0, 1]] and far == [2, 3]
    links, far = linked_cluster([*sets, np.arange(5, 105, dtype=np.uint64)], 90)
    assert sorted(map(sorted, links)) == [[0, 1], [0, 4], [2, 4]] and far == [2, 3]


def test_null_id_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, "A b c")], "doc_id long, text string")
    got = sorted((r.id or -1, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(-1, 2), (2, 2), (4, 2), (4, 2)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
