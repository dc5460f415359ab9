"""Benchmark passages in documents, against every window compared with every item."""

import random
from collections import Counter

from denryu.llm.decontamination import find_leaks


def bag(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(docs, items):
    found = set()
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, wanted in items:
            own = wanted.lower().split() if wanted else []
            for start in range(-len(own), len(words)) if len(own) >= 5 else ():
                a, b = bag(words[max(0, start) : start + len(own)]), bag(own)
                if a and (a & b).total() >= 0.8 * (a | b).total():
                    found.add((doc, item))
    return found


def test_matches_brute_force(spark):
    rng = random.Random(11)
    words = lambda n: [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["", "a", "o"]) for _ in range(n)]
    items = [(i, " ".join(words(rng.randint(15, 57)))) for i in range(30)] + [(90, None), (91, "a b"), (92, "x y " * 10)]
    docs = [(100, None), (101, ""), (102, "one two"), (103, "x y " * 30), (104, items[0][1].upper())]
    for doc in range(60):
        own = items[rng.randrange(30)][1].split()
        if doc % 4 == 1:
            own[rng.randrange(len(own))] = "other"
        elif doc % 4 == 2:
            own = own[rng.randint(0, 4) :]
        elif doc % 4 == 3:
            own.insert(rng.randrange(len(own)), "more")
        docs.append((doc, " ".join(words(rng.randint(0, 80)) + (own if doc % 5 else []) + words(rng.randint(0, 80)))))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert len(want) > 25
    for group in (20_000, 300):
        assert {(r.id, r.item_id) for r in find_leaks(frame, benchmark, group_shingles=group).collect()} == want
    assert find_leaks(frame.limit(0), benchmark).count() == 0
    assert find_leaks(frame, benchmark.limit(0)).count() == 0


def test_a_large_benchmark_stays_out_of_the_plan(spark):
    benchmark = spark.range(400).selectExpr("id as item_id", "concat_ws(' ', transform(sequence(1, 20), i -> concat(id, 'w', i))) as text")
    docs = benchmark.selectExpr("item_id as doc_id", "concat('before ', text, ' after') as text").where("doc_id < 9")
    found = find_leaks(docs, benchmark, group_shingles=100)
    assert len(found._jdf.queryExecution().analyzed().toString()) < 100_000
    assert sorted((r.id, r.item_id, r.start) for r in found.collect()) == [(i, i, 1) for i in range(9)]
