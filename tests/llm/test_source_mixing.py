"""Targets by weight and copies near them, also where one source holds most documents."""

from collections import Counter, defaultdict

from denryu.llm.source_mixing import mix_sources


def expected_targets(sizes: dict, weights: tuple[int, ...], most: int) -> dict:
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


def made_up_documents() -> list[tuple]:
    rows = [(i, "w " * (i % 50), "big") for i in range(3000)]
    rows += [(10_000 + i, "x y\tz " * (i % 9), "ab"[i % 2]) for i in range(300)]
    rows += [(20_000 + i, "q", "é") for i in range(7)] + [(30_000, "lone word", None), (30_001, None, None), (30_002, None, "blank"), (5, "again and again", "a")]
    return rows


def test_targets_and_copies(spark):
    docs = made_up_documents()
    schema = "doc_id long, text string, source string"
    rows = mix_sources(spark.createDataFrame(docs, schema).repartition(7), (5, 2, 1)).collect()
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for _, text, source in docs:
        n = len((text or "").split())
        sizes[source] += n
        largest[source] = max(largest[source], n)
    targets = expected_targets(sizes, (5, 2, 1), 3)
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 2 * largest[s] for s in sizes)
    again = mix_sources(spark.createDataFrame(docs[::-1], schema).repartition(3), (5, 2, 1)).collect()
    assert sorted(again, key=str) == sorted(rows, key=str)
    assert mix_sources(spark.createDataFrame([], schema), (5, 2, 1)).count() == 0
    assert [r.copies for r in mix_sources(spark.createDataFrame([(1, None, None)], schema), (5,)).collect()] == [0]
