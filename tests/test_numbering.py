"""Row numbers match a sort on one machine, also for one large group and null groups."""

from collections import defaultdict

from pyspark.sql import functions as F

from denryu.operators.numbering import numbered


def test_numbers_within_groups_and_overall(spark):
    rows = [(i * 7919 % 1000, "hot" if i % 3 else None if i % 2 else "cold") for i in range(1000)]
    df = spark.createDataFrame(rows, "v int, g string").repartition(6)
    overall = {r.v: r.n for r in numbered(df, [F.desc("v")], name="n").collect()}
    assert overall == {v: 999 - v for v in range(1000)}
    groups = defaultdict(list)
    for r in numbered(df, ["v"], ["g"]).collect():
        groups[r.g].append((r.position, r.v))
    for g, own in groups.items():
        assert sorted(own) == list(enumerate(sorted(v for v, other in rows if other == g)))
    assert numbered(df.limit(0), ["v"]).count() == 0
