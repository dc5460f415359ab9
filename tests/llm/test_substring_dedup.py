"""Passages that earlier documents already have, against a brute-force count of windows."""

import random

from pyspark.sql import functions as F

from denryu.llm.substring_dedup import key_places, remove_repeated_passages, shared_keys, window_keys
from denryu.llm.words import word_hashes


def brute_force(rows, window):
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = set()
    for doc, text in rows:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < doc for k in range(window)}
        out.add((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    common, long = text(70), text(400)
    rows = [(i, f"{text(rng.randint(0, 60))} {common if i % 3 else ''} {text(rng.randint(0, 60))}") for i in range(40)]
    rows += [(50, long), (45, long + " tail"), (60, long[:300] + " cut " + long[300:]), (70, None), (71, ""), (72, "x " * 300), (73, "x " * 120), (74, common)]
    return rows


def check(spark, hot_key):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_words int")
    got = remove_repeated_passages(docs, hot_key=hot_key).select("doc_id", "n_words", "n_removed", "kept_text")
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 50)


def test_matches_brute_force(spark):
    check(spark, hot_key=1000)


def test_common_keys_give_the_same_result(spark):
    check(spark, hot_key=2)


def test_null_id_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (9, text)], "doc_id long, text string")
    got = remove_repeated_passages(docs)
    assert sorted(got.select(F.coalesce("doc_id", F.lit(-1)), "n_removed").collect()) == [(-1, 0), (3, 0), (3, 0), (9, 60)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_header_repeated_within_two_documents_is_common(spark):
    rng = random.Random(3)
    # The header with the smallest hash of many, so that it is the key of all windows around it.
    header = min((f"page header of the yearly market report {i}" for i in range(5000)), key=lambda h: window_keys(word_hashes(h.encode()), 8).view("uint64")[0])
    text = lambda: " ".join(f"{header} {' '.join(str(rng.random()) for _ in range(60))}" for _ in range(200))
    rows = [(1, text()), (2, text())]
    found = [(d, *map(int, kn)) for d, t in rows for kn in zip(*key_places(window_keys(word_hashes(t.encode()), 50), 50), strict=True)]
    shared = shared_keys(spark.createDataFrame(found, "id long, key long, places long"), hot_key=20).collect()
    assert shared and all(r.is_hot for r in shared)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), hot_key=20)
    assert {r.n_removed for r in got.collect()} == {0}


def test_a_run_of_one_word_counts_as_many_places():
    assert key_places(window_keys(word_hashes(b"x " * 4349), 50), 50)[1].tolist() == [100]
