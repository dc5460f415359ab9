"""The language model against brute-force counts, and its scores on orderly and shuffled texts."""

import random

import numpy as np

from denryu.llm.lm_scoring import (
    CLASSES,
    ENDINGS,
    LEAST,
    WordClasses,
    WordCounts,
    count_contexts,
    count_words,
    frequent_words,
    least_count,
    score_texts,
    train,
    train_words,
)


def test_counts_and_odd_rows(spark):
    rows = [(1, "the cat sat on the mat", 1), (2, None, 1), (3, "", 1), (4, "The", 1), (4, "The", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    frequent = frequent_words(docs.select("text"), 3)
    assert frequent[0] == b"the" and len(frequent) == 3
    table, beside = count_contexts(docs.select("text"), frequent)
    assert beside.shape == (2, ENDINGS + 1, CLASSES) and beside.sum() == 16
    assert table.sum() == 8 and table[0, 1] == 2
    got = {r.doc_id: (r.n_words, r.log_likelihood < 0, r.mean_log_likelihood is None) for r in score_texts(docs).collect()}
    assert got == {1: (6, True, False), 2: (0, False, True), 3: (0, False, True), 4: (1, True, False)}
    assert score_texts(docs.limit(0)).count() == 0


def test_probabilities_sum_to_one_and_follow_the_counts():
    table = np.zeros((CLASSES**2, CLASSES))
    table[5 * CLASSES + 6, 7], table[6 * CLASSES + 5, 8] = 100, 100
    p = np.exp(train(table))
    assert np.allclose(p.sum(axis=1), 1, atol=1e-3)
    assert p[5 * CLASSES + 6, 7] > 0.9 and p[6 * CLASSES + 5, 8] > 0.9


def test_order_matters(spark):
    rng = random.Random(9)
    text = lambda: " ".join(f"the {rng.choice('abc')} of {rng.choice('xyz')} is" for _ in range(40))
    rows = [(i, text()) for i in range(60)]
    mixed = [(100 + i, " ".join(rng.sample(t.split(), 200))) for i, t in rows[:5]]
    got = {r.doc_id: r.mean_log_likelihood for r in score_texts(spark.createDataFrame(rows + mixed, "doc_id long, text string")).collect()}
    assert min(v for k, v in got.items() if k < 100) > max(v for k, v in got.items() if k >= 100)
    assert WordClasses([b"a"]).places(b"a b").shape == (3, 2)


def test_words_of_one_class_have_their_own_probabilities(spark):
    """Words between the same neighbours and with the same ending differ by their counts, rare ones by their spelling."""
    common = " ".join(f"w{i}" for i in range(CLASSES)) + " "
    rare = " ".join(f"{a}{b}lking" for a in "bcdfst" for b in "aeiou")
    # The last word is made up for the test, as garbled text.
    ends = ["talking", "walking", "sulking", "q#zxing"]
    rows = [(0, common * 60), (1, "walking " * 30 + "talking " * 15 + rare)] + [(10 + i, f"w1 {w} w2") for i, w in enumerate(ends)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in score_texts(docs).collect()}
    assert got[11] > got[10] > got[12] > got[13]


def test_words_of_one_class_depend_on_their_neighbours(spark):
    """Two words with the same ending and count, each seen between neighbours of its own."""
    common = " ".join(f"w{i}" for i in range(CLASSES)) + " "
    rows = [(0, common * 60), (1, "w1 talking w2 w3 walking w4 " * 20)]
    rows += [(10, "w1 talking w2"), (11, "w1 walking w2"), (12, "w3 walking w4"), (13, "w3 talking w4")]
    got = {r.doc_id: r.log_likelihood for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[10] > got[11] + 1 and got[12] > got[13] + 1


def test_word_weights_reproduce_the_counts():
    """Against the shares in a small table of two neighbours that act independently of each other."""
    rng, c = np.random.default_rng(5), CLASSES - 1
    rows = np.array([c, c, c, 0])
    effect = np.exp(rng.normal(0, 1, (2, 3, CLASSES)))
    true = effect[0][:, :, None] * effect[1][:, None, :]
    true /= true.sum(axis=0)
    between = rng.integers(50, 500, (CLASSES, CLASSES))
    table = np.zeros((CLASSES**2, CLASSES))
    table[:, c] = between.ravel()
    beside = np.zeros((2, 4, CLASSES))
    beside[0, :3], beside[1, :3] = (true * between).sum(axis=2), (true * between).sum(axis=1)
    weights, log_sums = train_words(table, beside, rows)
    share = beside[0, :3].sum(axis=1) / beside[0].sum()
    found = share[:, None, None] * np.exp(weights[0, :3, :, None] + weights[1, :3, None, :] - log_sums[:, c].reshape(CLASSES, CLASSES))
    assert np.allclose(found.sum(axis=0), 1, atol=1e-4)
    assert np.abs(found - true).max() < 0.01


def test_the_vocabulary_keeps_to_its_size(spark):
    counts = spark.range(1, 101).selectExpr("cast(cast(id as string) as binary) as word", "id as n")
    assert [least_count(counts, size) for size in (100, 90, 61, 10)] == [LEAST, 2 * LEAST, 4 * LEAST, 16 * LEAST]


def test_the_vocabulary_and_the_spelling_share_out_all_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(3000)]
    counts = count_words(spark.createDataFrame([(" ".join(words),)], "text string"))
    model, seen = WordCounts(counts), {w: words.count(w) for w in set(words)}
    assert len(model.prints) - 1 == sum(n >= LEAST for n in seen.values())
    assert all(np.isclose(np.exp(model.total(w.encode())), n) for w, n in seen.items() if n >= LEAST)
    every = [""]
    spelled = 0.0
    for _ in range(4):
        every = [w + c for w in every for c in "abc"]
        spelled += sum(np.exp(model.total(w.encode())) for w in every if 0 < seen.get(w, 0) < LEAST)
    left = sum(n for n in seen.values() if n < LEAST)
    assert 0 < spelled <= left * 1.0001
