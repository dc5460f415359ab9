"""Score documents by how well a small language model predicts each word from both sides.

A word's probability is that of its class between its neighbours, times that of the word within
its class between the same neighbours.  A document's pseudo-likelihood is the sum of the log-probabilities of all its words.

1.  The class comes from a bidirectional window network: the embeddings of the classes before and
    after a masked word are summed, passed through a hidden layer and turned into probabilities.
    The most frequent words are classes of their own; all others fall into classes by their ending.
    Spark counts how often each class stands between each two others, over every word of every
    document, and numpy trains the network on that table.
2.  Within a class, a second layer predicts the word from both neighbours.  Each of the most frequent
    words has weights of its own for what stands before and after it; the others of a class share
    theirs.  How often each word has each class beside it is all that the fit needs.
3.  What words share is dealt out by the counts of all words.  The vocabulary holds every word
    seen at least ``LEAST`` times, so it grows with the corpus up to ``VOCABULARY`` words.  Rarer words are spelled from their
    end, each byte given the two behind it, with probabilities counted over all rarer words.  As the
    last two bytes decide the class, spelling shares out just what the vocabulary leaves of a class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denryu.llm.words import text_rows, word_hashes
from denryu.session import checkpoint

CLASSES = 128
#: Class 0 stands for the text's edge, the last ones for rarer words by their ending.
ENDINGS = 32
#: So many of the most frequent words are classes of their own, and so many more have weights of their own.
OWN_CLASS, OWN_WEIGHTS = CLASSES - ENDINGS - 1, 8_000
#: Words seen less often are scored by their spelling.
LEAST = 10
#: The counts of so many words are sent to every task.  In a larger corpus, words must be seen more often to be among them.
VOCABULARY = 2_000_000


class WordClasses(dict):
    """Class and row of weights by word, as ``row * CLASSES + class``.

    ``frequent`` are the most frequent words in order.  A missing word is rare: it gets the class of its
    last two bytes and the row that the class's rare words share.
    """

    def __init__(self, frequent: list[bytes], limit: int = 500_000) -> None:
        self.limit = limit
        own, others = frequent[:OWN_CLASS], frequent[OWN_CLASS:]
        #: The class of each row.  The last row, of class 0, is for words that are alone in their class.
        self.class_of_row = np.array([*range(CLASSES - ENDINGS, CLASSES), *map(self.by_ending, others), 0])
        alone = len(self.class_of_row) - 1
        self.frequent = {w: alone * CLASSES + i + 1 for i, w in enumerate(own)}
        self.frequent |= {w: (ENDINGS + i) * CLASSES + self.by_ending(w) for i, w in enumerate(others)}
        super().__init__(self.frequent)

    @staticmethod
    def by_ending(word: bytes) -> int:
        return CLASSES - ENDINGS + crc32(word[-2:]) % ENDINGS

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.limit:
            self.clear()
            self.update(self.frequent)
        own = self.by_ending(word)
        found = (own - CLASSES + ENDINGS) * CLASSES + own
        if len(word) <= 100:
            self[word] = found
        return found

    @property
    def cells(self) -> int:
        """Length of the flat table: (before, after, word) by class, then (row, before) and (row, after)."""
        return CLASSES**3 + 2 * len(self.class_of_row) * CLASSES

    def places(self, text: bytes) -> np.ndarray:
        """For each word, where its three cells lie in the flat table."""
        words = text.split()
        ids = np.zeros(len(words) + 2, dtype=np.int64)
        ids[1:-1] = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        rows, classes = ids[1:-1] // CLASSES, ids % CLASSES
        before, after = classes[:-2], classes[2:]
        beside = CLASSES**3 + rows * CLASSES
        return np.stack([(before * CLASSES + after) * CLASSES + classes[1:-1], beside + before, beside + len(self.class_of_row) * CLASSES + after])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def found() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    for _, texts in text_rows(batches, "text", lower=True):
        for text in texts:
            seen.update(text.split())
            if len(seen) > 300_000:
                yield found()
                seen.clear()
    yield found()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts, lower-cased."""
    return texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, size: int) -> list[bytes]:
    return [bytes(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def least_count(counts: DataFrame, size: int = VOCABULARY) -> int:
    """How often a word must be seen so that at most ``size`` words are."""
    least = LEAST
    while counts.where(F.col("n") >= least).count() > size:
        least *= 2
    return least


def frequent_words(texts: DataFrame, size: int) -> list[bytes]:
    """The ``size`` most frequent words of all texts, lower-cased."""
    return most_frequent(count_words(texts), size)


def spelling(words: list[bytes]) -> np.ndarray:
    """One number for each byte of each word and for the word's start: the byte and the two behind it."""
    data = np.frombuffer(b"  " + b"".join(w + b"  " for w in words), dtype=np.uint8).astype(np.int64)
    steps = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return steps[(data[:-2] != 32) | (data[1:-1] != 32)]


def _count_spelling(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        step, which = np.unique(spelling(words), return_inverse=True)
        times = np.repeat(batch.column("n").to_numpy(), [len(w) + 1 for w in words])
        yield pa.record_batch({"step": step, "n": np.bincount(which, weights=times, minlength=len(step)).astype(np.int64)})


class WordCounts:
    """Log of how often each word occurs; for a word outside the vocabulary, as expected from its spelling."""

    def __init__(self, counts: DataFrame, least: int = LEAST) -> None:
        known = counts.where(F.col("n") >= least).toArrow()
        prints = word_hashes(b" ".join(known.column("word").to_pylist()))
        order = np.argsort(prints)
        # The last entry keeps every search inside the table.
        self.prints = np.append(prints[order], np.uint64((1 << 64) - 1))
        self.logs = np.append(np.log(known.column("n").to_numpy()[order]), 0)
        steps = counts.where(F.col("n") < least).mapInArrow(_count_spelling, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).orderBy("step").toArrow()
        self.steps, n = steps.column("step").to_numpy(), steps.column("n").to_numpy()
        behind = np.bincount(self.steps & 0xFFFF, weights=n, minlength=1 << 16)
        self.step_logs = np.log(n / behind[self.steps & 0xFFFF])
        # Two spaces stand behind each word's last byte, so their count is that of all rarer words.
        self.rare = float(np.log(max(1.0, behind[0x2020])))

    def total(self, text: bytes) -> float:
        """The sum over all words of ``text``."""
        prints = word_hashes(text)
        at = np.searchsorted(self.prints, prints)
        known = self.prints[at] == prints
        found = float(self.logs[at[known]].sum())
        if known.all():
            return found
        words = text.split()
        rare = [words[i] for i in np.flatnonzero(~known)]
        return found + len(rare) * self.rare + float(self.step_logs[np.searchsorted(self.steps, spelling(rare))].sum())


def count_contexts(texts: DataFrame, frequent: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How often each class stands between each two others, as a (before * after, word) table, and beside the words of each row.

    The second table is (side, row, class), with the side before first.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(frequent)
        table = np.zeros(classes.cells, dtype=np.int64)
        for _, rows in text_rows(batches, "text", lower=True):
            for text in rows:
                cell, n = np.unique(classes.places(text), return_counts=True)
                table[cell] += n
        cell = np.flatnonzero(table)
        for i in range(0, len(cell), 100_000):
            yield pa.record_batch({"cell": cell[i : i + 100_000], "n": table[cell[i : i + 100_000]]})

    found = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(WordClasses(frequent).cells)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return table[: CLASSES**3].reshape(-1, CLASSES), table[CLASSES**3 :].reshape(2, -1, CLASSES)


def train(table: np.ndarray, hidden: int = 32, steps: int = 200, rate: float = 0.03, seed: int = 0) -> np.ndarray:
    """Log-probability of each word class for each context, from a network fitted to the counts by Adam."""
    rng = np.random.default_rng(seed)
    seen = np.flatnonzero(table.any(axis=1))
    before, after = np.divmod(seen, CLASSES)
    target = (table[seen] / max(1.0, table.sum())).astype(np.float32)
    weight = target.sum(axis=1, keepdims=True)
    shapes = [(CLASSES, hidden), (CLASSES, hidden), (hidden, CLASSES), (1, CLASSES)]
    params = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    picks = [np.eye(CLASSES, dtype=np.float32)[:, side] for side in (before, after)]

    def forward(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state = np.tanh(params[0][a] + params[1][b])
        logits = state @ params[2] + params[3]
        logits -= logits.max(axis=1, keepdims=True)
        return state, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1 if len(seen) else 1):
        state, log_p = forward(before, after)
        error = np.exp(log_p) * weight - target
        inner = (error @ params[2].T) * (1 - state**2)
        grads = [picks[0] @ inner, picks[1] @ inner, state.T @ error, error.sum(axis=0, keepdims=True)]
        for p, g, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    every = np.arange(CLASSES**2)
    return forward(*np.divmod(every, CLASSES))[1].astype(np.float32)


def train_words(table: np.ndarray, beside: np.ndarray, class_of_row: np.ndarray, steps: int = 40, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights (side, row, class) of what stands beside a word, and the log of the sum that makes a class's words add up to one.

    A row's share of its class between two others is its overall share times the exponentials of its two weights,
    divided by that sum, which is a (before * after, word) table.  Newton steps on each weight fit them to the counts.
    """
    weights, log_sums = np.zeros(beside.shape, dtype=np.float32), np.zeros(table.shape, dtype=np.float32)
    for c in range(CLASSES - ENDINGS, CLASSES):
        rows = np.flatnonzero((class_of_row == c) & beside[0].any(axis=1))
        if len(rows) < 2:
            continue
        seen, between = beside[:, rows], table[:, c].reshape(CLASSES, CLASSES)
        share = seen[0].sum(axis=1, keepdims=True) / seen[0].sum()
        w = np.zeros(seen.shape)
        for _ in range(steps):
            before, after = share * np.exp(w[0]), np.exp(w[1])
            part = between / (before.T @ after)
            expected = np.stack([before * (after @ part.T), after * (before @ part)])
            w += np.clip((seen - expected - ridge * w) / (expected + ridge) / 2, -1, 1)
        weights[:, rows] = w
        log_sums[:, c] = np.log((share * np.exp(w[0])).T @ np.exp(w[1])).ravel()
    return weights, log_sums


def score_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (sum over all words) and ``mean_log_likelihood``.

    The model is learnt from all texts of ``docs``.  A text that is null or has no word gets 0, 0 and null.
    Columns of ``docs`` with these names are replaced.
    """
    results = {"n_words": T.LongType(), "log_likelihood": T.DoubleType(), "mean_log_likelihood": T.DoubleType()}
    kept = [f for f in docs.schema.fields if f.name not in results]
    texts = docs.select(F.col(text_col).alias("text"))
    counts = checkpoint(count_words(texts))
    least = least_count(counts)
    # Rare words never have weights of their own, as their counts come from the spelling.
    frequent = most_frequent(counts, OWN_CLASS)
    frequent += most_frequent(counts.where(F.col("n") >= least), OWN_CLASS + OWN_WEIGHTS)[len(frequent) :]
    table, beside = count_contexts(texts, frequent)
    weights, log_sums = train_words(table, beside, WordClasses(frequent).class_of_row)
    # A word's overall share of its class is its count over that of the class.
    by_class = train(table) - log_sums - np.log(np.maximum(table.sum(axis=0), 1)).astype(np.float32)
    learnt = docs.sparkSession.sparkContext.broadcast((np.concatenate([by_class.ravel(), weights.ravel()]), WordCounts(counts, least)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, (logs, counted) = WordClasses(frequent), learnt.value
        for batch, rows in text_rows(batches, text_col, lower=True):
            found = [logs[classes.places(text)] for text in rows]
            sums = [float(f.sum(dtype=np.float64)) + counted.total(text) for f, text in zip(found, rows, strict=True)]
            own = {f.name: batch.column(f.name) for f in kept}
            yield pa.record_batch(
                own | {"n_words": pa.array([f.shape[1] for f in found], pa.int64()), "log_likelihood": pa.array(sums, pa.float64()),
                       "mean_log_likelihood": pa.array([s / f.shape[1] if f.size else None for s, f in zip(sums, found, strict=True)], pa.float64())}
            )

    out = T.StructType([*kept, *(T.StructField(c, k) for c, k in results.items())])
    return docs.select([f.name for f in kept]).mapInArrow(run, out)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pseudo-likelihood under a model of the whole collection."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs).drop("text")
