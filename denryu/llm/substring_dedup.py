"""Remove passages that an earlier document already has, wherever they stand in a text.

A window is 50 consecutive words of one document.  Every word covered by a window that also
occurs in a document with a smaller id is removed.  All windows are compared exactly, by
super-k-mer partitioning:

1.  A window's key is its minimiser: the smallest hash among its runs of eight words.
    Equal windows have equal keys.  A first pass over the texts emits each document's
    distinct keys (about one per 22 words) with the number of places that have them, and
    only keys that two documents share go on.
2.  Consecutive windows with the same key travel together as one packed string of words,
    so a bucket gets about three words for each word of a repeated region, not fifty.
    Equal strings are merged before the shuffle, so a passage that a third of all
    documents share costs a few rows per task.
3.  Each bucket sorts its windows; a run of equal windows gives the smallest id that has
    them.  Joined back to the places the strings came from, this gives the removed words.

A passage that recurs, in many documents or many times in a few, has different words around
it.  Such windows would all land in one bucket, so a key found in more than ``hot_key`` places
is replaced by a 128-bit fingerprint of each of its windows, and those spread evenly.  A bucket
below that number holds at most 20,000 strings of some 22 windows, about 200 MB while it is sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denryu.llm.words import mix, shingle_hashes, text_rows, word_hashes

SEED_WORDS = 8


def window_keys(words: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of each window of ``window`` words, as int64."""
    least = shingle_hashes(words, min(SEED_WORDS, window))
    span, width = window - min(SEED_WORDS, window) + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least.view(np.int64)


def key_places(keys: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a text's windows, and in how many places each occurs.

    A place is a run of windows with the same key.  A seed of ``SEED_WORDS`` lies in no more windows than
    ``span``; where a text repeats a seed so closely that a run gets longer, it counts as several places.
    """
    span = window - min(SEED_WORDS, window) + 1
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1) != 0)
    found, which = np.unique(keys[starts], return_inverse=True)
    places = -(-np.diff(starts, append=len(keys)) // span)
    return found, np.bincount(which, weights=places, minlength=len(found)).astype(np.int64)


def _document_keys(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches, "text"):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            keys, places = zip(*(key_places(window_keys(word_hashes(t), window), window) for t in texts), strict=True)
            yield pa.record_batch({"id": np.repeat(ids, [len(k) for k in keys]), "key": np.concatenate(keys), "places": np.concatenate(places)})

    return run


def shared_keys(keys: DataFrame, hot_key: int) -> DataFrame:
    """(key, is_hot) of the keys that two documents have; a hot one occurs in more than ``hot_key`` places."""
    return (
        keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum("places").alias("n"))
        .where("low < high").select("key", (F.col("n") > hot_key).alias("is_hot"))
    )


def _packets(window: int):
    """Packed strings of the windows whose key is in the row's ``shared`` or ``hot`` list."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches, "text"):
            rows = []
            for doc, row, text, shared, hot in zip(
                batch.column("id").to_pylist(), batch.column("row").to_pylist(), texts,
                batch.column("shared").to_pylist(), batch.column("hot").to_pylist(), strict=True,
            ):
                hashes, words = word_hashes(text), text.split()
                keys = window_keys(hashes, window)
                common = np.isin(keys, hot)
                if common.any():
                    prints = shingle_hashes(hashes, window)
                    checks = shingle_hashes(mix(hashes + np.uint64(1)), window)
                    rows += [
                        (int(prints[i].view(np.int64)), b"%016x" % checks[i], doc, row, int(i))
                        for i in np.flatnonzero(common)
                    ]
                chosen = np.isin(keys, shared) & ~common
                starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1) != 0)
                for s, e in zip(starts, np.append(starts[1:], len(keys)), strict=True):
                    if chosen[s]:
                        rows.append((int(keys[s]), b" ".join(words[s : e + window - 1]), doc, row, int(s)))
            for i in range(0, len(rows), 20_000):
                key, packet, doc, row, start = zip(*rows[i : i + 20_000], strict=True)
                yield pa.record_batch(
                    {"key": pa.array(key, pa.int64()), "packet": pa.array(packet, pa.binary()), "id": pa.array(doc, pa.int64()),
                     "row": pa.array(row, pa.int64()), "start": pa.array(start, pa.int64())}
                )

    return run


def first_documents(packets: list[tuple[bytes, int]], window: int) -> list[tuple[int, int, int, int]]:
    """Sort the windows of one bucket and tell which document has each of them first.

    ``packets`` holds distinct packed strings with the smallest id that has the string.
    Returns (packet number, first window, number of windows, smallest id) runs.
    """
    entries = []
    for p, (packet, doc) in enumerate(packets):
        words = packet.split(b" ")
        n = max(1, len(words) - window + 1)
        if len(packets) == 1:
            return [(0, 0, n, doc)]
        entries += [(b" ".join(words[i : i + window]), doc, p, i) for i in range(n)]
    entries.sort()
    found = []
    for _, same in groupby(entries, key=lambda e: e[0]):
        same = list(same)
        found += [(p, i, same[0][1]) for _, _, p, i in same]
    found.sort()
    runs: list[list[int]] = []
    for p, i, doc in found:
        if runs and runs[-1][0] == p and runs[-1][3] == doc:
            runs[-1][2] += 1
        else:
            runs.append([p, i, 1, doc])
    return [tuple(r) for r in runs]


def _buckets(window: int):
    """Rows arrive sorted by key; one bucket at a time is held in memory."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("key", "packet", "id", "digest")), strict=True)

        out = []
        for key, bucket in groupby(rows(), key=lambda r: r[0]):
            bucket = list(bucket)
            runs = first_documents([(r[1], r[2]) for r in bucket], window)
            out += [(key, bucket[p][3], i, n, doc) for p, i, n, doc in runs]
            if len(out) >= 20_000:
                yield _bucket_batch(out)
                out = []
        if out:
            yield _bucket_batch(out)

    return run


def _bucket_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ("key", "digest", "first_window", "n_windows", "first_id")
    return pa.record_batch({c: pa.array(v, pa.int64()) for c, v in zip(names, zip(*rows, strict=True), strict=True)})


def _cut(window: int, text_col: str, keep: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_rows(batches, text_col):
            kept, total, removed = [], [], []
            for text, row, spans in zip(texts, batch.column("__row").to_pylist(), batch.column("__spans").to_pylist(), strict=True):
                words = text.split()
                stays = np.ones(len(words), dtype=bool)
                for span in spans or ():
                    if span["row"] == row:
                        stays[span["start"] : span["start"] + span["n"] + window - 1] = False
                total.append(len(words))
                removed.append(int(len(words) - stays.sum()))
                kept.append(b" ".join(w for w, k in zip(words, stays, strict=True) if k) if removed[-1] else b" ".join(words))
            own = {c: batch.column(c) for c in keep}
            yield pa.record_batch(own | {"kept_text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, hot_key: int = 20_000) -> DataFrame:
    """The documents with ``kept_text`` (words left, joined by one space), ``n_words`` and ``n_removed``.

    ``id_col`` is a bigint column.  Other columns of ``docs`` stay, but for those named like
    a result, which the result replaces.  A null text has no words and gives an empty
    ``kept_text``.  A null id compares with nothing, so its row loses no words and removes
    none.  Rows that share an id never remove each other's words.  Repeats inside one
    document stay.
    """
    results = {"kept_text": T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()}
    keep = [f for f in docs.schema.fields if f.name not in results]
    every = docs.select([f.name for f in keep])
    rows = every.where(F.col(id_col).isNotNull())
    texts = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    keys = texts.mapInArrow(_document_keys(window), "id long, key long, places long")
    wanted = (
        keys.select("id", "key").join(shared_keys(keys, hot_key), "key").groupBy(F.col("id").alias("__id"))
        .agg(F.collect_set(F.when(~F.col("is_hot"), F.col("key"))).alias("shared"), F.collect_set(F.when(F.col("is_hot"), F.col("key"))).alias("hot"))
    )
    packets = (
        rows.join(wanted, F.col(id_col) == F.col("__id"))
        .select(F.col("__id").alias("id"), F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"), "shared", "hot")
        .mapInArrow(_packets(window), "key long, packet binary, id long, row long, start long")
        .withColumn("digest", F.xxhash64("packet"))
    )
    first = (
        packets.groupBy("key", "packet", "digest").agg(F.min("id").alias("id"))
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(_buckets(window), "key long, digest long, first_window long, n_windows long, first_id long")
    )
    spans = (
        packets.select("key", "digest", "id", "row", "start").join(first, ["key", "digest"]).where("first_id < id")
        .groupBy(F.col("id").alias("__id"))
        .agg(F.collect_list(F.struct("row", (F.col("start") + F.col("first_window")).alias("start"), F.col("n_windows").alias("n"))).alias("__spans"))
    )
    out = T.StructType([*keep, *(T.StructField(c, kind) for c, kind in results.items())])
    without_id = every.where(F.col(id_col).isNull()).select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in spans.schema))
    return (
        rows.join(spans, F.col(id_col) == F.col("__id"), "left").unionByName(without_id).withColumn("__row", F.xxhash64(text_col))
        .mapInArrow(_cut(window, text_col, [f.name for f in keep]), out)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document already has, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
