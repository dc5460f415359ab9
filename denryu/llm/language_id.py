"""Tell the language of whole texts by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter bigrams and trigrams, hashed into a fixed number of
places.  Training texts of each language are clustered by cosine, so prose, lists and shouting
may each have their own centroid.  The language of the nearest centroid wins; a text further
from it than nearly all training texts is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACES = 2048
UNKNOWN = "und"
_BLOCK = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed bigram and trigram of letters and word ends occurs; all 0 without a letter."""
    counts = np.zeros(PLACES, dtype=np.int64)
    for i in range(0, len(text), _BLOCK):
        codes = np.frombuffer(text[i : i + _BLOCK].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        edge = np.append(letter[1:], False) | np.insert(letter[:-1], 0, False)
        c = np.where(letter, codes, np.uint32(32))[letter | edge]
        c = np.concatenate(([np.uint32(32)], c, [np.uint32(32)])).astype(np.uint32)
        pairs = c[:-1] * np.uint32(0x9E3779B1) ^ c[1:] * np.uint32(0x85EBCA6B)
        triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE35) ^ c[2:] * np.uint32(0x27D4EB2F)
        for h in (pairs, triples):
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(h >> np.uint32(21), minlength=PLACES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids, the language of each, the least cosine accepted for it, and the IDF weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def predict(self, counts: np.ndarray) -> list[tuple[str, float, bool]]:
        """Language, cosine to the nearest centroid and acceptance for each row of counts."""
        if not len(self.centroids):
            return [(UNKNOWN, 0.0, False)] * len(counts)
        cosine = _unit(np.sqrt(counts) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(counts)), best], 0, 1)
        return [
            (self.languages[b], float(s), bool(s >= self.least[b])) if some else (UNKNOWN, 0.0, False)
            for b, s, some in zip(best, score, counts.any(axis=1), strict=True)
        ]


def _clusters(rows: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of ``k`` clusters by cosine, started from rows far from each other."""
    centers = rows.mean(axis=0, keepdims=True)
    for _ in range(min(k, len(rows)) - 1):
        centers = np.vstack([centers, rows[(rows @ _unit(centers).T).max(axis=1).argmin()]])
    for _ in range(10):
        own = (rows @ _unit(centers).T).argmax(axis=1)
        centers = np.array([rows[own == c].mean(axis=0) for c in np.unique(own)])
    return _unit(centers)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = 500, centroids: int = 4) -> LanguageModel:
    """Learn from at most ``sample_docs`` labelled documents of each language, chosen by a hash of their id.

    Rows with a null id, text or language teach nothing; of rows that repeat an id one does.  Each sampled whole text reaches the driver as a
    vector of 4 KB.  With no labelled row, the model knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("id is not null and text is not null and lang is not null")
    # Three times as many ids as needed have a hash below this share, so a common language sends few rows to its window.
    share = F.xxhash64("id").cast("double") / 2.0**64 + 0.5
    ids = known.groupBy("lang").agg(F.approx_count_distinct("id").alias("ids"))
    few = known.select("id", "lang").join(ids, "lang").where(share * F.col("ids") < 3.0 * sample_docs).select("id", "lang").distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = few.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs).select("id").distinct()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.sqrt(gram_counts(t)).astype(np.float16).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"lang": batch.column("lang"), "id": batch.column("id"), "grams": pa.array(rows, pa.binary())})

    one = known.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min(F.struct("lang", "text")).alias("row"))
    sample = one.select("id", "row.text", "row.lang").mapInArrow(run, "lang string, id long, grams binary")
    found = sample.toArrow().sort_by([("lang", "ascending"), ("id", "ascending")])
    rows = np.array([np.frombuffer(g, dtype=np.float16) for g in found.column("grams").to_pylist()], dtype=np.float64).reshape(-1, PLACES)
    langs = np.array(found.column("lang").to_pylist(), dtype=object)
    some = rows.any(axis=1)
    rows, langs = rows[some], langs[some]
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))) + 1
    rows = _unit(rows * idf)
    names, centers, least = [], [np.empty((0, PLACES))], []
    for lang in sorted(set(langs)):
        own = rows[langs == lang]
        found_centers = _clusters(own, centroids)
        names += [lang] * len(found_centers)
        centers.append(found_centers)
        least += [float(np.quantile((own @ found_centers.T).max(axis=1), 0.005))] * len(found_centers)
    return LanguageModel(names, np.vstack(centers), np.array(least), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``; such columns are replaced.

    A text that is null or has no letter gives ``und``, 0 and false.  Only the text is looked at.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "accepted")]
    out = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                counts = np.array([gram_counts(t or "") for t in batch.column(text_col).to_pylist()])
                lang, score, accepted = zip(*shared.value.predict(counts), strict=True)
                own = {f.name: batch.column(f.name) for f in kept}
                yield pa.record_batch(own | {"lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64()), "accepted": pa.array(accepted, pa.bool_())})

    return docs.select([f.name for f in kept]).mapInArrow(run, out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
