"""Exact token counts of whole texts under a SentencePiece BPE model, without tokenizing each word again.

The model splits a text into pieces that never continue over a space, so a text's count is the
sum over its pre-tokens: a word with the spaces before it.  Counts are looked up on the map
side, in two tiers:

1.  A compact hash table of frequent pre-tokens, counted in a bounded sample of documents and
    broadcast to all tasks.  It only saves work; counts are the same with any table.
2.  A cache in each Python worker, filled by the tokenizer on a miss and emptied when full.

No pre-token is ever shuffled, so a word that half the corpus uses costs no more than others.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
_SPACED = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The text's words, each with the spaces before it but for one; the model adds that itself.

    The model writes a space as U+2581, so that sign in a text is a space too.
    """
    text = text.replace("\u2581", " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [t[1:] for t in _SPACED.findall(" " + text)]
    return text.split(" ") if text else []


class TokenCounts(dict):
    """Token count by pre-token; a missing one is encoded and kept."""

    def __init__(self, model: str, frequent: dict[str, int], limit: int = 500_000) -> None:
        super().__init__(frequent)
        self.encode = SentencePieceProcessor(model_file=model).encode
        self.frequent, self.limit = frequent, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        # A space alone ends the text; the model would drop it as empty input.
        count = len(self.encode(word)) if word else 1
        if len(word) <= 100:
            self[word] = count
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


def frequent_counts(docs: DataFrame, text_col: str, model: str, sample_docs: int, size: int) -> dict[str, int]:
    """Token counts of the ``size`` most frequent pre-tokens in about ``sample_docs`` documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(pre_tokens(text))
                if len(seen) > 50 * size:
                    seen = Counter(dict(seen.most_common(size)))
        top = [(w, n) for w, n in seen.most_common(size) if len(w) <= 100]
        yield pa.record_batch({"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    share = min(1.0, sample_docs / max(1, docs.count()))
    sample = docs.select(text_col).where(F.col(text_col).isNotNull()).sample(share, seed=1)
    top = sample.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    counts = TokenCounts(model, {})
    return {r.word: counts[r.word] for r in top.collect()}


def count_tokens(docs: DataFrame, model: str, text_col: str = "text", sample_docs: int = 2000, table_size: int = 20_000) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``; columns with these names are replaced.

    ``model`` is the path of a SentencePiece BPE model that every executor can open, whose pieces have no
    space after their first letter.  No begin or end tokens are counted, and special strings
    in a text are ordinary text.  A null text counts as empty: no bytes, no tokens.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_counts(docs, text_col, model, sample_docs, table_size))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounts(model, frequent.value)
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            own = {c: batch.column(c) for c in keep}
            yield pa.record_batch(own | {"n_tokens": pa.array([counts.of(t) if t else 0 for t in texts], pa.int64())})

    docs = docs.drop("n_bytes", "n_tokens")
    keep = docs.columns
    out = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())])
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.mapInArrow(run, out).select(*keep, n_bytes.alias("n_bytes"), "n_tokens")


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
