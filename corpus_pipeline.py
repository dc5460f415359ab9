"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read again as the
next stage's documents.  All but the last return the columns of ``documents``, whatever their names.
Rows that share an id are kept or dropped together as near copies and for benchmark passages; rows without an
id are neither compared with other documents nor with the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.llm.decontamination import find_leaks
from denryu.llm.jaccard_join import near_duplicate_groups
from denryu.llm.packing import TOKENIZER, pack_documents
from denryu.llm.quality_rules import judge_quality
from denryu.llm.substring_dedup import remove_repeated_passages
from denryu.session import checkpoint


def _set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but id and text under names that no stage uses, and their own names by these."""
    names = {f"_own_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed({c: n for n, c in names.items()}), names


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    texts, names = _set_aside(docs)
    return judge_quality(texts).where("kept").select(texts.columns).withColumnsRenamed(names)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents connected by near copies, keep the one with the smallest id; keep rows without an id."""
    groups = near_duplicate_groups(docs)
    copies = groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop documents left without a word."""
    texts, names = _set_aside(docs)
    cut = remove_repeated_passages(texts).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = cut.withColumn("text", text).select(texts.columns).withColumnsRenamed(names)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of ``{folder}/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder))
    return docs
