"""Mix sources to target shares of words by repeating or leaving out whole documents.

Each source's share follows its weight, but no document may be repeated more than a few times,
so a small source's target stops there and the others take over the rest.  Documents are then
drawn by systematic sampling: in order of size, each adds its expected copies to a running sum
that starts at a random offset, and is emitted once for every whole number the sum passes.  A
source's words miss its target by no more than about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.operators.numbering import numbered
from denryu.plans.queries import sized_broadcast
from denryu.session import checkpoint

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``; all targets add up to all sizes.

    Sources in code point order, null last, take the ``weights`` in turn.  Every round shares what is
    left among the sources that aren't at ``most_copies`` times their size yet; only sums leave Spark.
    """
    turn = F.col("turn") % len(weights) + 1
    ranked = numbered(sizes, [F.col("source").isNull(), "source"], name="turn")
    shares = checkpoint(ranked.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")), "most": F.col("source_size") * most_copies}))
    level, full = 0.0, F.col("most") <= 0
    while True:
        total, capped, weight = shares.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (total - (capped or 0)) / weight <= level:
            break
        level = (total - (capped or 0)) / weight
        full = F.col("most") <= F.col("weight") * level
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level))
    return shares.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int], most_copies: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """One row per document: its id, ``source``, ``size`` in words, ``source_size``, ``target`` and the ``copies`` to take.

    A null text has no words.  Null sources are a source of their own.  Rows that repeat an id are documents of their own.
    The same rows and ``seed`` always give the same mix, however they are spread over files.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpoint(docs.select(F.col(id_col), F.col(source_col).alias("source"), size.alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    # Documents of a size are shuffled, so that it isn't always the same neighbours which are left out.
    order = ["size", F.xxhash64(F.lit(seed), id_col), id_col]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    passed = lambda n: F.floor(n * rate + offset)
    targets = targets.withColumnRenamed("source", "_source")
    return (
        numbered(sized, order, ["source"], "_nth").join(sized_broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
        .select(id_col, "source", "size", "source_size", "target", (passed(F.col("_nth") + 1) - passed(F.col("_nth"))).alias("copies"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 and so on in turn."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), (5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
