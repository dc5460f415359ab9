"""Find passages of a benchmark in documents, with DataFrame functions only.

1.  A window that resembles an item shares at least one run of five words with it.  One pass over
    the documents joins their runs with the table of the benchmark's runs.  Each shared run lines
    the item up with the text and gives a window of the item's length.
2.  Windows and items get a 64-bit SimHash of their words.  The fingerprint is cut into one block
    more than the radius, so fingerprints within the radius agree in at least one block, and an
    equi-join on item length, block number and block value finds them all.
3.  The exact weighted Jaccard similarity of the five-word shingles decides.

The benchmark stays in a table.  Only a small one is sent to all tasks; a large one is joined by shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.session import checkpoint

SHINGLE = 5
#: At a similarity of 0.8, SimHashes differ in some 8 of 64 bits; more than 19 is four deviations away.
RADIUS = 19


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x09-\x0D ]"), lambda w: w != "")


def _shingles(hashes: str) -> Column:
    """Hashes of all runs of five, given the name of a column with the hashes of words."""
    last = F.size(hashes) - SHINGLE
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE)))))


def _simhash(hashes: str) -> Column:
    """Each bit is the majority of that bit over all words."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit))
    majority = lambda bit: F.when(ones(bit) * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseOR(majority(bit)))


def _blocks(fingerprint: str) -> Column:
    """(number, value) of the fingerprint's blocks, one more than the radius."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*(
        F.struct(F.lit(k).alias("number"), F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long")).alias("value"))
        for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ))


def _numbered(shingles: str) -> Column:
    """Each shingle with how often it came before, so that sets of them compare like bags."""
    return F.transform(shingles, lambda s, i: F.struct(s.alias("s"), F.size(F.filter(F.slice(shingles, 1, i), lambda t: t == s)).alias("n")))


def _fingerprinted(windows: DataFrame) -> DataFrame:
    hashed = windows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("shingles", _shingles("hashes")).withColumn("fingerprint", _simhash("hashes")).drop("words", "hashes")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, group_shingles: int = 20_000) -> DataFrame:
    """(id, item_id, start, distance, similarity): the best place of each item in each document that has it.

    ``benchmark`` has ``item_id`` and ``text``.  ``start`` counts words from 0; ``distance`` is that of the SimHashes.
    Words are compared in lower case.  Texts and items that are null or shorter than five words match nothing;
    rows that repeat an id count as one document, and rows without an id are left out.
    A benchmark of up to ``group_shingles`` runs of five words is sent to all tasks as one group.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") >= SHINGLE).distinct()
    items = checkpoint(_fingerprinted(items.withColumn("n", F.size("words"))))
    n_runs = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    sent = F.broadcast if n_runs <= group_shingles else lambda table: table
    lineup = items.select("n", F.posexplode("shingles").alias("place", "shingle")).distinct()
    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
        .withColumn("row", F.xxhash64("text"))
    )
    # The outer form keeps Spark from filtering on the runs below the hashes, where it would hash a text anew for each word.
    runs = (
        texts.withColumn("hashes", F.transform(_words("text"), lambda w: F.xxhash64(w)))
        .select("id", "row", F.posexplode_outer(_shingles("hashes")).alias("at", "shingle"))
    )
    place = F.struct((F.col("at") - F.col("place")).alias("start"), "n")
    # Stored, so that Spark knows how few documents are left and needn't shuffle all texts to fetch theirs.
    places = checkpoint(runs.join(sent(lineup), "shingle").groupBy("id", "row").agg(F.collect_set(place).alias("places")))
    start = F.col("start")
    windows = (
        texts.join(places, ["id", "row"]).select("id", _words("text").alias("words"), "places").select("id", "words", F.inline("places"))
        .select("id", "start", "n", F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0))).alias("words"))
        .where(F.size("words") >= SHINGLE).distinct()
    )
    windows = _fingerprinted(windows)
    keys = lambda side, *columns: side.select(*columns, "n", "fingerprint", "shingles", F.inline(_blocks("fingerprint")))
    left = keys(windows, "id", "start")
    right = keys(items, "item_id").withColumnsRenamed({"fingerprint": "item_print", "shingles": "item_shingles"})
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
    near = (
        left.join(sent(right), ["n", "number", "value"]).withColumn("distance", distance).where(F.col("distance") <= RADIUS)
        .select("id", "item_id", "start", "distance", "shingles", "item_shingles").distinct()
    )
    both = F.size(F.array_intersect(_numbered("shingles"), _numbered("item_shingles")))
    compared = near.withColumn("both", both).withColumn("similarity", F.col("both") / (F.size("shingles") + F.size("item_shingles") - F.col("both")))
    best = F.max(F.struct("similarity", (-F.col("distance")).alias("near"), (-F.col("start")).alias("early")))
    return (
        compared.where(F.col("similarity") >= similarity).groupBy("id", "item_id").agg(best.alias("best"))
        .select("id", "item_id", (-F.col("best.early")).alias("start"), (-F.col("best.near")).alias("distance"), "best.similarity")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place and similarity."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).withColumnRenamed("id", "doc_id")
