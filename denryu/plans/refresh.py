"""Keep stored tables up to date: load only files that weren't loaded before.

A register beside the tables names every file that was judged, with a hash of its content, and is published
together with what the file changed.  Files may come in any order and any number of runs: a key or an asset's
attribute keeps the value of the file fetched last, so the tables equal those of one run over all files.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.functions import stable_id
from denryu.operators.files import join_file_table
from denryu.plans.audit import refuse_violations
from denryu.plans.ingest import ingest_sources, source_of, write_feed
from denryu.plans.load import gate_feed
from denryu.plans.star import Warehouse
from denryu.session import checkpoint
from denryu.sources.landing import file_hashes
from denryu.specs import FEEDS, SOURCES


def refresh_from_landed(warehouse: Warehouse, landed: DataFrame, fetch_log: DataFrame, clock: Column) -> DataFrame:
    """Load the landed files that the register lacks; one row per file with ``status`` known, loaded or failed.

    A file is known if the register holds its path with the same bytes, whether it loaded or failed then.
    """
    files = landed.where(source_of("path").isin(*SOURCES))
    hashed = checkpoint(file_hashes(files).select("path", source_of("path").alias("source_name"), F.col("raw_sha256").alias("file_hash")))
    known = warehouse.read("judged_file").select("path", "file_hash")
    new = checkpoint(hashed.join(known, ["path", "file_hash"], "left_anti"))
    if new.isEmpty():
        return hashed.select("path", "source_name", F.lit("known").alias("status"))
    with warehouse.batch():
        status = ingest_sources(warehouse, join_file_table(files, new.select("path"), "left_semi", "path"), fetch_log, clock=clock, ordered_merge=True)
        warehouse.append("judged_file", status.join(new.select("path", "file_hash"), "path"))
    return hashed.join(status.select("path", "status"), "path", "left").select("path", "source_name", F.coalesce("status", F.lit("known")).alias("status"))


def table_mark(table: DataFrame) -> str:
    """A mark that changes whenever a file of a stored table is added, removed or written anew."""
    spark = table.sparkSession
    status = []
    for name in sorted(table.inputFiles()):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        status.append((name, file.getLen(), file.getModificationTime()))
    return md5(repr(status).encode()).hexdigest()


def text_files(text: DataFrame, source_name: str) -> DataFrame:
    """One row per file of a feed's text rows, with a hash of them and the id of its snapshot."""
    rows = F.concat_ws(":", F.count("*").cast("string"), F.bit_xor(F.xxhash64(*text.columns)).cast("string"))
    return text.groupBy("source_file", "biz_date", "fetched_at").agg(rows.alias("file_hash")).select(
        "*", F.lit(source_name).alias("source_name"), stable_id(F.lit(source_name), "biz_date", "source_file").alias("snapshot_id"),
        F.regexp_extract("source_file", r"^/landing/(.*)$", 1).alias("raw_relpath"), F.regexp_extract("source_file", r"([^/]+)$", 1).alias("raw_filename"),
    )


def refresh_from_text(warehouse: Warehouse, texts: dict[str, DataFrame], assets: DataFrame, clock: Column) -> None:
    """Load the files of each feed's text rows that the register lacks.

    A table that is as it was at the last refresh isn't read at all.  If a file that was loaded is gone or has other
    rows, its table was replaced rather than extended, and the stored tables are built anew.  ``assets`` are those known from before.
    """
    marks = {name: table_mark(table) for name, table in (*texts.items(), ("assets", assets))}
    with warehouse.batch() as version:
        old = version["marks"]
        if all(old.get(name) == mark for name, mark in marks.items()):
            return
        files = {s: checkpoint(text_files(text, s)) for s, text in texts.items() if old.get(s) != marks[s]}
        judged = warehouse.read("judged_file")
        same = lambda f: f.select(F.col("source_file").alias("path"), "file_hash")
        if old.get("assets") != marks["assets"] or any(
            not judged.where(F.col("source_name") == s).join(same(f), ["path", "file_hash"], "left_anti").isEmpty() for s, f in files.items()
        ):
            version |= {"marks": {}, "tables": {}}
            files = {s: files.get(s) or checkpoint(text_files(text, s)) for s, text in texts.items()}
        warehouse.init_tables(assets)
        for source_name, own in files.items():
            known = warehouse.read("judged_file").select(F.col("path").alias("source_file"), "file_hash")
            new = checkpoint(own.join(known, ["source_file", "file_hash"], "left_anti"))
            if new.isEmpty():
                continue
            gated = gate_feed(join_file_table(texts[source_name], new.select("source_file"), "left_semi"), FEEDS[source_name])
            warehouse.append("source_snapshot", new)
            write_feed(warehouse, gated, new.select("source_file", "snapshot_id"), clock, ordered=True)
            judged = gated.files.withColumnRenamed("source_file", "path").join(new.select(F.col("source_file").alias("path"), "file_hash"), "path")
            warehouse.append("judged_file", judged)
        refuse_violations(warehouse)
        version["marks"] = version["marks"] | marks
