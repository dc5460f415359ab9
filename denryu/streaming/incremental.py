"""Continuous ingest of newly landed files with Structured Streaming.

New file versions arrive under new paths, so the stream's source only ever sees new
files; each micro-batch is ingested exactly like a batch run over those files.  The
stream's checkpoint records which files were processed, so a stopped job resumes where
it left off without processing a file twice.

Because batch boundaries are arbitrary, facts are merged in file order: a key keeps the
row of the latest file by ``(fetched_at, path)`` whichever batch brought it, and so does each
attribute of an asset.  The final tables equal one batch ingest over all files with the same clock.  There is no lateness cut-off (and
so no watermark): a correction of any age applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from denryu.plans import ingest as I
from denryu.plans.star import Warehouse
from denryu.specs import SOURCES

LANDED_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def ingest_stream(arrivals: DataFrame, fetch_log: DataFrame, warehouse: Warehouse, checkpoint_dir: str,
                  status_path: str, *, sources: tuple[str, ...] = SOURCES, available_now: bool = True,
                  clock: Column | None = None) -> StreamingQuery:
    """Start the continuous ingest of a streaming file table.

    ``arrivals`` is a streaming DataFrame of landed files (``path, modification_time,
    length, content``), e.g. ``readStream.format("binaryFile")`` over the landing zone.
    Per-file statuses are appended to the Parquet table at ``status_path``.  ``clock`` is the time that touched
    assets carry, now by default.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "modification_time", "length", "content")
        # Only feeds with files in this batch run (at most six names reach the driver).
        present = {
            r[0] for r in files.select(F.regexp_extract("path", r"^/landing/([^/]+)/", 1)).distinct().collect()
        }
        todo = tuple(s for s in sources if s in present)
        if not todo:
            return
        status = I.ingest_sources(warehouse, files, fetch_log, todo, clock=clock, ordered_merge=True)
        status.select("source_name", "path", "status", "failed_rule", "row_count").write.mode("append").parquet(
            status_path
        )

    writer = arrivals.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_arrivals(spark, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed-file Parquet parts as a stream (one file table per arriving part)."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def final_statuses(spark, status_path: str) -> DataFrame:
    """One status row per path over all batches (a path is processed once)."""
    rows = spark.read.parquet(status_path)
    return rows.groupBy("path").agg(
        F.first("source_name").alias("source_name"),
        F.first("status").alias("status"),
        F.first("failed_rule").alias("failed_rule"),
        F.first("row_count").alias("row_count"),
    ).select("source_name", "path", "status", "failed_rule", "row_count")
