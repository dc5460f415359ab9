"""Session-level helpers: where jobs may write, and how input tables are read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage only below this folder, so every executor
    sees the same files and a lost executor never takes written data with it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/denryu/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame, by: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder, split by the column ``by``, and read it back.

    Used where a plan is read more than once (checks and merge over the same rows).  The
    written table cuts the lineage, so a lost executor re-reads it instead of recomputing
    from the raw files; Parquet is columnar, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/denryu/materialized/{uuid.uuid4().hex}"
    df.write.mode("error").partitionBy(*[by] if by else []).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
