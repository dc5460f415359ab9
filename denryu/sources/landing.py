"""The landing zone as a table of files, and the manifest that describes each file.

Landed files live at ``/landing/{source}/{YYYY-MM-DD}/{version}/{file}`` (or without the
version folder).  A re-fetch lands under a new version folder, so every version of a
file stays addressable.  The landing table has ``path, modification_time, length,
content`` — exactly what ``spark.read.format("binaryFile")`` returns — so the same jobs
run on a Parquet copy of the files or on the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denryu.operators.merge import latest_per_key

_PATH = r"^/landing/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(?:([^/]+)/)?([^/]+)$"


def raw_scan(landed: DataFrame) -> DataFrame:
    """Split each landed path into source, business day, optional version and file name.

    Paths of any other shape give no row.  Zero-byte files are kept.
    """
    p = F.col("path")
    m = p.rlike(_PATH)
    version = F.regexp_extract(p, _PATH, 3)
    extra = [c for c in landed.columns if c not in ("path", "length", "modification_time", "content")]
    return landed.where(m).select(
        "path",
        F.regexp_extract(p, _PATH, 1).alias("source_name"),
        F.try_to_date(F.regexp_extract(p, _PATH, 2), "yyyy-MM-dd").alias("biz_date"),
        F.when(version != "", version).alias("version"),
        F.regexp_extract(p, _PATH, 4).alias("raw_filename"),
        F.regexp_extract(p, r"^/landing/(.*)$", 1).alias("raw_relpath"),
        "length",
        "modification_time",
        *extra,
    ).where(F.col("biz_date").isNotNull())


def latest_fetch_per_path(fetch_log: DataFrame) -> DataFrame:
    """The fetch row of each saved path: latest ``fetched_at``, then greatest ``fetch_id``.

    Failed fetches (no saved path) are dropped.
    """
    rows = fetch_log.where(F.col("saved_path").isNotNull()).select(
        F.col("saved_path").alias("path"),
        "fetch_id",
        F.col("fetched_at").alias("fetch_fetched_at"),
        "mode",
        "http_status",
        "content_type",
        "metadata",
        F.col("encoding").alias("fetch_encoding"),
    )
    order = F.struct(F.col("fetch_fetched_at"), F.col("fetch_id"))
    return latest_per_key(rows, ["path"], order)


def file_hashes(landed: DataFrame) -> DataFrame:
    """Path, modification time, length and SHA-256 of each landed file."""
    return landed.select(
        "path", "modification_time", F.coalesce(F.octet_length("content").cast("long"), F.col("length")).alias("length"),
        F.sha2(F.col("content"), 256).alias("raw_sha256"),
    )


def manifest_with_lineage(hashed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The manifest plus ``raw_relpath``, ``version``, ``fetch_id`` and the fetch's forced codec.

    ``hashed`` has one row per file, as :func:`file_hashes` gives them.
    """
    joined = raw_scan(hashed).join(latest_fetch_per_path(fetch_log), "path", "left")
    return joined.select(
        "path",
        "source_name",
        "biz_date",
        "raw_filename",
        "raw_sha256",
        F.col("length").alias("raw_size_bytes"),
        F.coalesce(F.col("fetch_fetched_at"), F.col("modification_time")).alias("fetched_at"),
        "mode",
        "http_status",
        "content_type",
        "metadata",
        "raw_relpath",
        "version",
        "fetch_id",
        "fetch_encoding",
    )


def raw_manifest(landed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One row per landed file: hash and size of its bytes, path parts and fetch outcome.

    The hash is the lowercase hex SHA-256 of the undecoded content.  The fetch row is the
    latest one logged for the path; without one, ``fetched_at`` is the file's modification
    time and the fetch attributes are null.
    """
    return manifest_with_lineage(file_hashes(landed), fetch_log).select(
        "path",
        "source_name",
        "biz_date",
        "raw_filename",
        "raw_sha256",
        "raw_size_bytes",
        "fetched_at",
        "mode",
        "http_status",
        "content_type",
        "metadata",
    )
