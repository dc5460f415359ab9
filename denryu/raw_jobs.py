"""Jobs over the landed files and the fetch log: read, decode, check and ingest.

Like :mod:`denryu.jobs`, each job takes ``(spark, folder)``.  Jobs that store tables write
a fresh warehouse below the shared folder and return the stored result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.jobs import stored_assets, text_gate
from denryu.operators.quality import schema_drift as drift_check
from denryu.plans import ingest as I
from denryu.plans import load as L
from denryu.plans.star import Warehouse
from denryu.session import checkpoint, new_run_dir, read_table
from denryu.sources import decode as D
from denryu.sources import landing as LZ
from denryu.specs import FEEDS, SOURCES


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_log")


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landing zone as a table of files with source, business day, version and name."""
    return LZ.raw_scan(landed(spark, folder).drop("content")).select(
        "path", "source_name", "biz_date", "version", "raw_filename", "raw_relpath", "length", "modification_time"
    )


def raw_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash, size, name, fetch time and fetch outcome of every landed file."""
    return LZ.raw_manifest(landed(spark, folder), fetch_log(spark, folder))


def decode_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed CSV decoded to text with the codec used."""
    return D.decode_files(landed(spark, folder))


def zip_member_select(spark: SparkSession, folder: str) -> DataFrame:
    """Each reserve ZIP's block member, or an error when it has none."""
    return D.zip_member_select(landed(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return D.csv_lines(landed(spark, folder))


def csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header and cell arrays per data line of every landed CSV and reserve member."""
    return D.csv_rows(_lines(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised header name per file and position."""
    return D.header_names(_lines(spark, folder))


def schema_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised header list and its SHA-256 fingerprint per file."""
    return D.schema_signature(_lines(spark, folder))


def _expected() -> tuple[dict[str, tuple[str, ...]], dict[str, str]]:
    expected = {s: FEEDS[s].expected_columns for s in SOURCES}
    return expected, dict(I.SLOT_PATTERNS)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unexpected header names of every landed file against its feed."""
    heads = D.schema_signature(_lines(spark, folder)).select(
        "path", F.regexp_extract("path", r"^/landing/([^/]+)/", 1).alias("source_name"), "observed_columns"
    )
    expected, patterns = _expected()
    return drift_check(heads.where(F.col("source_name").isin(*SOURCES)), expected, patterns)


def canonical_project(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday files' cells mapped to canonical names by header, whatever the column order."""
    files = landed(spark, folder).where(F.col("path").rlike(r"^/landing/jepx_intraday/"))
    lines = D.csv_lines(files)
    mapping = {
        "trade_date": "年月日",
        "slot_code": "時刻コード",
        "open": "始値(円/kWh)",
        "high": "高値(円/kWh)",
        "low": "安値(円/kWh)",
        "close": "終値(円/kWh)",
        "average": "平均(円/kWh)",
        "volume": "約定量合計(kWh)",
        "contract_count": "約定件数",
    }
    return I.canonical_columns(lines, mapping)


# ---------------------------------------------------------------- gate


def _gates(spark: SparkSession, folder: str) -> list[L.GatedFeed]:
    """Every feed's gate over its text rows and over its landed files."""
    files = I.read_landed(landed(spark, folder), fetch_log(spark, folder))
    return [*text_gate(spark, folder), *(I.gate_landed(files, s, load_rules=False) for s in SOURCES)]


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail for every file, with the first rule that it breaks."""
    return reduce(DataFrame.unionByName, [g.status for g in _gates(spark, folder)])


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the failing files with rule and normalised row count, and load the facts of all others."""
    run = new_run_dir(spark, "quarantine")
    gates = _gates(spark, folder)
    for source_name in SOURCES:
        rows = reduce(DataFrame.unionByName, [g.passing for g in gates if g.spec.source_name == source_name])
        L.store_by_month(L.FACT_BUILDERS[source_name](rows), f"{run}/{FEEDS[source_name].fact_table}")
    failed = [g.files.where("status = 'fail'").select("source_name", "source_file", "failed_rule", "row_count") for g in gates]
    reduce(DataFrame.unionByName, failed).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


# ---------------------------------------------------------------- ingest


def _ingest_one(spark: SparkSession, folder: str, source_name: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, f"ingest-{source_name}"))
    wh.init_tables(stored_assets(spark, folder))
    I.ingest_feed(wh, landed(spark, folder), fetch_log(spark, folder), source_name)
    return I.ingest_result(wh, source_name)


def ingest_spot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed day-ahead files → validated spot facts (stored), winning file named."""
    return _ingest_one(spark, folder, "jepx_spot")


def ingest_intraday_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed intraday files → validated intraday facts (stored)."""
    return _ingest_one(spark, folder, "jepx_intraday")


def ingest_reserve_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reserve ZIP archives → validated reserve facts (stored)."""
    return _ingest_one(spark, folder, "occto_reserve_ratio")


def ingest_intertie_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed intertie files → validated flow facts and intertie assets (stored)."""
    return _ingest_one(spark, folder, "occto_intertie")


def ingest_trunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trunk files → validated flow facts and trunk-line assets (stored)."""
    return _ingest_one(spark, folder, "occto_trunk")


def ingest_generation_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed generation files → validated unit facts and unit assets (stored)."""
    return _ingest_one(spark, folder, "occto_generation_unit")


def init_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the star tables in a fresh warehouse (stored assets kept) and seed the areas."""
    wh = Warehouse(spark, new_run_dir(spark, "star"))
    return wh.init_tables(read_table(spark, folder, "asset_dim"))


def rebuild_star_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every stored table from the landed files; one status row per file."""
    wh = Warehouse(spark, new_run_dir(spark, "rebuild"))
    wh.init_tables(stored_assets(spark, folder))
    status = I.ingest_sources(wh, landed(spark, folder), fetch_log(spark, folder))
    return checkpoint(status)


def delivery_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Files due per source and business day of the fetch log."""
    from denryu.plans.runs import delivery_plan as plan

    return plan(fetch_log(spark, folder).select("source_name", "biz_date"))


def normalized_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised row count per landed file of every feed (no writes)."""
    warehouse = Warehouse(spark, new_run_dir(spark, "gate"))
    return I.ingest_sources(warehouse, landed(spark, folder), fetch_log(spark, folder), dry_run=True).select("path", "row_count")


def delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Planned source-days without files, empty landed files and files yielding no rows."""
    from denryu.plans.runs import delivery_check as check
    from denryu.plans.runs import delivery_plan as plan

    p = plan(fetch_log(spark, folder).select("source_name", "biz_date"))
    scanned = LZ.raw_scan(landed(spark, folder).drop("content"))
    return check(p, scanned, normalized_row_counts(spark, folder))


def upsert_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store one snapshot per raw file version, folded over every fetch of it in fetch order."""
    fl = fetch_log(spark, folder)
    files = I.read_landed(landed(spark, folder), fl)
    fetched = fl.where(F.col("saved_path").isNotNull()).select(F.col("saved_path").alias("path")).distinct()
    snaps = I.snapshot_rows(files.manifest, files.lines, fetched, fl, require_fetch=True)
    path = f"{new_run_dir(spark, 'snapshots')}/source_snapshot"
    I.merge_snapshots(spark.createDataFrame([], I.SNAPSHOT_SCHEMA), snaps.drop("path")).write.parquet(path)
    return spark.read.parquet(path)


def _ingested(spark: SparkSession, folder: str, name: str, sources: tuple[str, ...] = SOURCES) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, name))
    wh.init_tables(stored_assets(spark, folder))
    checkpoint(I.ingest_sources(wh, landed(spark, folder), fetch_log(spark, folder), sources))
    return wh


def lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts without a snapshot, and snapshots whose landed file is gone or changed."""
    from denryu.plans.audit import lineage_audit as audit

    wh = _ingested(spark, folder, "audit")
    return audit(wh, LZ.raw_manifest(landed(spark, folder), fetch_log(spark, folder)).join(
        LZ.raw_scan(landed(spark, folder).drop("content")).select("path", "raw_relpath"), "path"))


def reserve_lineage(spark: SparkSession, folder: str, area: str = "東京") -> DataFrame:
    """The newest 96 reserve rates of one area with the hash and path of the file behind each."""
    from denryu.plans.queries import reserve_lineage as lineage

    wh = _ingested(spark, folder, "reserve-lineage", ("occto_reserve_ratio",))
    return lineage(wh.read("fact_reserve_ratio_30m"), wh.read("dim_area"), wh.read("source_snapshot"), area)
