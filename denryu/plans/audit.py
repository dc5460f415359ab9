"""Audits of the stored tables: lineage, declared constraints and retention."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.plans.star import FACT_MERGE_KEYS, FACT_SCHEMAS, Warehouse
from denryu.session import checkpoint
from denryu.specs import FACT_TABLES, RETENTION_DAYS

AUDIT_SCHEMA = "table_name string, reason string, cases bigint"
CONSTRAINT_SCHEMA = "table_name string, rule string, violations bigint"
_LINEAGE = ["snapshot_id", "source_file", "fetched_at"]
#: Columns of stored facts that may not be null.  Ids are null where a fact refers to nothing stored.
REQUIRED = {
    "fact_spot_30m": ["market_ts_jst", "market_code", "market_id", "area_id", "area_name", *_LINEAGE],
    "fact_intraday_30m": ["market_ts_jst", "market_code", "market_id", "contract_count", *_LINEAGE],
    "fact_reserve_ratio_30m": ["market_ts_jst", "area_id", "area_name", "block_no", *_LINEAGE],
    "fact_intertie_flow_5m": ["market_ts_jst", "asset_code", "asset_id", "actual_flow_mw", *_LINEAGE],
    "fact_trunk_flow_30m": ["market_ts_jst", "asset_code", "asset_id", "area_id", "flow_mw", *_LINEAGE],
    "fact_generation_unit_30m": ["market_ts_jst", "asset_code", "asset_id", "area_id", *_LINEAGE],
}


class RefusedWrite(ValueError):
    """Rows bound for the stored tables break declared constraints."""


def lineage_audit(warehouse: Warehouse, manifest: DataFrame) -> DataFrame:
    """Facts whose snapshot is missing, and snapshots whose landed file is gone or changed.

    ``manifest`` is the landed files as they are now (``raw_relpath``, ``raw_sha256``).
    One row per table and reason with at least one case.
    """
    spark = warehouse.spark
    snaps = warehouse.read("source_snapshot").select("snapshot_id", "raw_relpath", "raw_sha256")
    parts: list[DataFrame] = []
    for table in FACT_TABLES:
        facts = warehouse.read(table).select("snapshot_id")
        orphans = facts.join(snaps.select("snapshot_id"), "snapshot_id", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("cases")).select(
            F.lit(table).alias("table_name"), F.lit("no_snapshot").alias("reason"), "cases"))
    now = manifest.select("raw_relpath", F.col("raw_sha256").alias("landed_sha256"))
    joined = snaps.join(now, "raw_relpath", "left")
    parts.append(joined.agg(
        F.count_if(F.col("landed_sha256").isNull()).alias("cases")
    ).select(F.lit("source_snapshot").alias("table_name"), F.lit("no_file").alias("reason"), "cases"))
    parts.append(joined.agg(
        F.count_if(F.col("landed_sha256").isNotNull() & (F.col("landed_sha256") != F.col("raw_sha256"))).alias("cases")
    ).select(F.lit("source_snapshot").alias("table_name"), F.lit("hash_mismatch").alias("reason"), "cases"))
    out = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], AUDIT_SCHEMA))
    return out.where(F.col("cases") > 0)


def _rule(table: str, rule: str, df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _dup_rule(table: str, rule: str, df: DataFrame, key: list[str]) -> DataFrame:
    dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def table_constraints(facts: dict[str, DataFrame], keys: dict[str, list[str]], not_null: dict[str, list[str]],
                      areas: DataFrame, assets: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Rows bound for the stored tables checked against the declared constraints.

    Per fact table: required columns not null, key unique, area and asset references
    present in their dimensions.  Snapshots: mode is now, daily or backfill; raw size
    ≥ 0.  Assets: (type, code) and id unique.  One row per table and rule with
    violations; a caller refuses the write when any row comes back.
    """
    spark = areas.sparkSession
    parts: list[DataFrame] = []
    area_ids = areas.select("area_id").distinct()
    for table, df in facts.items():
        cols = [c for c in not_null.get(table, []) if c in df.columns]
        if cols:
            parts.append(_rule(table, "not_null", df, reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])))
        parts.append(_dup_rule(table, "unique", df, keys[table]))
        if "area_id" in df.columns:
            missing = df.where(F.col("area_id").isNotNull()).join(F.broadcast(area_ids), "area_id", "left_anti")
            parts.append(_rule(table, "area_reference", missing, F.lit(True)))
        if "asset_code" in df.columns and "asset_type" in df.columns:
            ref = assets.select("asset_type", "asset_code").distinct()
            missing = df.where(F.col("asset_code").isNotNull()).join(ref, ["asset_type", "asset_code"], "left_anti")
            parts.append(_rule(table, "asset_reference", missing, F.lit(True)))
    if snapshots is not None:
        parts.append(_rule("source_snapshot", "mode", snapshots,
                           ~F.coalesce(F.col("mode").isin("now", "daily", "backfill"), F.lit(False))))
        parts.append(_rule("source_snapshot", "raw_size", snapshots, F.col("raw_size_bytes") < 0))
    parts.append(_dup_rule("dim_asset", "unique", assets, ["asset_type", "asset_code"]))
    parts.append(_dup_rule("dim_asset", "unique_id", assets, ["asset_id"]))
    out = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], CONSTRAINT_SCHEMA))
    return out.where(F.col("violations") > 0)


def refuse_violations(warehouse: Warehouse) -> None:
    """Raise :class:`RefusedWrite` if the facts or dimensions of the running batch break a constraint.

    Called before a batch ends, so that a refused one changes no table.
    """
    snapshots = warehouse.read("source_snapshot").where("mode is not null")  # a file without a fetch row has none
    found = table_constraints(warehouse.incoming, FACT_MERGE_KEYS, REQUIRED, warehouse.read("dim_area"), warehouse.read("dim_asset"), snapshots).collect()
    if found:
        raise RefusedWrite("; ".join(f"{r.table_name}: {r.violations} rows break {r.rule}" for r in found))


def apply_retention(warehouse: Warehouse, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Drop facts older than the window, and the snapshots that only they needed.

    A fact stays when ``market_ts_jst`` ≥ midnight of ``as_of - days``; a snapshot stays
    while a kept fact names it or its business day is inside the window, so snapshots
    never go before their facts.  Months before the cutoff are dropped without reading their
    values.  Returns kept and dropped counts per table.
    """
    first = as_of - dt.timedelta(days=days)
    with warehouse.batch():
        dropped = {table: warehouse.drop_before(table, f"{first} 00:00:00") for table in FACT_SCHEMAS}
        referenced = reduce(DataFrame.unionByName, [warehouse.read(t).select("snapshot_id").distinct() for t in FACT_SCHEMAS]).distinct()
        stored = warehouse.read("source_snapshot")
        old = stored.where(F.col("biz_date") < F.lit(first))
        unused = checkpoint(old.join(referenced, "snapshot_id", "left_anti").select("snapshot_id"))
        dropped["source_snapshot"] = unused.count()
        if dropped["source_snapshot"]:
            warehouse.overwrite("source_snapshot", stored.join(unused, "snapshot_id", "left_anti"))
        counts = [(table, warehouse.read(table).count(), n) for table, n in dropped.items()]
    return warehouse.spark.createDataFrame(counts, "table_name string, kept bigint, dropped bigint")
