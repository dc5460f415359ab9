"""Ingest: landed files → validated, lineage-stamped star tables.

One job covers every file and business day of a run at once:

1. lines     — the Arrow stage reads each file once: it decodes, unzips and splits it into
               CSV lines and passes on its hash and size (materialised in the shared
               checkpoint folder, as every later step reads them);
2. manifest  — path parts, hash, size and fetch outcome per file;
3. text rows — cells mapped to the feed's columns **by normalised header name**, so
               reordered or full-width headers still map;
4. gate      — normalisation rejects, schema drift, duplicate keys, nulls, ranges, gaps,
               then unknown areas and table constraints, first failure per file;
5. write     — areas and snapshots, then markets and assets, then facts (touched months
               only), checked against the declared constraints and published together.
               A dry run stops after the gate and writes nothing.

Re-running the same files rewrites the same rows, so a run is idempotent; recovery from
a failed or partial load is a re-run from the landed files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.functions import stable_id, ustrip
from denryu.operators.files import join_file_table
from denryu.operators.lookups import market_seed
from denryu.operators.merge import (
    apply_attributes,
    asset_attributes,
    generation_assets,
    intertie_assets,
    latest_attributes,
    trunk_assets,
    upsert_market,
)
from denryu.operators.quality import findings, schema_drift
from denryu.plans.audit import refuse_violations
from denryu.plans.load import FACT_BUILDERS, GatedFeed, gate_feed
from denryu.plans.star import SNAPSHOT_SCHEMA, Warehouse
from denryu.session import checkpoint
from denryu.sources.decode import file_lines, schema_signature
from denryu.sources.landing import manifest_with_lineage
from denryu.specs import AREAS, FEEDS, SOURCES

STATUS_SCHEMA = "source_name string, path string, biz_date date, status string, failed_rule string, row_count bigint"

# Text-table column → normalised header name, per feed.
SPOT_HEADERS = {
    "delivery_date": "受渡日",
    "slot_code": "時刻コード",
    "sell_bid_volume_kwh": "売り入札量(kWh)",
    "buy_bid_volume_kwh": "買い入札量(kWh)",
    "contracted_volume_kwh": "約定総量(kWh)",
    "system_price_jpy_per_kwh": "システムプライス(円/kWh)",
    **{f"area_price_{code}": f"エリアプライス{name}(円/kWh)" for _, code, name, _, market in AREAS if market},
    "sell_block_bid_volume_kwh": "売りブロック入札総量(kWh)",
    "sell_block_contract_volume_kwh": "売りブロック約定総量(kWh)",
    "buy_block_bid_volume_kwh": "買いブロック入札総量(kWh)",
    "buy_block_contract_volume_kwh": "買いブロック約定総量(kWh)",
}
INTRADAY_HEADERS = {
    "trade_date": "年月日",
    "slot_code": "時刻コード",
    "open_price_jpy_per_kwh": "始値(円/kWh)",
    "high_price_jpy_per_kwh": "高値(円/kWh)",
    "low_price_jpy_per_kwh": "安値(円/kWh)",
    "close_price_jpy_per_kwh": "終値(円/kWh)",
    "average_price_jpy_per_kwh": "平均(円/kWh)",
    "total_contracted_volume_kwh": "約定量合計(kWh)",
    "contract_count": "約定件数",
}
RESERVE_HEADERS = {
    "target_date": "対象年月日",
    "clock_label": "時刻",
    "block_no": "ブロックNo",
    "area_name": "エリア名",
    "block_demand_mw": "広域ブロック需要(MW)",
    "block_supply_mw": "広域ブロック供給力(MW)",
    "block_reserve_mw": "広域ブロック予備力(MW)",
    "block_reserve_rate_pct": "広域予備率(%)",
    "block_usage_rate_pct": "広域使用率(%)",
    "area_demand_mw": "エリア需要(MW)",
    "area_supply_mw": "エリア供給力(MW)",
    "area_reserve_mw": "エリア予備力(MW)",
}
INTERTIE_HEADERS = {
    "line_name": "連系線",
    "target_date": "対象日付",
    "clock_label": "対象時刻",
    "actual_flow_mw": "潮流実績",
}
TRUNK_HEADERS = {
    "target_date": "対象年月日",
    "area_name": "対象エリア",
    "voltage": "電圧",
    "line_name": "送電線名",
    "positive_direction": "潮流方向(正方向)",
}
GENERATION_HEADERS = {
    "plant_code": "発電所コード",
    "area_name": "エリア",
    "plant_name": "発電所名",
    "unit_name": "ユニット名",
    "source_type": "発電方式・燃種",
    "target_date": "対象日",
    "daily_total_kwh": "日量[kWh]",
    "updated_at": "更新日時",
}
FEED_HEADERS = {
    "jepx_spot": SPOT_HEADERS,
    "jepx_intraday": INTRADAY_HEADERS,
    "occto_reserve_ratio": RESERVE_HEADERS,
    "occto_intertie": INTERTIE_HEADERS,
    "occto_trunk": TRUNK_HEADERS,
    "occto_generation_unit": GENERATION_HEADERS,
}
SLOT_PATTERNS = {"occto_trunk": r"^\d{2}:\d{2}$", "occto_generation_unit": r"^\d{2}:\d{2}\[kWh\]$"}


def cell(name: str) -> Column:
    """The cell under a normalised header name, wherever it stands; null when absent."""
    return F.get(F.col("cells"), F.array_position(F.col("names"), F.lit(name)).cast("int") - 1)


def canonical_columns(lines: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Data lines with one column per mapped header, taken by name (column order may differ)."""
    return lines.where(F.col("row_no") >= 1).select(
        "path", "row_no", *[cell(header).alias(col) for col, header in mapping.items()]
    )


def feed_text_rows(lines: DataFrame, source_name: str) -> DataFrame:
    """Data lines of one feed shaped like its text table (``source_file`` = path)."""
    extra: list[Column] = []
    if source_name == "occto_reserve_ratio":
        extra = [F.col("member_name"), F.col("preamble")]
    elif source_name == "occto_trunk":
        extra = [
            F.slice("names", F.lit(6), F.size("names")).alias("slot_labels"),
            F.slice("cells", F.lit(6), F.size("cells")).alias("slot_values"),
        ]
    elif source_name == "occto_generation_unit":
        extra = [F.col("names").alias("slot_labels"), F.col("cells").alias("slot_values")]
    data = lines.where(F.col("row_no") >= 1)
    base = data.select(
        F.col("path").alias("source_file"),
        "row_no",
        *[cell(h).alias(c) for c, h in FEED_HEADERS[source_name].items()],
        *extra,
    )
    return base


@dataclass
class LandedFiles:
    """Landed files after one read: a manifest row per file, and their lines by ``feed``."""

    manifest: DataFrame
    lines: DataFrame

    def of(self, source_name: str) -> tuple[DataFrame, DataFrame]:
        return self.manifest.where(F.col("source_name") == source_name), self.lines.where(F.col("feed") == source_name)


def source_of(path: str) -> Column:
    """The source that a landed path names."""
    return F.regexp_extract(path, r"^/landing/([^/]+)/", 1)


def snapshot_rows(manifest: DataFrame, lines: DataFrame, accepted: DataFrame, fetch_log: DataFrame, *,
                  require_fetch: bool = False) -> DataFrame:
    """Snapshot rows of accepted files, folded over their fetch rows in fetch order.

    Same key again: fetch time, headers, signature, status and content type take the new
    values; metadata is merged with new keys winning; mode and encoding keep the first.
    Parser metadata (ZIP member, update line) beats collector metadata.  With
    ``require_fetch`` only what the fetch log tells counts: files without a fetch row are
    left out, the encoding is that of the first fetch and parsing adds no metadata.
    """
    heads = schema_signature(lines)
    parse_meta = (
        lines.where(F.col("member_name").isNotNull())
        .groupBy("path")
        .agg(F.first("member_name").alias("zip_member"), F.first("preamble").alias("preamble"))
        .select(
            "path",
            F.create_map(
                F.lit("zip_member"), F.col("zip_member"),
                F.lit("update_line"), ustrip(F.replace("preamble", F.lit('"'), F.lit(""))),
            ).alias("parse_meta"),
        )
    )
    enc = lines.groupBy("path").agg(F.first("encoding", ignorenulls=True).alias("encoding"))
    fetch_rows = fetch_log.where(F.col("saved_path").isNotNull()).select(
        F.col("saved_path").alias("path"), "fetch_id", "mode", "fetched_at", "http_status", "content_type", "metadata",
        F.col("encoding").alias("fetch_encoding"),
    )
    files = (
        manifest.join(accepted, "path", "left_semi")
        .select("path", "source_name", "biz_date", "raw_sha256", "raw_relpath", "raw_filename", "raw_size_bytes",
                F.col("fetched_at").alias("manifest_fetched_at"))
    )
    per_fetch = files.join(fetch_rows, "path", "inner" if require_fetch else "left")
    order = F.struct(F.coalesce(F.col("fetched_at"), F.col("manifest_fetched_at")), F.col("fetch_id"))
    key = ["source_name", "biz_date", "raw_sha256", "raw_relpath"]
    folded = per_fetch.groupBy(*key).agg(
        F.first("path").alias("path"),
        F.first("raw_filename").alias("raw_filename"),
        F.first("raw_size_bytes").alias("raw_size_bytes"),
        F.min_by("mode", order).alias("mode"),
        F.min_by("fetch_encoding", order).alias("fetch_encoding"),
        F.max_by(F.coalesce(F.col("fetched_at"), F.col("manifest_fetched_at")), order).alias("fetched_at"),
        F.max_by("http_status", order).alias("http_status"),
        F.max_by("content_type", order).alias("content_type"),
    )
    meta = (
        per_fetch.where(F.col("metadata").isNotNull())
        .select(*key, "fetched_at", "fetch_id", F.explode("metadata").alias("mkey", "mvalue"))
        .groupBy(*key, "mkey")
        .agg(F.max_by("mvalue", F.struct("fetched_at", "fetch_id")).alias("mvalue"))
        .groupBy(*key)
        .agg(F.map_from_entries(F.collect_list(F.struct("mkey", "mvalue"))).alias("fetch_meta"))
    )
    empty = F.create_map().cast("map<string,string>")
    out = folded.join(meta, key, "left").join(heads, "path", "left")
    if require_fetch:
        out = out.withColumns({"encoding": F.col("fetch_encoding"), "parse_meta": empty})
    else:
        out = out.join(parse_meta, "path", "left").join(enc, "path", "left")
    fetch_meta = F.coalesce(F.col("fetch_meta"), empty)
    parser = F.coalesce(F.col("parse_meta"), empty)
    merged_meta = F.map_concat(
        F.map_filter(fetch_meta, lambda k, v: ~F.array_contains(F.map_keys(parser), k)), parser
    )
    return out.select(
        stable_id("source_name", "biz_date", "raw_sha256", "raw_relpath").alias("snapshot_id"),
        "source_name", "biz_date", "raw_sha256", "raw_relpath", "raw_filename", "raw_size_bytes", "mode",
        "encoding", "fetched_at", "http_status", "content_type", "observed_columns", "schema_signature",
        merged_meta.alias("metadata"),
        "path",
    )


def merge_snapshots(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert snapshot rows by key: refresh fetch fields, merge metadata, keep mode/encoding."""
    key = ["source_name", "biz_date", "raw_sha256", "raw_relpath"]
    s = stored.alias("s")
    n = incoming.alias("n")
    joined = s.join(n, [F.col(f"s.{k}") == F.col(f"n.{k}") for k in key], "full_outer")
    new = F.col("n.snapshot_id").isNotNull()
    old = F.col("s.snapshot_id").isNotNull()
    empty = F.create_map().cast("map<string,string>")
    new_meta = F.coalesce(F.col("n.metadata"), empty)
    old_meta = F.coalesce(F.col("s.metadata"), empty)
    meta = F.map_concat(F.map_filter(old_meta, lambda k, v: ~F.array_contains(F.map_keys(new_meta), k)), new_meta)

    def pick(c: str, refresh: bool) -> Column:
        if refresh:
            return F.when(new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        return F.when(old, F.col(f"s.{c}")).otherwise(F.col(f"n.{c}")).alias(c)

    return joined.select(
        pick("snapshot_id", False),
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"n.{k}")).alias(k) for k in key],
        pick("raw_filename", False),
        pick("raw_size_bytes", False),
        pick("mode", False),
        pick("encoding", False),
        pick("fetched_at", True),
        pick("http_status", True),
        pick("content_type", True),
        pick("observed_columns", True),
        pick("schema_signature", True),
        F.when(new & old, meta).when(new, F.col("n.metadata")).otherwise(F.col("s.metadata")).alias("metadata"),
    )


# Asset type of each feed that describes assets, and its asset rows.
ASSET_ROWS = {
    "occto_intertie": ("intertie", lambda rows: intertie_assets(rows, "asset_code")),
    "occto_trunk": ("trunk_line", trunk_assets),
    "occto_generation_unit": ("generation_unit", generation_assets),
}


def read_landed(landed: DataFrame, fetch_log: DataFrame) -> LandedFiles:
    """Read the bytes of all landed files once: their lines, and the manifest with each file's hash and fetch."""
    lines = checkpoint(file_lines(landed).withColumn("feed", source_of("path")), by="feed")
    hashed = lines.where("raw_sha256 is not null").select("path", "modification_time", "length", "raw_sha256")
    return LandedFiles(checkpoint(manifest_with_lineage(hashed, fetch_log)), lines)


def gate_landed(files: LandedFiles, source_name: str, *, load_rules: bool = True) -> GatedFeed:
    """Check every landed file of one feed, headers included.  A file that can't be read to its end is rejected."""
    spec = FEEDS[source_name]
    manifest, lines = files.of(source_name)
    heads = schema_signature(lines).withColumn("source_name", F.lit(source_name))
    drift = schema_drift(heads, {source_name: spec.expected_columns}, dict(SLOT_PATTERNS))
    read = lines.groupBy("path").agg(
        F.max(F.col("row_no") >= 1).alias("has_rows"), (F.max(F.col("error").isNotNull()) | (F.count_if(F.col("row_no") == 0) == 0)).alias("unreadable")
    )
    read = checkpoint(manifest.select("path", "biz_date", "fetched_at").join(read, "path", "left").withColumnRenamed("path", "source_file"))
    named = read.select("source_file", "biz_date", "fetched_at", F.coalesce("has_rows", F.lit(False)).alias("has_rows"))
    text = join_file_table(feed_text_rows(lines, source_name), named.drop("has_rows"), "inner")
    extra = [findings("reject", read.where("coalesce(unreadable, true)")), findings("schema", drift, "path")]
    return gate_feed(text, spec, extra_findings=extra, files=named, load_rules=load_rules)


def write_feed(warehouse: Warehouse, gated: GatedFeed, snapshots: DataFrame, clock: Column, ordered: bool) -> None:
    """Merge the passing rows of one feed: market or assets first, then facts with their ids.

    ``snapshots`` has the ``snapshot_id`` of each ``source_file``.
    """
    spec, market = gated.spec, gated.spec.source_name in ("jepx_spot", "jepx_intraday")
    if market:
        seed = market_seed(warehouse.spark).where(F.col("market_code") == spec.source_name)
        warehouse.overwrite("dim_market", upsert_market(warehouse.read("dim_market"), seed))
    if gated.files.where("status = 'pass'").isEmpty():
        return
    facts = FACT_BUILDERS[spec.source_name](gated.passing).join(snapshots, "source_file", "left")
    if market:
        facts = facts.join(F.broadcast(warehouse.read("dim_market").select("market_code", "market_id")), "market_code", "left")
    elif spec.source_name in ASSET_ROWS:
        asset_type, rows_of = ASSET_ROWS[spec.source_name]
        incoming = checkpoint(asset_attributes(rows_of(gated.passing)))
        known = checkpoint(latest_attributes(warehouse.read("asset_attribute").unionByName(incoming)))
        warehouse.overwrite("asset_attribute", known)
        seen = known.join(incoming.select("asset_type", "asset_code").distinct(), ["asset_type", "asset_code"], "left_semi")
        warehouse.overwrite("dim_asset", apply_attributes(warehouse.read("dim_asset"), seen, clock))
        ids = warehouse.read("dim_asset").where(F.col("asset_type") == asset_type).select("asset_code", "asset_id")
        facts = facts.join(ids, "asset_code", "left")
    warehouse.merge_facts(spec.fact_table, facts, ordered=ordered)


def ingest_feed(warehouse: Warehouse, landed: DataFrame, fetch_log: DataFrame, source_name: str, *,
                clock: Column | None = None, dry_run: bool = False, ordered_merge: bool = False) -> DataFrame:
    """Ingest every landed file of one feed (all business days in one job); one status row per file."""
    return ingest_sources(warehouse, landed, fetch_log, (source_name,), clock=clock, dry_run=dry_run, ordered_merge=ordered_merge)


def ingest_result(warehouse: Warehouse, source_name: str) -> DataFrame:
    """The stored fact table of a feed with the winning file named by ``raw_relpath``."""
    spec = FEEDS[source_name]
    facts = warehouse.read(spec.fact_table)
    relpath = F.regexp_extract(F.col("source_file"), r"^/landing/(.*)$", 1).alias("raw_relpath")
    cols = {
        "jepx_spot": [
            "market_ts_jst", "area_name", "system_price_jpy_per_kwh", "area_price_jpy_per_kwh",
            "sell_bid_volume_kwh", "buy_bid_volume_kwh", "contracted_volume_kwh", "sell_block_bid_volume_kwh",
            "sell_block_contract_volume_kwh", "buy_block_bid_volume_kwh", "buy_block_contract_volume_kwh",
        ],
        "jepx_intraday": [
            "market_ts_jst", "open_price_jpy_per_kwh", "high_price_jpy_per_kwh", "low_price_jpy_per_kwh",
            "close_price_jpy_per_kwh", "average_price_jpy_per_kwh", "total_contracted_volume_kwh", "contract_count",
        ],
        "occto_reserve_ratio": [
            "market_ts_jst", "area_name", "block_no", "block_demand_mw", "block_supply_mw", "block_reserve_mw",
            "block_reserve_rate_pct", "block_usage_rate_pct", "area_demand_mw", "area_supply_mw", "area_reserve_mw",
        ],
        "occto_intertie": ["market_ts_jst", "asset_code", "actual_flow_mw"],
        "occto_trunk": ["market_ts_jst", "asset_code", F.col("area_id"), "flow_mw"],
        "occto_generation_unit": [
            "market_ts_jst", "asset_code", F.col("area_id"), "generation_kwh", "daily_total_kwh", "updated_at_jst",
        ],
    }[source_name]
    out = facts.select(*cols, relpath)
    if "area_id" in out.columns:
        from denryu.operators.lookups import area_name_of

        out = out.withColumn("area_name", area_name_of(F.col("area_id")))
        order = [c if isinstance(c, str) else "area_name" for c in cols]
        out = out.select(*order, "raw_relpath")
    return out


def ingest_sources(warehouse: Warehouse, landed: DataFrame, fetch_log: DataFrame, sources: tuple[str, ...] = SOURCES,
                   *, clock: Column | None = None, dry_run: bool = False, ordered_merge: bool = False) -> DataFrame:
    """Ingest several feeds in one batch; one status row per file of all of them (``STATUS_SCHEMA``).

    Dimensions and snapshots are written before facts.  All tables change together at the end, or none does: rows that
    break a declared constraint refuse the whole write with :class:`denryu.plans.audit.RefusedWrite`.
    """
    clock = clock if clock is not None else F.current_timestamp()
    files = read_landed(landed.where(source_of("path").isin(*sources)), fetch_log)
    gated = [gate_landed(files, s) for s in sources]
    status = reduce(DataFrame.unionByName, [g.files for g in gated]).select(
        "source_name", F.col("source_file").alias("path"), "biz_date",
        F.when(F.col("status") == "pass", "skipped" if dry_run else "loaded").otherwise("failed").alias("status"), "failed_rule", "row_count",
    )
    status = checkpoint(status)
    if dry_run:
        return status
    with warehouse.batch():
        warehouse.init_tables()
        snaps = checkpoint(snapshot_rows(files.manifest, files.lines, status.where("status = 'loaded'").select("path"), fetch_log))
        warehouse.overwrite("source_snapshot", merge_snapshots(warehouse.read("source_snapshot"), snaps.drop("path")))
        for g in gated:
            write_feed(warehouse, g, snaps.select(F.col("path").alias("source_file"), "snapshot_id"), clock, ordered_merge)
        refuse_violations(warehouse)
    return status


def ingest_batch(warehouse: Warehouse, landed: DataFrame, fetch_log: DataFrame, days: DataFrame,
                 sources: tuple[str, ...] = SOURCES, *, dry_run: bool = False,
                 clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest the selected feeds over a run's business days.

    Returns one status row per file, and the planned source-days that have no file.

    ``days`` has one ``biz_date`` per run day (see :func:`denryu.plans.runs.date_spine`).
    Files count when their path names a selected source and a run day.
    Dimensions are written first, then snapshots and assets, then facts; a dry run writes
    nothing and reports passing files as ``skipped``.
    """
    from denryu.plans.runs import delivery_check, delivery_plan
    from denryu.sources.landing import raw_scan

    src = source_of("path")
    day = F.try_to_date(F.regexp_extract(F.col("path"), r"^/landing/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    run_days = days.select("biz_date").distinct()
    selected = (
        landed.where(src.isin(*sources))
        .withColumn("_day", day)
        .join(F.broadcast(run_days.withColumnRenamed("biz_date", "_day")), "_day", "left_semi")
        .drop("_day")
    )
    status = ingest_sources(warehouse, selected, fetch_log, sources, clock=clock, dry_run=dry_run)
    status = checkpoint(status)
    pairs = run_days.select("biz_date", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source_name"))
    plan = delivery_plan(pairs)
    scanned = raw_scan(selected.drop("content"))
    missing = delivery_check(plan, scanned, status.select("path", "row_count")).where(F.col("reason") == "missing")
    return status, checkpoint(missing.select("source_name", "biz_date").distinct())
