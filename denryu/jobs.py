"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder`` (one
Parquet table per name: the landed files, the fetch log, one text table per feed and the
stored asset dimension) and returns the result as a lazy DataFrame.  Jobs that store
tables write them below the session's shared folder (``spark.checkpoint.dir``), one new
folder per run, and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from hashlib import md5
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.functions import (
    clean_numeric,
    clock_label_ts,
    composite_code,
    lenient_datetime,
    slot_code_ts,
    to_int_checked,
    ustrip,
)
from denryu.operators import merge as M
from denryu.operators import quality as Q
from denryu.operators.lookups import area_id_of, area_seed, intertie_from, intertie_to, market_seed
from denryu.operators.normalize import (
    FILE_COLS,
    GENERATION_SLOT,
    NORMALIZERS,
    TRUNK_SLOT,
    biz_day_text,
    slot_cells,
)
from denryu.plans import audit
from denryu.plans import load as L
from denryu.plans import queries as QY
from denryu.plans.refresh import refresh_from_text
from denryu.plans.star import FACT_MERGE_KEYS, PublishConflict, Warehouse
from denryu.session import checkpoint, new_run_dir, read_table, shared_dir
from denryu.sources import export
from denryu.specs import DEFAULT_LIMIT, FEEDS, MARKET_AREAS, RETENTION_DAYS, SOURCES

TEXT_TABLES = {
    "jepx_spot": "spot_text",
    "jepx_intraday": "intraday_text",
    "occto_reserve_ratio": "reserve_text",
    "occto_intertie": "intertie_text",
    "occto_trunk": "trunk_text",
    "occto_generation_unit": "generation_text",
}

NORMALIZED_COLUMNS = {
    "jepx_spot": [
        "source_file", "row_no", "market_ts_jst", "area_name", "system_price_jpy_per_kwh", "area_price_jpy_per_kwh",
        "sell_bid_volume_kwh", "buy_bid_volume_kwh", "contracted_volume_kwh", "sell_block_bid_volume_kwh",
        "sell_block_contract_volume_kwh", "buy_block_bid_volume_kwh", "buy_block_contract_volume_kwh",
    ],
    "jepx_intraday": [
        "source_file", "row_no", "market_ts_jst", "open_price_jpy_per_kwh", "high_price_jpy_per_kwh",
        "low_price_jpy_per_kwh", "close_price_jpy_per_kwh", "average_price_jpy_per_kwh",
        "total_contracted_volume_kwh", "contract_count",
    ],
    "occto_reserve_ratio": [
        "source_file", "row_no", "market_ts_jst", "area_name", "block_no", "block_demand_mw", "block_supply_mw",
        "block_reserve_mw", "block_reserve_rate_pct", "block_usage_rate_pct", "area_demand_mw", "area_supply_mw",
        "area_reserve_mw",
    ],
    "occto_intertie": [
        "source_file", "row_no", "market_ts_jst", "asset_code", "asset_name", "source_area_name", "target_area_name",
        "actual_flow_mw",
    ],
    "occto_trunk": [
        "source_file", "row_no", "market_ts_jst", "area_name", "asset_code", "asset_name", "voltage_kv",
        "positive_direction_label", "flow_mw",
    ],
    "occto_generation_unit": [
        "source_file", "row_no", "market_ts_jst", "area_name", "asset_code", "asset_name", "plant_code",
        "plant_name", "unit_name", "source_type", "generation_kwh", "daily_total_kwh", "updated_at_jst",
    ],
}


def text_table(spark: SparkSession, folder: str, source_name: str) -> DataFrame:
    """The text rows of one feed."""
    return read_table(spark, folder, TEXT_TABLES[source_name])


# ---------------------------------------------------------------- normalisation


def _normalized(spark: SparkSession, folder: str, source_name: str) -> DataFrame:
    rows = NORMALIZERS[source_name](text_table(spark, folder, source_name)).rows
    return rows.select(*NORMALIZED_COLUMNS[source_name])


def normalize_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead lines → one row per slot and market area of the file's business day."""
    return _normalized(spark, folder, "jepx_spot")


def normalize_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday lines → one OHLC row per slot of the file's business day."""
    return _normalized(spark, folder, "jepx_intraday")


def normalize_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve block lines → one row per half-hour and area."""
    return _normalized(spark, folder, "occto_reserve_ratio")


def normalize_intertie(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute intertie lines → timestamped signed flows with end areas."""
    return _normalized(spark, folder, "occto_intertie")


def normalize_trunk(spark: SparkSession, folder: str) -> DataFrame:
    """Wide trunk-line rows → one flow row per line and half-hour."""
    return _normalized(spark, folder, "occto_trunk")


def normalize_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Wide unit-generation rows → one row per unit and half-hour label."""
    return _normalized(spark, folder, "occto_generation_unit")


def normalize_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Files every feed's normalisation rejected, with the reason."""
    parts = [NORMALIZERS[s](text_table(spark, folder, s)).rejects for s in SOURCES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- column steps


def clean_numeric_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Intertie flow text cleaned to doubles (commas, white space and junk handled)."""
    t = text_table(spark, folder, "occto_intertie")
    return t.select("source_file", "row_no", clean_numeric("actual_flow_mw").alias("actual_flow_mw"))


def filter_biz_date(spark: SparkSession, folder: str) -> DataFrame:
    """Market lines of each file's business day; files with none flagged once."""
    parts = []
    for table, date_col in (("spot_text", "delivery_date"), ("intraday_text", "trade_date")):
        t = read_table(spark, folder, table)
        keep = F.col(date_col) == biz_day_text("biz_date")
        kept = t.where(keep).select(
            F.lit(table).alias("source_table"), "source_file", "row_no", F.lit(False).alias("no_match")
        )
        none = (
            t.groupBy("source_file")
            .agg(F.max(F.coalesce(keep, F.lit(False)).cast("int")).alias("_k"))
            .where(F.col("_k") == 0)
            .select(
                F.lit(table).alias("source_table"),
                "source_file",
                F.lit(None).cast("int").alias("row_no"),
                F.lit(True).alias("no_match"),
            )
        )
        parts += [kept, none]
    return reduce(DataFrame.unionByName, parts)


def slot_code_times(spark: SparkSession, folder: str) -> DataFrame:
    """Slot start times of the day-ahead lines (code 1 = 00:00)."""
    t = text_table(spark, folder, "jepx_spot")
    ts, err = slot_code_ts("delivery_date", "slot_code")
    return t.select("source_file", "row_no", ts.alias("market_ts_jst"), err.alias("error"))


def clock_label_times(spark: SparkSession, folder: str) -> DataFrame:
    """Intertie date + HH:MM labels as timestamps (24:00 = next midnight)."""
    t = text_table(spark, folder, "occto_intertie")
    ts, err = clock_label_ts("target_date", "clock_label")
    return t.select("source_file", "row_no", ts.alias("market_ts_jst"), err.alias("error"))


def lenient_update_times(spark: SparkSession, folder: str) -> DataFrame:
    """Generation update times read leniently (null for anything unreadable)."""
    t = text_table(spark, folder, "occto_generation_unit")
    return t.select("source_file", "row_no", lenient_datetime("updated_at").alias("updated_at_jst"))


def unpivot_areas(spark: SparkSession, folder: str) -> DataFrame:
    """The nine area-price columns of each day-ahead line as nine rows (nulls kept)."""
    t = text_table(spark, folder, "jepx_spot")
    stacked = F.array(
        *[F.struct(F.lit(n).alias("area_name"), F.col(f"area_price_{c}").alias("area_price")) for c, n in MARKET_AREAS]
    )
    return t.select("source_file", "row_no", F.inline(stacked))


def unpivot_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Trunk-line slot columns as one row per line and clock label; files without any flagged."""
    t = text_table(spark, folder, "occto_trunk")
    cells = slot_cells("slot_labels", "slot_values", TRUNK_SLOT)
    rows = t.select("source_file", "row_no", F.inline(cells)).select(
        "source_file", "row_no", "clock_label", F.col("value_text").alias("flow_text")
    )
    none = (
        t.groupBy("source_file")
        .agg(F.max(F.coalesce(F.size(cells) > 0, F.lit(False)).cast("int")).alias("_s"))
        .where(F.col("_s") == 0)
        .select(
            "source_file",
            F.lit(None).cast("int").alias("row_no"),
            F.lit(None).cast("string").alias("clock_label"),
            F.lit(None).cast("string").alias("flow_text"),
        )
    )
    return rows.unionByName(none)


def composite_asset_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Natural codes of trunk lines (area|voltage|line) and generation units (plant|unit)."""
    trunk = text_table(spark, folder, "occto_trunk").select(
        F.lit("trunk_line").alias("asset_type"), "source_file", "row_no",
        composite_code("area_name", "voltage", "line_name").alias("asset_code"),
    )
    gen = text_table(spark, folder, "occto_generation_unit").select(
        F.lit("generation_unit").alias("asset_type"), "source_file", "row_no",
        composite_code("plant_code", "unit_name").alias("asset_code"),
    )
    return trunk.unionByName(gen)


def integer_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday contract counts (null → 0) and reserve block numbers (null is an error) as integers."""
    intraday = text_table(spark, folder, "jepx_intraday")
    count, count_bad = to_int_checked(F.coalesce(clean_numeric("contract_count"), F.lit(0.0)), -(2**31), 2**31 - 1)
    a = intraday.select(
        F.lit("contract_count").alias("field"), "source_file", "row_no",
        count.cast("int").alias("value"), count_bad.alias("error"),
    )
    reserve = text_table(spark, folder, "occto_reserve_ratio")
    block, block_bad = to_int_checked(clean_numeric("block_no"), -32768, 32767)
    b = reserve.select(
        F.lit("block_no").alias("field"), "source_file", "row_no",
        block.cast("int").alias("value"), (block.isNull() | block_bad).alias("error"),
    )
    return a.unionByName(b)


def resolve_area_names(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve area names mapped to ids by exact match; unknown names reported, not dropped."""
    t = text_table(spark, folder, "occto_reserve_ratio")
    area_id = area_id_of(F.col("area_name"))
    return t.select("source_file", "row_no", area_id.alias("area_id"), area_id.isNull().alias("unknown"))


def intertie_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct intertie line name with its from and to areas (null when unknown)."""
    lines = text_table(spark, folder, "occto_intertie").select("line_name").distinct()
    return lines.select(
        "line_name",
        intertie_from(F.col("line_name")).alias("from_area_name"),
        intertie_to(F.col("line_name")).alias("to_area_name"),
    )


def preamble_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Each reserve file's ZIP member name and update line, as snapshot metadata."""
    t = text_table(spark, folder, "occto_reserve_ratio")
    per_file = t.groupBy("source_file").agg(
        F.first("member_name").alias("zip_member"), F.first("preamble").alias("preamble")
    )
    update = ustrip(F.replace("preamble", F.lit('"'), F.lit("")))
    return per_file.select(
        "source_file",
        "zip_member",
        update.alias("update_line"),
        F.create_map(F.lit("zip_member"), F.col("zip_member"), F.lit("update_line"), update).alias("metadata"),
    )


# ---------------------------------------------------------------- assets


def text_asset_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Asset rows of the three asset feeds' text rows."""
    inter = M.intertie_assets(text_table(spark, folder, "occto_intertie"), "line_name")
    trunk = M.trunk_assets(
        text_table(spark, folder, "occto_trunk").select(
            "source_file", "fetched_at", "row_no",
            composite_code("area_name", "voltage", "line_name").alias("asset_code"),
            F.col("line_name").alias("asset_name"),
            "area_name",
            F.col("voltage").alias("voltage_kv"),
            F.col("positive_direction").alias("positive_direction_label"),
        )
    )
    gen = M.generation_assets(
        text_table(spark, folder, "occto_generation_unit").select(
            "source_file", "fetched_at", "row_no",
            composite_code("plant_code", "unit_name").alias("asset_code"),
            F.col("unit_name").alias("asset_name"),
            "area_name", "source_type", "plant_code", "plant_name", "unit_name",
        )
    )
    return inter.unionByName(trunk).unionByName(gen)


def asset_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One asset record per type and code, from its first row in its latest file."""
    return M.asset_extract(text_asset_rows(spark, folder))


def run_clock(spark: SparkSession, folder: str) -> Column:
    """A fixed clock for a run over ``folder``: its latest fetch instant (re-runs agree)."""
    latest = read_table(spark, folder, "fetch_log").agg(F.max("fetched_at").alias("t")).first()["t"]
    return F.lit(latest).cast("timestamp")


def stored_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The assets known before a run, one row per type and code."""
    return M.one_per_asset(read_table(spark, folder, "asset_dim"))


def upsert_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Store the asset dimension after merging every asset the feeds describe."""
    warehouse = Warehouse(spark, new_run_dir(spark, "assets"))
    merged = M.upsert_asset(read_table(spark, folder, "asset_dim"), text_asset_rows(spark, folder), run_clock(spark, folder))
    warehouse.overwrite("dim_asset", merged)
    return warehouse.read("dim_asset")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A stable 64-bit id per asset natural key; stored ids are kept."""
    keys = M.asset_extract(text_asset_rows(spark, folder))
    return M.surrogate_keys(keys, read_table(spark, folder, "asset_dim"))


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised intertie rows reduced to the first row per file, time and line."""
    rows = normalize_intertie(spark, folder)
    return M.dedupe_first(rows, ["source_file", "market_ts_jst", "asset_code"])


def attach_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Generation rows stamped with their file, fetch time, asset type and area id."""
    rows = NORMALIZERS["occto_generation_unit"](text_table(spark, folder, "occto_generation_unit")).rows
    return rows.select(
        "source_file", "row_no", "market_ts_jst", "fetched_at",
        F.lit("generation_unit").alias("asset_type"), "asset_code",
        area_id_of(F.col("area_name")).alias("area_id"),
    )


# ---------------------------------------------------------------- checks


def _tagged_checks(spark: SparkSession, folder: str, check) -> DataFrame:
    parts = []
    for s in SOURCES:
        rows = NORMALIZERS[s](text_table(spark, folder, s)).rows
        parts.append(check(rows, FEEDS[s]))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring more than once within one file, every feed."""
    return _tagged_checks(spark, folder, Q.duplicate_keys)


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and required column, rows with a null or empty value, every feed."""
    return _tagged_checks(spark, folder, Q.not_null_check)


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and measure, values outside the feed's bounds, every feed."""
    return _tagged_checks(spark, folder, Q.range_check)


def time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, steps between distinct timestamps that differ from the feed's frequency."""
    return _tagged_checks(spark, folder, Q.time_gaps)


def series_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing slots per file and series (area or asset) over the file's business day."""
    parts = []
    for s in ("occto_intertie", "occto_trunk", "occto_generation_unit", "occto_reserve_ratio"):
        rows = NORMALIZERS[s](text_table(spark, folder, s)).rows
        parts.append(Q.series_time_gaps(rows, FEEDS[s]))
    return reduce(DataFrame.unionByName, parts)


def text_gate(spark: SparkSession, folder: str, load_rules: bool = False) -> list[L.GatedFeed]:
    return [L.gate_feed(text_table(spark, folder, s), FEEDS[s], load_rules=load_rules) for s in SOURCES]


def text_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass/fail per text-table file, first failing rule in the fixed order."""
    gated = text_gate(spark, folder)
    return reduce(DataFrame.unionByName, [g.status for g in gated])


# ---------------------------------------------------------------- loads and queries


def load_with_assets(spark: SparkSession, folder: str, source_name: str) -> tuple[DataFrame, DataFrame | None]:
    """Store a feed's facts by month, with its market or merged assets; returns the stored facts and assets."""
    gated = _gated(spark, folder, source_name)
    run = new_run_dir(spark, f"load-{source_name}")
    assets = None
    if source_name in ("jepx_spot", "jepx_intraday"):
        market_seed(spark).where(F.col("market_code") == source_name).write.parquet(f"{run}/dim_market")
    elif source_name != "occto_reserve_ratio":
        _assets_after_load(spark, folder, source_name, gated).write.parquet(f"{run}/dim_asset")
        assets = spark.read.parquet(f"{run}/dim_asset")
    return L.store_by_month(L.FACT_BUILDERS[source_name](gated.passing), f"{run}/{FEEDS[source_name].fact_table}"), assets


def load_facts(spark: SparkSession, folder: str, source_name: str) -> DataFrame:
    """The stored facts of one feed."""
    return load_with_assets(spark, folder, source_name)[0]


def load_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead facts: one row per half-hour and market area, latest file winning."""
    return load_facts(spark, folder, "jepx_spot")


def load_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday facts: one row per half-hour, latest file winning."""
    return load_facts(spark, folder, "jepx_intraday")


def load_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve facts: one row per half-hour and area, latest file winning."""
    return load_facts(spark, folder, "occto_reserve_ratio")


def load_intertie(spark: SparkSession, folder: str) -> DataFrame:
    """Intertie facts: one row per 5 minutes and line, latest file winning."""
    return load_facts(spark, folder, "occto_intertie")


def load_trunk(spark: SparkSession, folder: str) -> DataFrame:
    """Trunk-line facts: one row per half-hour and line, latest file winning."""
    return load_facts(spark, folder, "occto_trunk")


def load_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Generation facts: one row per half-hour and unit, latest file winning."""
    return load_facts(spark, folder, "occto_generation_unit")


def _gated(spark: SparkSession, folder: str, source_name: str) -> L.GatedFeed:
    return L.gate_feed(text_table(spark, folder, source_name), FEEDS[source_name])


def _assets_after_load(spark: SparkSession, folder: str, source_name: str,
                       gated: L.GatedFeed | None = None) -> DataFrame:
    gated = gated or _gated(spark, folder, source_name)
    builders = {
        "occto_intertie": lambda r: M.intertie_assets(r, "asset_code"),
        "occto_trunk": M.trunk_assets,
        "occto_generation_unit": M.generation_assets,
    }
    rows = builders[source_name](gated.passing)
    return M.upsert_asset(read_table(spark, folder, "asset_dim"), rows, run_clock(spark, folder))


def kept_store(spark: SparkSession, folder: str, *sources: str) -> Warehouse:
    """The kept tables of ``folder``, up to date for the given feeds; only files not loaded before are loaded.

    They live below the shared folder and serve all later lookups over the same input tables.
    """
    warehouse = Warehouse(spark, f"{shared_dir(spark)}/denryu/kept-{md5(folder.rstrip('/').encode()).hexdigest()[:12]}")
    texts = {s: text_table(spark, folder, s) for s in sources}
    assets, clock = stored_assets(spark, folder), run_clock(spark, folder)
    while True:
        try:
            refresh_from_text(warehouse, texts, assets, clock)
            return warehouse
        except PublishConflict:  # another lookup was faster; what it loaded needn't be loaded again
            continue


def kept_facts(spark: SparkSession, folder: str, source_name: str) -> DataFrame:
    """The kept facts of one feed."""
    return kept_store(spark, folder, source_name).read(FEEDS[source_name].fact_table)


def _lookup(spark: SparkSession, folder: str, source_name: str, query: Callable[..., DataFrame], dims: tuple[str, ...], params: dict) -> DataFrame:
    """Run a lookup over the kept facts and dimensions, from the newest months that fill its limit."""
    limit = QY.check_limit(params.get("limit", DEFAULT_LIMIT))
    warehouse = kept_store(spark, folder, source_name)
    tables = [warehouse.read(d) for d in dims]
    return QY.newest_first(warehouse, FEEDS[source_name].fact_table, lambda facts: query(facts, *tables, **params), limit)


def query_spot(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Day-ahead prices and volumes, newest first (default limit 500)."""
    return _lookup(spark, folder, "jepx_spot", QY.query_spot, ("dim_area", "dim_market"), params)


def query_intraday(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Intraday OHLC per slot, newest first."""
    return _lookup(spark, folder, "jepx_intraday", QY.query_intraday, (), params)


def query_reserve_ratio(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Reserve rates and margins by slot and area, newest first."""
    return _lookup(spark, folder, "occto_reserve_ratio", QY.query_reserve_ratio, ("dim_area",), params)


def query_intertie_flow(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Intertie flows with both end areas, newest first."""
    return _lookup(spark, folder, "occto_intertie", QY.query_intertie_flow, ("dim_asset", "dim_area"), params)


def query_trunk_flow(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Trunk-line flows by area and line, newest first."""
    return _lookup(spark, folder, "occto_trunk", QY.query_trunk_flow, ("dim_asset", "dim_area"), params)


def query_generation_unit(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Unit generation with fuel, daily total and update time, newest first."""
    return _lookup(spark, folder, "occto_generation_unit", QY.query_generation_unit, ("dim_asset", "dim_area"), params)


def latest_spot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 48 day-ahead area prices overall."""
    return query_spot(spark, folder, limit=48).select("area_name", "market_ts_jst", "area_price_jpy_per_kwh")


def intertie_day_profile(spark: SparkSession, folder: str, asset_code: str = "北海道・本州間電力連系設備",
                         day: dt.date | str | None = None) -> DataFrame:
    """Every 5-minute flow of one line over one day; the default day is the line's latest."""
    warehouse = kept_store(spark, folder, "occto_intertie")
    if day is None:
        newest = lambda facts: facts.where(F.col("asset_code") == asset_code).orderBy(F.desc("market_ts_jst")).limit(1)
        latest = QY.newest_first(warehouse, "fact_intertie_flow_5m", newest, 1).first()
        day = (latest["market_ts_jst"] - dt.timedelta(minutes=5)).date() if latest else dt.date(2000, 1, 1)
    return QY.intertie_day_profile(warehouse.read("fact_intertie_flow_5m"), warehouse.read("dim_asset"), asset_code, day)


# ---------------------------------------------------------------- audits of stored tables


def table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-constraint violations of the fact rows the loads would write, per table and rule."""
    from denryu.raw_jobs import upsert_snapshot

    facts = {FEEDS[s].fact_table: checkpoint(L.FACT_BUILDERS[s](_gated(spark, folder, s).passing)) for s in SOURCES}
    for table, asset_type in (("fact_trunk_flow_30m", "trunk_line"), ("fact_generation_unit_30m", "generation_unit")):
        facts[table] = facts[table].withColumn("asset_type", F.lit(asset_type))
    return audit.table_constraints(facts, FACT_MERGE_KEYS, audit.REQUIRED, area_seed(spark), upsert_asset(spark, folder), upsert_snapshot(spark, folder))


def apply_retention(spark: SparkSession, folder: str, as_of: dt.date | None = None, days: int = RETENTION_DAYS) -> DataFrame:
    """Kept and dropped rows per stored table after the retention window, as of a day.

    The default day is the latest business day in the fetch log.  The window applies to a version of the kept
    tables of its own, so lookups go on with all facts.
    """
    if as_of is None:
        as_of = read_table(spark, folder, "fetch_log").agg(F.max("biz_date").alias("d")).first()["d"]
    return audit.apply_retention(kept_store(spark, folder, *SOURCES).fork(f"retained-{uuid4().hex[:12]}"), as_of, days)


def export_csv(spark: SparkSession, folder: str, **params) -> DataFrame:
    """The day-ahead query result as CSV lines (header first), also written as a file with CRLF line ends."""
    lines = checkpoint(export.csv_lines(query_spot(spark, folder, **params)))
    export.write_lines(lines, new_run_dir(spark, "export-csv"), "\r\n")
    return lines


def export_json(spark: SparkSession, folder: str, **params) -> DataFrame:
    """The day-ahead query result as JSON objects (nulls kept), also written as a file."""
    lines = checkpoint(export.json_objects(query_spot(spark, folder, **params)))
    export.write_lines(lines, new_run_dir(spark, "export-json"))
    return lines
