"""Jobs that combine the stored facts of several feeds: price history, revisions, freshness, panels and run reports.

Like :mod:`denryu.jobs`, each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu import jobs
from denryu.operators.lookups import area_name_of, market_seed
from denryu.plans import load as L
from denryu.plans import reports as R
from denryu.plans.ingest import ingest_batch
from denryu.plans.queries import sized_broadcast
from denryu.plans.runs import date_spine
from denryu.plans.star import Warehouse
from denryu.session import new_run_dir, read_table
from denryu.sources.landing import raw_scan
from denryu.specs import FEEDS, SOURCES


def backfill_spot_years(spark: SparkSession, folder: str) -> DataFrame:
    """Store every delivery day that the fiscal-year auction files hold, not only each file's own business day.

    The run's folder also holds the market and ``refused_days``: file, day and the first rule that the day broke.
    """
    gated = L.gate_feed(L.spot_day_parts(jobs.text_table(spark, folder, "jepx_spot")), FEEDS["jepx_spot"])
    run = new_run_dir(spark, "backfill-spot")
    market_seed(spark).where("market_code = 'jepx_spot'").write.parquet(f"{run}/dim_market")
    refused = gated.status.where("status = 'fail'").join(gated.files.select("source_file", F.col("biz_date").alias("delivery_day")), "source_file")
    refused.select(L.file_of_part("source_file").alias("source_file"), "delivery_day", "failed_rule").write.parquet(f"{run}/refused_days")
    facts = L.spot_facts(gated.passing).withColumn("source_file", L.file_of_part("source_file"))
    return L.store_by_month(facts, f"{run}/fact_spot_30m")


def fact_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored market time of every fact table and series, and when the file behind it was fetched."""
    store = jobs.kept_store(spark, folder, *SOURCES)
    return reduce(DataFrame.unionByName, [R.freshness(store.read(FEEDS[s].fact_table), FEEDS[s]) for s in SOURCES])


def fact_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every published value that a later file changed, with both values and both files."""
    parts = []
    for source_name in SOURCES:
        text = jobs.text_table(spark, folder, source_name)
        spot = source_name == "jepx_spot"
        gated = L.gate_feed(L.spot_day_parts(text) if spot else text, FEEDS[source_name])
        changes = R.revisions(gated.passing, FEEDS[source_name])
        if spot:
            changes = changes.withColumns({c: L.file_of_part(c) for c in ("source_file", "previous_file")})
        parts.append(changes)
    return reduce(DataFrame.unionByName, parts)


def area_half_hour_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's price, demand, reserve and generation side by side, by the start of the half-hour."""
    store = jobs.kept_store(spark, folder, "occto_reserve_ratio", "occto_generation_unit")
    return R.area_panel(backfill_spot_years(spark, folder), store.read("fact_reserve_ratio_30m"), store.read("fact_generation_unit_30m"))


def intertie_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Mean flow of each intertie line per half-hour beside the day-ahead prices at both ends."""
    store = jobs.kept_store(spark, folder, "occto_intertie")
    return R.price_spread(store.read("fact_intertie_flow_5m"), _line_ends(store.read("dim_asset")), backfill_spot_years(spark, folder))


def market_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery day's day-ahead prices by area, beside the price paid in the intraday market."""
    text = L.market_day_parts(jobs.text_table(spark, folder, "jepx_intraday"), "trade_date")
    return R.market_days(backfill_spot_years(spark, folder), L.intraday_facts(L.gate_feed(text, FEEDS["jepx_intraday"]).passing))


def price_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Which connected areas cleared at one day-ahead price, per half-hour."""
    return R.price_zones(backfill_spot_years(spark, folder))


def unit_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's half-hourly output summed per day, beside its published daily total."""
    return R.unit_day_totals(jobs.kept_facts(spark, folder, "occto_generation_unit"))


def unit_standstills(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a generating unit stood still."""
    store = jobs.kept_store(spark, folder, "occto_generation_unit")
    return R.unit_standstills(store.read("fact_generation_unit_30m"), store.read("dim_asset"))


def line_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Use and peaks of every intertie and trunk line per month."""
    store = jobs.kept_store(spark, folder, "occto_intertie", "occto_trunk")
    parts = [
        store.read(table).select(F.lit(kind).alias("asset_type"), "asset_code", "market_ts_jst", F.col(flow).alias("mw"))
        for table, kind, flow in (("fact_intertie_flow_5m", "intertie", "actual_flow_mw"), ("fact_trunk_flow_30m", "trunk_line", "flow_mw"))
    ]
    return R.line_peaks(parts[0].unionByName(parts[1]))


def capture_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Output per month, area and fuel with the day-ahead price it met."""
    store = jobs.kept_store(spark, folder, "occto_generation_unit")
    fuels = store.read("dim_asset").where("asset_type = 'generation_unit'").select("asset_code", "source_type")
    made = store.read("fact_generation_unit_30m").join(sized_broadcast(fuels), "asset_code").withColumn("area_name", area_name_of(F.col("area_id")))
    return R.capture_prices(made, backfill_spot_years(spark, folder))


def _line_ends(assets: DataFrame) -> DataFrame:
    return assets.where("asset_type = 'intertie'").select(
        "asset_code", area_name_of(F.col("from_area_id")).alias("from_area"), area_name_of(F.col("to_area_id")).alias("to_area")
    )


def area_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's demand against its generation and net import per half-hour."""
    store = jobs.kept_store(spark, folder, "occto_generation_unit", "occto_intertie", "occto_reserve_ratio")
    return R.area_energy_balance(
        store.read("fact_generation_unit_30m"), store.read("fact_intertie_flow_5m"), _line_ends(store.read("dim_asset")), store.read("fact_reserve_ratio_30m")
    )


def _run(spark: SparkSession, folder: str, from_date: dt.date | None, to_date: dt.date | None, sources: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest the landed files of a range of days, by default that of the fetch log: its days, file statuses and landed files."""
    landed, fetch_log = read_table(spark, folder, "landed_files"), read_table(spark, folder, "fetch_log")
    log = fetch_log.agg(F.min("biz_date").alias("first"), F.max("biz_date").alias("last"), F.max("fetched_at").alias("clock")).first()
    if log["first"] is None and (from_date is None or to_date is None):
        raise ValueError("the fetch log is empty; name the first and last day of the run")
    days = date_spine(spark, "backfill", clock=log["clock"] or dt.datetime.now(dt.timezone.utc), from_date=from_date or log["first"], to_date=to_date or log["last"])
    warehouse = Warehouse(spark, new_run_dir(spark, "run-report"))
    warehouse.init_tables(jobs.stored_assets(spark, folder))
    status, _ = ingest_batch(warehouse, landed, fetch_log, days, sources)
    return days, status, raw_scan(landed.drop("content"))


def ingest_run_report(spark: SparkSession, folder: str, from_date: dt.date | None = None, to_date: dt.date | None = None,
                      sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """Ingest a range of days, by default that of the fetch log, and count loaded, failed and missing files per source and day."""
    days, status, scanned = _run(spark, folder, from_date, to_date, sources)
    return R.run_report(days, sources, status, scanned)


def refetch_plan(spark: SparkSession, folder: str, from_date: dt.date | None = None, to_date: dt.date | None = None,
                 sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """Ingest a range of days, by default that of the fetch log, and list the ranges to fetch again per source."""
    days, status, scanned = _run(spark, folder, from_date, to_date, sources)
    pairs = days.select("biz_date", F.explode(F.array(*map(F.lit, sources))).alias("source_name"))
    return R.refetch_ranges(pairs, scanned.join(status.where("status = 'loaded'").select("path"), "path", "left_semi"))
