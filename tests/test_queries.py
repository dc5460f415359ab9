import datetime as dt
import tempfile

from denryu import jobs
from denryu.operators.lookups import area_seed, market_seed
from denryu.plans import queries as QY
from denryu.plans.star import Warehouse

T = dt.datetime(2026, 3, 15, 12)


def spot_rows(spark):
    rows = []
    for day in (1, 2):
        for area_id, name in ((1, "北海道"), (3, "東京"), (2, "東北")):
            ts = dt.datetime(2026, 3, day, 0, 30)
            rows.append((ts, "jepx_spot", area_id, name, 10.0 + area_id, 11.0, 1.0, 2.0, 3.0, "f", T))
    schema = ("market_ts_jst timestamp_ntz, market_code string, area_id smallint, area_name string, "
              "system_price_jpy_per_kwh double, area_price_jpy_per_kwh double, sell_bid_volume_kwh double, "
              "buy_bid_volume_kwh double, contracted_volume_kwh double, source_file string, fetched_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_order_bounds_and_area_filter(spark):
    facts = spot_rows(spark)
    out = QY.query_spot(facts, area_seed(spark), market_seed(spark), limit=4).collect()
    assert [(r["market_ts_jst"].day, r["area_name"]) for r in out] == [(2, "北海道"), (2, "東北"), (2, "東京"), (1, "北海道")]
    upto = QY.query_spot(facts, area_seed(spark), market_seed(spark), to_ts="2026-03-01 00:30:00").collect()
    assert len(upto) == 3
    tokyo = QY.query_spot(facts, area_seed(spark), market_seed(spark), area="東京").collect()
    assert {r["area_name"] for r in tokyo} == {"東京"}
    latest = QY.latest_spot_prices(facts, area_seed(spark), market_seed(spark), rows=2).columns
    assert latest == ["area_name", "market_ts_jst", "area_price_jpy_per_kwh"]


def test_stored_plan_prunes_months_and_broadcasts_areas(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="denryu-q-"))
    wh.merge_facts("fact_spot_30m", spot_rows(spark))
    facts = wh.read("fact_spot_30m")
    q = QY.query_spot(facts, area_seed(spark), market_seed(spark), from_ts="2026-03-02 00:00:00", limit=10)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ts_month" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan
    assert len(q.collect()) == 3


def test_load_stores_facts_by_month_and_assets(spark, small):
    facts = jobs.load_intertie(spark, small)
    stored = facts.inputFiles()[0].split("/ts_month=")[0]
    assert facts.count() > 0 and all("/ts_month=" in f for f in facts.inputFiles())
    assert spark.read.parquet(stored.rsplit("/", 1)[0] + "/dim_asset").where("asset_type = 'intertie'").count() > 0
    assert facts.exceptAll(jobs.load_intertie(spark, small)).count() == 0
