import datetime as dt

from pyspark.sql import functions as F

from denryu.operators import merge as M
from denryu.operators.lookups import area_seed, market_seed
from denryu.plans.star import ASSET_SCHEMA

T1, T2, T3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)


def test_latest_per_key_file_order_then_first_line(spark):
    rows = [
        ("k", "f1", T1, 1, 1.0),
        ("k", "f2", T2, 2, 2.0),
        ("k", "f2", T2, 1, None),  # first line of the latest file wins, null included
        ("j", "f1", T1, 5, 5.0),
        (None, "f1", T1, 6, 6.0),
    ]
    df = spark.createDataFrame(rows, "key string, source_file string, fetched_at timestamp, row_no int, v double")
    got = {r["key"]: (r["source_file"], r["v"]) for r in M.latest_per_key(df, ["key"]).collect()}
    assert got == {"k": ("f2", None), "j": ("f1", 5.0), None: ("f1", 6.0)}


def test_dedupe_first_keeps_lowest_row_per_file(spark):
    rows = [("f1", 2, "a", 2.0), ("f1", 1, "a", 1.0), ("f2", 3, "a", 3.0)]
    df = spark.createDataFrame(rows, "source_file string, row_no int, k string, v double")
    got = sorted((r["source_file"], r["row_no"]) for r in M.dedupe_first(df, ["source_file", "k"]).collect())
    assert got == [("f1", 1), ("f2", 3)]


def test_upsert_asset_fills_without_erasing(spark):
    stored = spark.createDataFrame(
        [(7, "trunk_line", "A|1|L", "L", 1, None, None, "275kV", None, {"positive_direction_label": "北→南", "x": "1"}, T1, T1),
         (8, "trunk_line", "B|1|M", "M", 2, None, None, "66kV", None, {}, T1, T1)],
        ASSET_SCHEMA,
    )
    rows = [
        ("f1", T2, 1, "trunk_line", "A|1|L", "L2", "北海道", None, None, None, None, {"positive_direction_label": "南→北"}),
        ("f2", T3, 1, "trunk_line", "C|1|N", "N", "東北", None, None, "154kV", None, {}),
    ]
    incoming = spark.createDataFrame(
        rows,
        "source_file string, fetched_at timestamp, row_no int, asset_type string, asset_code string, asset_name string, "
        "area_name string, from_area_name string, to_area_name string, voltage_kv string, source_type string, "
        "metadata map<string,string>",
    )
    clock = F.lit(T3).cast("timestamp")
    out = {r["asset_code"]: r for r in M.upsert_asset(stored, incoming, clock).collect()}
    a = out["A|1|L"]
    assert (a["asset_id"], a["asset_name"], a["area_id"], a["voltage_kv"]) == (7, "L2", 1, "275kV")
    assert a["metadata"] == {"positive_direction_label": "南→北", "x": "1"}
    assert a["created_at"] == T1 and a["updated_at"] == T3
    assert out["B|1|M"]["updated_at"] == T1
    c = out["C|1|N"]
    assert c["asset_id"] > 0 and c["created_at"] == T3 and c["area_id"] == 2
    again = {r["asset_code"]: r["asset_id"] for r in M.upsert_asset(stored, incoming, clock).collect()}
    assert again["C|1|N"] == c["asset_id"]


def test_replace_by_key(spark):
    stored = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    incoming = spark.createDataFrame([("b", None), ("c", 3.0)], "k string, v double")
    got = sorted((r["k"], r["v"]) for r in M.replace_by_key(stored, incoming, ["k"]).collect())
    assert got == [("a", 1.0), ("b", None), ("c", 3.0)]


def test_seed_areas_and_markets_repeatable(spark):
    stored = spark.createDataFrame([(3, "03", "Tokyo-stored", 0, False)],
                                   "area_id smallint, area_code string, area_name string, display_order smallint, "
                                   "is_market_area boolean")
    once = M.seed_areas(stored)
    twice = M.seed_areas(once)
    assert once.count() == 10 and sorted(once.collect()) == sorted(twice.collect())
    assert once.where("area_code = '03'").first()["area_name"] == "Tokyo-stored"
    markets = spark.createDataFrame([(5, "jepx_spot", "old", "old")], "market_id smallint, market_code string, "
                                    "market_name string, description string")
    m1 = M.upsert_market(markets, market_seed(spark))
    got = {r["market_code"]: (r["market_id"], r["market_name"]) for r in m1.collect()}
    assert got == {"jepx_spot": (5, "JEPX Spot"), "jepx_intraday": (6, "JEPX Intraday")}
    m2 = M.upsert_market(m1, market_seed(spark))
    assert sorted(m1.collect()) == sorted(m2.collect())
    assert area_seed(spark).count() == 10


def test_an_asset_gives_one_row_per_file_however_many_times_it_has(spark):
    rows = spark.createDataFrame(
        [("f", dt.datetime(2026, 1, 1), n, "p|u", "u", "東京", "LNG", "p", "P", "u") for n in (3, 2, 2)] + [("g", dt.datetime(2026, 1, 1), 1, "p|u", "u", "東京", "LNG", "p", "P", "u")],
        "source_file string, fetched_at timestamp, row_no int, asset_code string, asset_name string, area_name string, source_type string, plant_code string, plant_name string, unit_name string",
    )
    assert sorted((r.source_file, r.row_no) for r in M.generation_assets(rows).collect()) == [("f", 2), ("g", 1)]
    assert sorted((r.source_file, r.row_no) for r in M.intertie_assets(rows, "asset_code").collect()) == [("f", 2), ("g", 1)]
