"""Jobs and checks on small rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from denryu import jobs
from denryu.operators import merge as M
from denryu.operators import quality as Q
from denryu.operators.lookups import area_seed
from denryu.plans import audit, runs
from denryu.plans import queries as QY
from denryu.plans import reports as R
from denryu.plans.star import ASSET_SCHEMA
from denryu.specs import FEEDS

DAY = dt.date(2026, 3, 15)
T0, T1, T2 = dt.datetime(2026, 3, 15), dt.datetime(2026, 3, 16, 9), dt.datetime(2026, 3, 17, 9)


@pytest.fixture()
def table(spark, small, tmp_path):
    """Write rows given as dicts as an input table with the usual columns; what a row leaves out is null."""

    def write(name, rows):
        schema = spark.read.parquet(f"{small}/{name}.parquet").schema
        full = [tuple({"biz_date": DAY, "fetched_at": T1, **row}.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_slot_columns_of_trunk_lines(spark, table):
    folder = table("trunk_text", [
        {"source_file": "a", "row_no": 1, "slot_labels": ["備考", "00:00", "00:30", "1:00"], "slot_values": ["x", "1,0"]},
        {"source_file": "b", "row_no": 1, "slot_labels": ["備考"], "slot_values": ["x"]},
    ])
    assert sorted(map(tuple, jobs.unpivot_slots(spark, folder).collect()), key=str) == [
        ("a", 1, "00:00", "1,0"), ("a", 1, "00:30", None), ("b", None, None, None),
    ]


def test_counts_and_block_numbers_become_integers(spark, table):
    table("intraday_text", [{"source_file": "i", "row_no": n, "contract_count": v} for n, v in enumerate(["1,012.9", None, "3000000000", "-0.5"])])
    folder = table("reserve_text", [{"source_file": "r", "row_no": n, "block_no": v} for n, v in enumerate(["7", None, "40000"])])
    assert sorted(map(tuple, jobs.integer_coercion(spark, folder).collect()), key=str) == [
        ("block_no", "r", 0, 7, False), ("block_no", "r", 1, None, True), ("block_no", "r", 2, None, True),
        ("contract_count", "i", 0, 1012, False), ("contract_count", "i", 1, 0, False), ("contract_count", "i", 2, None, True), ("contract_count", "i", 3, 0, False),
    ]


def test_lineage_keeps_rows_of_unknown_areas(spark, table):
    unit = {"source_file": "g", "plant_code": "P", "unit_name": "1", "target_date": "2026/03/15", "slot_labels": ["00:30[kWh]"], "slot_values": ["5"]}
    folder = table("generation_text", [unit | {"row_no": 1, "area_name": "東京"}, unit | {"row_no": 2, "area_name": "nowhere"}])
    rows = sorted(jobs.attach_lineage(spark, folder).collect())
    assert [(r.source_file, r.row_no, r.market_ts_jst, r.fetched_at, r.asset_type, r.area_id) for r in rows] == [
        ("g", 1, T0 + dt.timedelta(minutes=30), T1, "generation_unit", 3), ("g", 2, T0 + dt.timedelta(minutes=30), T1, "generation_unit", None),
    ]


def test_stored_ids_stay_and_new_ones_do_not_depend_on_other_keys(spark):
    keys = spark.createDataFrame([("intertie", "x"), ("intertie", "y"), ("trunk_line", "x"), ("intertie", "y")], "asset_type string, asset_code string")
    stored = spark.createDataFrame([("intertie", "x", 7), ("intertie", "z", 8)], "asset_type string, asset_code string, asset_id long")
    ids = {(r.asset_type, r.asset_code): r.asset_id for r in M.surrogate_keys(keys, stored).collect()}
    assert len(ids) == len(set(ids.values())) == 4 and ids["intertie", "x"] == 7 and ids["intertie", "z"] == 8
    alone = M.surrogate_keys(keys.where("asset_code = 'y'"), stored.limit(0)).collect()
    assert [r.asset_id for r in alone] == [ids["intertie", "y"]]


def test_series_gaps_include_the_ends_of_the_day(spark):
    times = [T0 + dt.timedelta(minutes=5 * i) for i in range(288) if i not in (0, 100, 287)]
    rows = [("f", DAY, "x", t) for t in times] + [("f", DAY, None, T0 + dt.timedelta(minutes=5 * i)) for i in range(-1, 288)]
    rows = spark.createDataFrame(rows, "source_file string, biz_date date, asset_code string, market_ts_jst timestamp_ntz")
    assert sorted(map(tuple, Q.series_time_gaps(rows, FEEDS["occto_intertie"]).collect())) == [
        ("f", "x", T0 + dt.timedelta(minutes=5 * i)) for i in (0, 100, 287)
    ]


def test_series_gaps_send_no_rows_to_every_task(spark):
    rows = spark.createDataFrame([("f", DAY, "x", T0)], "source_file string, biz_date date, asset_code string, market_ts_jst timestamp_ntz")
    assert "Join" not in Q.series_time_gaps(rows, FEEDS["occto_intertie"])._jdf.queryExecution().executedPlan().toString()


def test_delivery_check_names_missing_empty_and_fruitless_files(spark):
    other = dt.date(2026, 3, 20)
    pairs = spark.createDataFrame([("jepx_spot", DAY), ("occto_intertie", DAY), ("occto_generation_unit", DAY)], "source_name string, biz_date date")
    landed = spark.createDataFrame([
        ("p1", "jepx_spot", DAY, "spot_summary_2025.csv", 9), ("p2", "occto_generation_unit", DAY, "other.csv", 9), ("p3", "occto_trunk", other, "t.csv", 0),
    ], "path string, source_name string, biz_date date, raw_filename string, length long")
    loaded = spark.createDataFrame([("p1", 5), ("p2", 0)], "path string, row_count long")
    assert sorted(map(tuple, runs.delivery_check(runs.delivery_plan(pairs), landed, loaded).collect()), key=str) == [
        ("occto_generation_unit", DAY, "p2", "no_rows"), ("occto_generation_unit", DAY, None, "missing"),
        ("occto_intertie", DAY, None, "missing"), ("occto_trunk", other, "p3", "empty"),
    ]


def test_run_days_follow_japanese_time():
    clock = dt.datetime(2026, 3, 14, 15, 30, tzinfo=dt.timezone.utc)  # half past midnight on the 15th in Japan
    assert runs.resolve_dates("now", clock=clock) == (DAY, DAY)
    assert runs.resolve_dates("daily", clock=clock) == (dt.date(2026, 3, 14),) * 2
    assert runs.resolve_dates("daily", clock=clock, date=DAY) == (DAY, DAY)
    for wrong in ({"mode": "backfill"}, {"mode": "backfill", "from_date": DAY, "to_date": dt.date(2026, 3, 1)}, {"mode": "weekly"}):
        with pytest.raises(ValueError):
            runs.resolve_dates(clock=clock, **wrong)


def test_lookups_of_lines_and_units(spark):
    assets = spark.createDataFrame([
        (1, "trunk_line", "L", "line", 3, None, None, "275kV", None, {}, T1, T1), (2, "generation_unit", "B", "unit 1", 3, None, None, None, "LNG", {}, T1, T1),
        (3, "generation_unit", "A", "unit 1", 3, None, None, None, "石炭", {}, T1, T1),
    ], ASSET_SCHEMA)
    flows = spark.createDataFrame([(T0, "L", 3, 5.0), (T1, "L", 3, 6.0), (T1, "unknown", 3, 7.0)], "market_ts_jst timestamp_ntz, asset_code string, area_id smallint, flow_mw double")
    found = QY.query_trunk_flow(flows, assets, area_seed(spark), asset="line").collect()
    assert [tuple(r) for r in found] == [(T1, "東京", "line", "L", "275kV", 6.0), (T0, "東京", "line", "L", "275kV", 5.0)]
    output = spark.createDataFrame([(T0, "B", 3, 1.0, 9.0, T1), (T0, "A", 3, 2.0, None, None), (T0, "A", 1, 3.0, None, None)],
                                   "market_ts_jst timestamp_ntz, asset_code string, area_id smallint, generation_kwh double, daily_total_kwh double, updated_at_jst timestamp_ntz")
    found = QY.query_generation_unit(output, assets, area_seed(spark), area="東京").collect()
    assert [(r.asset_code, r.source_type, r.generation_kwh) for r in found] == [("A", "石炭", 2.0), ("B", "LNG", 1.0)]


def test_freshness_and_lineage_name_the_file_behind_the_newest_fact(spark):
    facts = spark.createDataFrame([(T0, "東京", 3, 1.0, 1, T2), (T1, "東京", 3, None, 2, T1), (T0, "東北", 2, 1.0, 1, T2)],
                                  "market_ts_jst timestamp_ntz, area_name string, area_id smallint, block_reserve_rate_pct double, snapshot_id long, fetched_at timestamp")
    newest = R.freshness(facts, FEEDS["occto_reserve_ratio"]).collect()
    assert sorted(map(tuple, newest)) == [("fact_reserve_ratio_30m", "東京", T1, T1), ("fact_reserve_ratio_30m", "東北", T0, T2)]
    snapshots = spark.createDataFrame([(1, "h1", "p1"), (2, "h2", "p2")], "snapshot_id long, raw_sha256 string, raw_relpath string")
    assert [tuple(r) for r in QY.reserve_lineage(facts, area_seed(spark), snapshots).collect()] == [("東京", T1, None, "h2", "p2"), ("東京", T0, 1.0, "h1", "p1")]


def test_constraints_count_each_broken_rule(spark):
    facts = spark.createDataFrame([(T0, "x", 3, 1.0), (T0, "x", 3, None), (T1, "y", 99, 2.0)], "market_ts_jst timestamp_ntz, asset_code string, area_id smallint, flow_mw double")
    assets = spark.createDataFrame([("trunk_line", "x", 1), ("trunk_line", "z", 1)], "asset_type string, asset_code string, asset_id long")
    facts = {"fact_trunk_flow_30m": facts.withColumn("asset_type", F.lit("trunk_line"))}
    snapshots = spark.createDataFrame([("daily", 5), ("hourly", -1)], "mode string, raw_size_bytes long")
    found = audit.table_constraints(facts, {"fact_trunk_flow_30m": ["market_ts_jst", "asset_code"]}, {"fact_trunk_flow_30m": ["flow_mw"]}, area_seed(spark), assets, snapshots)
    assert sorted(map(tuple, found.collect())) == [
        ("dim_asset", "unique_id", 1), *[("fact_trunk_flow_30m", rule, 1) for rule in ("area_reference", "asset_reference", "not_null", "unique")],
        ("source_snapshot", "mode", 1), ("source_snapshot", "raw_size", 1),
    ]
