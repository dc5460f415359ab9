"""Reports on small rows made up for the tests, with results worked out by hand."""

import datetime as dt

from denryu.operators.quality import file_checks
from denryu.plans import load as L
from denryu.plans import reports as R
from denryu.specs import FEEDS

DAY = dt.datetime(2025, 4, 1)
FETCHED = [dt.datetime(2025, 4, d, 9) for d in (1, 2, 3)]


def at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def test_each_day_of_a_yearly_file_is_judged_alone(spark):
    measures = [f"area_price_{n:02d}" for n in range(1, 10)] + ["system_price_jpy_per_kwh", *R.SPOT_MEASURES]
    dates = {"2025/04/01": "9", "2025/04/02": "-99999999", "2025-04-03": "9"}
    rows = [("f.csv", dt.date(2025, 4, 2), FETCHED[0], i * 48 + slot, date, str(slot), *[value] * len(measures))
            for i, (date, value) in enumerate(dates.items()) for slot in range(1, 49)]
    text = spark.createDataFrame(rows, "source_file string, biz_date date, fetched_at timestamp, row_no int, delivery_date string, slot_code string, "
                                 + ", ".join(f"{m} string" for m in measures))
    gated = L.gate_feed(L.spot_day_parts(text), FEEDS["jepx_spot"])
    assert sorted((r.source_file, r.failed_rule) for r in gated.status.collect()) == [("f.csv\n2025/04/01", None), ("f.csv\n2025/04/02", "range")]
    facts = L.spot_facts(gated.passing).withColumn("source_file", L.file_of_part("source_file")).collect()
    assert len(facts) == 48 * 9 and {(r.source_file, r.market_ts_jst.day) for r in facts} == {("f.csv", 1)}


def test_revisions_compare_each_file_with_the_one_before(spark):
    schema = "market_ts_jst timestamp_ntz, asset_code string, source_file string, fetched_at timestamp, row_no int, actual_flow_mw double"
    rows = [
        (at(0), "x", "a", FETCHED[0], 1, 1.0), (at(0), "x", "a", FETCHED[0], 2, 7.0),  # only the first row of a file counts
        (at(0), "x", "b", FETCHED[1], 1, 1.0), (at(0), "x", "c", FETCHED[2], 1, None),
        (at(1), "x", "a", FETCHED[0], 3, None), (at(1), "x", "b", FETCHED[1], 2, 5.0), (at(1), "x", "c", FETCHED[2], 2, float("nan")),
        (at(2), "x", "a", FETCHED[0], 4, float("nan")), (at(2), "x", "b", FETCHED[1], 3, float("nan")), (at(2), "y", "c", FETCHED[2], 3, 2.0),
    ]
    rows = spark.createDataFrame(rows, schema)
    found = R.revisions(rows, FEEDS["occto_intertie"]).collect()
    assert sorted((r.market_ts_jst, r.previous_file, r.source_file, str(r.old_value), str(r.new_value)) for r in found) == [
        (at(0), "b", "c", "1.0", "None"), (at(1), "a", "b", "None", "5.0"), (at(1), "b", "c", "5.0", "nan"),
    ]
    stored = {(r.market_ts_jst, r.asset_code): str(r.actual_flow_mw) for r in L.intertie_facts(rows).collect()}
    assert stored == {(at(0), "x"): "None", (at(1), "x"): "nan", (at(2), "x"): "nan", (at(2), "y"): "2.0"}


def test_panel_puts_slot_ends_and_starts_on_one_clock(spark):
    spot = spark.createDataFrame([(at(0), "東京", 10.0, 11.0)], "market_ts_jst timestamp_ntz, area_name string, system_price_jpy_per_kwh double, area_price_jpy_per_kwh double")
    reserve = spark.createDataFrame([(at(0, 30), "東京", 5.0, 6.0, 7.0), (at(24), "沖縄", 1.0, 2.0, 3.0)],
                                    "market_ts_jst timestamp_ntz, area_name string, area_demand_mw double, area_supply_mw double, block_reserve_rate_pct double")
    generation = spark.createDataFrame([(at(0, 30), 3, 100.0), (at(0, 30), 3, 20.0), (at(0, 30), 3, None), (at(1), 3, None)],
                                       "market_ts_jst timestamp_ntz, area_id smallint, generation_kwh double")
    assert sorted(tuple(r) for r in R.area_panel(spot, reserve, generation).collect()) == [
        (at(0), "東京", 10.0, 11.0, 5.0, 6.0, 7.0, 120.0, 2),
        (at(0, 30), "東京", None, None, None, None, None, None, 0),
        (at(23, 30), "沖縄", None, None, 1.0, 2.0, 3.0, None, 0),
    ]


def test_price_spread_keeps_lines_with_unknown_ends(spark):
    flows = spark.createDataFrame([("x", at(0), 10.0), ("x", at(0, 25), -20.0), ("x", at(0, 30), 4.0), ("y", at(0), 1.0)],
                                  "asset_code string, market_ts_jst timestamp_ntz, actual_flow_mw double")
    ends = spark.createDataFrame([("x", "東北", "東京"), ("y", None, None)], "asset_code string, from_area string, to_area string")
    spot = spark.createDataFrame([(at(0), "東北", 8.0), (at(0), "東京", 11.0), (at(1), "東京", 1.0)], "market_ts_jst timestamp_ntz, area_name string, area_price_jpy_per_kwh double")
    assert sorted((tuple(r) for r in R.price_spread(flows, ends, spot).collect()), key=str) == [
        ("x", at(0), "東北", "東京", -5.0, 2, 8.0, 11.0, 3.0), ("x", at(0, 30), "東北", "東京", 4.0, 1, None, None, None), ("y", at(0), None, None, 1.0, 1, None, None, None),
    ]


def test_run_report_counts_days_without_files(spark):
    one, two = dt.date(2025, 4, 1), dt.date(2025, 4, 2)
    days = spark.createDataFrame([(one,), (two,)], "biz_date date")
    status = spark.createDataFrame([("jepx_spot", one, "loaded"), ("jepx_spot", one, "failed"), ("occto_intertie", two, "failed")], "source_name string, biz_date date, status string")
    landed = spark.createDataFrame([("jepx_spot", one, "spot_summary_2025.csv"), ("jepx_spot", one, "spot_summary_2025.csv"), ("occto_intertie", two, "any.csv"),
                                    ("occto_trunk", one, "other.csv")], "source_name string, biz_date date, raw_filename string")
    report = R.run_report(days, ("jepx_spot", "occto_intertie", "occto_trunk"), status, landed)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("jepx_spot", one, 1, 1, 0), ("jepx_spot", two, 0, 0, 1), ("occto_intertie", one, 0, 0, 1), ("occto_intertie", two, 0, 1, 0),
        ("occto_trunk", one, 0, 0, 10), ("occto_trunk", two, 0, 0, 10),
    ]


def _sorts_below_the_last_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning"), "Sort" in plan.rpartition("Exchange hashpartitioning")[2]


def test_facts_are_dealt_out_once_before_they_are_sorted(spark):
    rows = spark.createDataFrame([], "market_ts_jst timestamp_ntz, asset_code string, area_name string, generation_kwh double, daily_total_kwh double, "
                                     "updated_at_jst timestamp_ntz, source_file string, fetched_at timestamp, row_no int").repartition(2)
    assert _sorts_below_the_last_shuffle(L.generation_facts(rows)) == (1, False)
    assert _sorts_below_the_last_shuffle(R.revisions(rows, FEEDS["occto_generation_unit"])) == (1, False)


def test_checks_deal_rows_out_before_they_count_them(spark):
    spec = FEEDS["occto_generation_unit"]
    rows = spark.createDataFrame([], "source_file string, market_ts_jst timestamp_ntz, asset_code string, generation_kwh double, bad_time boolean").repartition(2)
    plan = file_checks(rows, spec)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.rpartition("Exchange hashpartitioning")[2]
