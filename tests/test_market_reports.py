"""Reports on units, lines, prices and refetching against results worked out by hand from a few made-up facts."""

import datetime as dt

from pyspark.sql import functions as F

from denryu.plans import reports as R
from denryu.sources.export import csv_lines, json_objects, write_lines

T1, T2 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)


def at(day: int, hour: int, minute: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute)


def plain(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_unit_days_and_standstills(spark):
    rows = [("u", at(1, 23), 0.0, 7.0, T1, "a"), ("u", at(1, 23, 30), 0.0, 7.0, T1, "a"), ("u", at(2, 0), 0.0, None, T2, "b"), ("u", at(2, 0, 30), 5.0, 9.0, T1, "a"),
            ("u", at(2, 1), 0.0, 9.0, T1, "a"), ("u", at(2, 1, 30), None, 9.0, T1, "a"), ("u", at(2, 2), 0.0, 9.0, T1, "a"), ("u", at(2, 3), 1.0, 9.0, T1, "a"),
            ("v", at(2, 0), None, 3.0, T1, "a")]
    facts = spark.createDataFrame(rows, "asset_code string, market_ts_jst timestamp_ntz, generation_kwh double, daily_total_kwh double, fetched_at timestamp, source_file string")
    assert plain(R.unit_day_totals(facts).select("asset_code", "day", "slot_count", "slots_kwh", "published_kwh", "difference_kwh")) == {
        ("u", dt.date(2026, 3, 1), 3, 0.0, None, None), ("u", dt.date(2026, 3, 2), 4, 6.0, 9.0, -3.0), ("v", dt.date(2026, 3, 1), 0, None, 3.0, None),
    }
    assets = spark.createDataFrame([("generation_unit", "u", "LNG"), ("trunk_line", "u", "x")], "asset_type string, asset_code string, source_type string")
    assert plain(R.unit_standstills(facts, assets).select("asset_code", "start_jst", "end_jst", "half_hours", "restarted", "source_type")) == {
        ("u", at(1, 22, 30), at(2, 0), 3, True, "LNG"), ("u", at(2, 0, 30), at(2, 1), 1, False, "LNG"), ("u", at(2, 1, 30), at(2, 2), 1, False, "LNG"),
    }


def test_line_peaks(spark):
    rows = [("intertie", "x", at(1, 0, i), float(i)) for i in range(1, 20)] + [("intertie", "x", at(1, 5), -300.0), ("intertie", "x", at(1, 4), 19.0), ("intertie", "x", at(1, 0, month=4), 0.0)]
    found = plain(R.line_peaks(spark.createDataFrame(rows, "asset_type string, asset_code string, market_ts_jst timestamp_ntz, mw double")))
    assert found == {
        ("intertie", "x", dt.date(2026, 3, 1), 21, (190 + 19 + 300) / 21, 19.0, 19.0, at(1, 0, 19), -300.0, at(1, 5)),
        ("intertie", "x", dt.date(2026, 4, 1), 1, 0.0, 0.0, None, None, None, None),
    }


SPOT = "market_ts_jst timestamp_ntz, area_id smallint, area_name string, area_price_jpy_per_kwh double, system_price_jpy_per_kwh double"


def test_capture_prices(spark):
    spot = spark.createDataFrame([(at(1, 0), 3, "東京", 10.0, None), (at(1, 0, 30), 3, "東京", 20.0, None), (at(1, 1), 3, "東京", None, None)], SPOT)
    rows = [(at(1, 0, 30), "東京", "LNG", 2.0), (at(1, 1), "東京", "LNG", 1.0), (at(1, 1, 30), "東京", "LNG", 4.0), (at(1, 1), "東京", None, 0.0), (at(1, 1), "沖縄", "LNG", 5.0), (at(1, 1), "東北", "LNG", None)]
    made = spark.createDataFrame(rows, "market_ts_jst timestamp_ntz, area_name string, source_type string, generation_kwh double")
    month = dt.date(2026, 3, 1)
    assert plain(R.capture_prices(made, spot)) == {
        (month, "東京", "LNG", 7.0, 3.0, 40.0, 40 / 3, 15.0), (month, "東京", None, 0.0, 0.0, 0.0, None, 15.0), (month, "沖縄", "LNG", 5.0, 0.0, 0.0, None, None),
    }


def test_area_energy_balance(spark):
    made = spark.createDataFrame([(at(1, 0, 30), 3, 4000.0), (at(1, 0, 30), 3, 2000.0), (at(1, 1), 1, None)], "market_ts_jst timestamp_ntz, area_id smallint, generation_kwh double")
    flows = spark.createDataFrame([(at(1, 0), "l", 10.0), (at(1, 0, 25), "l", 30.0), (at(1, 0, 5), "m", 8.0)], "market_ts_jst timestamp_ntz, asset_code string, actual_flow_mw double")
    ends = spark.createDataFrame([("l", "東北", "東京"), ("m", "東京", None)], "asset_code string, from_area string, to_area string")
    reserve = spark.createDataFrame([(at(1, 0, 30), "東京", 30.0)], "market_ts_jst timestamp_ntz, area_name string, area_demand_mw double")
    assert plain(R.area_energy_balance(made, flows, ends, reserve)) == {
        (at(1, 0), "東京", 6.0, 6.0, 2, 15.0, 3.0), (at(1, 0), "東北", None, -10.0, 1, None, None), (at(1, 0, 30), "北海道", None, None, 0, None, None),
    }


def test_price_zones(spark):
    # Hokkaido, Tohoku and Tokyo form a chain; Kyushu has the same price but no line to them; Chubu has none.
    prices = {1: ("北海道", 9.0), 2: ("東北", 9.0), 3: ("東京", 9.0), 4: ("中部", None), 6: ("関西", 8.0), 9: ("九州", 9.0)}
    spot = spark.createDataFrame([(at(1, 0), i, n, p, None) for i, (n, p) in prices.items()], SPOT)
    assert {tuple(r)[1:] for r in R.price_zones(spot).collect()} == {
        *((n, 9.0, "北海道", 3, 3) for n in ("北海道", "東北", "東京")), ("関西", 8.0, "関西", 1, 3), ("九州", 9.0, "九州", 1, 3),
    }


def test_market_days(spark):
    spot = spark.createDataFrame([(at(1, 0), 3, "東京", 10.0, 1.0), (at(1, 1), 3, "東京", 20.0, 3.0), (at(1, 2), 3, "東京", 20.0, None), (at(2, 0), 3, "東京", None, None)], SPOT)
    intraday = spark.createDataFrame([(at(1, 0), 5.0, 1.0), (at(1, 1), 8.0, 2.0), (at(1, 2), None, 9.0), (at(2, 1), 8.0, 0.0), (at(3, 1), 8.0, 1.0)],
                                     "market_ts_jst timestamp_ntz, average_price_jpy_per_kwh double, total_contracted_volume_kwh double")
    assert plain(R.market_days(spot, intraday)) == {
        (dt.date(2026, 3, 1), "東京", 50 / 3, 10.0, 20.0, at(1, 1), 3, 2.0, 7.0), (dt.date(2026, 3, 2), "東京", None, None, None, None, 0, None, None),
    }


def test_refetch_ranges(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    pairs = spark.createDataFrame([(s, d) for s in ("jepx_spot", "occto_intertie") for d in days], "source_name string, biz_date date")
    loaded = [("jepx_spot", days[2], "spot_summary_2025.csv"), ("jepx_spot", days[3], "spot_summary_2024.csv"), *(("occto_intertie", d, "any.csv") for d in days)]
    found = R.refetch_ranges(pairs, spark.createDataFrame(loaded, "source_name string, biz_date date, raw_filename string"))
    assert plain(found) == {("jepx_spot", days[0], days[1], 2), ("jepx_spot", days[3], days[4], 2)}


def test_exports_keep_the_order_of_the_result(spark, tmp_path):
    rows = [(i * 7919 % 5000, 'a "quoted", text' if i == 3 else None) for i in range(5000)]
    result = spark.createDataFrame(rows, "n int, t string").repartition(9).withColumn("at", F.lit(at(1, 0)).cast("timestamp_ntz")).orderBy(F.desc("n"))
    lines = csv_lines(result)
    write_lines(lines, str(tmp_path / "csv"), "\r\n")
    text = b"".join(p.read_bytes() for p in sorted((tmp_path / "csv").glob("part-*"))).decode()
    quoted = 3 * 7919 % 5000
    expected = ["n,t,at", *(f'{n},{"" if n != quoted else chr(34) + "a " + chr(34) * 2 + "quoted" + chr(34) * 2 + ", text" + chr(34)},2026-03-01 00:00:00' for n in range(4999, -1, -1))]
    assert text == "".join(f"{line}\r\n" for line in expected)
    objects = sorted(plain(json_objects(result.limit(2))))
    assert objects == [(1, '{"n":4999,"t":null,"at":"2026-03-01T00:00:00"}'), (2, '{"n":4998,"t":null,"at":"2026-03-01T00:00:00"}')]
    assert csv_lines(result.limit(0)).count() == 0
