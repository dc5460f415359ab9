"""Stored tables: whole batches or nothing, files loaded once in any order, lookups on kept tables, retention.

The landed files are made up for the tests (see ``test_ingest``).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from denryu import jobs, raw_jobs
from denryu.operators import merge as M
from denryu.operators import quality as Q
from denryu.operators.normalize import NORMALIZERS
from denryu.plans import audit, refresh
from denryu.plans import ingest as I
from denryu.plans.star import ASSET_SCHEMA, TABLE_SCHEMAS, Warehouse
from denryu.specs import FEEDS, SOURCES
from tests.test_ingest import LINE, files

T1, T2, T3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)


def tables(warehouse: Warehouse) -> dict[str, list]:
    return {t: sorted(map(str, warehouse.read(t).collect())) for t in TABLE_SCHEMAS}


def test_a_batch_that_breaks_a_rule_changes_no_table(spark, files, tmp_path):
    twice = spark.createDataFrame([(i, "intertie", LINE, LINE, None, None, None, None, None, {}, T1, T1) for i in (7, 8)], ASSET_SCHEMA)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.init_tables(twice)
    before = tables(warehouse)
    with pytest.raises(audit.RefusedWrite, match="dim_asset"):
        I.ingest_feed(warehouse, *files, "occto_intertie")
    assert tables(warehouse) == before


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    first, second = (Warehouse(spark, str(tmp_path)) for _ in range(2))
    areas = M.seed_areas(first.read("dim_area"))
    with pytest.raises(RuntimeError, match="another job"), first.batch():
        first.overwrite("dim_area", areas)
        second.overwrite("dim_area", areas.limit(3))
    assert first.read("dim_area").count() == 3
    (tmp_path / "versions-main" / "00000009.json").write_text('{"number"')  # a writer that was lost
    first.overwrite("dim_area", areas)
    assert second.read("dim_area").count() == 10


def test_refreshes_in_any_order_equal_one_batch(spark, files, tmp_path):
    landed, fetch = files
    landed, clock = landed.where("path like '/landing/%'"), F.lit(T3).cast("timestamp")
    whole = Warehouse(spark, str(tmp_path / "whole"))
    I.ingest_sources(whole, landed, fetch, clock=clock)
    steps = Warehouse(spark, str(tmp_path / "steps"))
    refresh.refresh_from_landed(steps, landed.where("path like '%/v2/%'"), fetch, clock)
    status = {r.path.split("/")[4]: r.status for r in refresh.refresh_from_landed(steps, landed, fetch, clock).collect()}
    assert status == {"v1": "loaded", "v2": "known", "v3": "failed"}
    assert tables(steps) == tables(whole)
    other = landed.withColumn("content", F.when(F.col("path").like("%/v3/%"), F.lit(b"other")).otherwise(F.col("content")))
    again = {r.path.split("/")[4]: r.status for r in refresh.refresh_from_landed(steps, other, fetch, clock).collect()}
    assert again == {"v1": "known", "v2": "known", "v3": "failed"}
    assert tables(steps) == tables(whole)


def test_asset_attributes_do_not_depend_on_the_order_of_files(spark):
    schema = ("source_file string, fetched_at timestamp, row_no int, asset_type string, asset_code string, asset_name string, area_name string, "
              "from_area_name string, to_area_name string, voltage_kv string, source_type string, metadata map<string,string>")
    rows = [("f1", T1, "old", "東京", "275kV", {"a": "1", "b": "1"}), ("f2", T2, "new", None, "500kV", {"a": "2"}), ("f3", T3, "newest", None, None, {})]
    parts = [spark.createDataFrame([(f, t, 1, "trunk_line", "C", name, area, None, None, kv, None, meta)], schema) for f, t, name, area, kv, meta in rows]
    stored, clock = spark.createDataFrame([], ASSET_SCHEMA), F.lit(T3).cast("timestamp")
    expected = M.upsert_asset(stored, parts[0].unionByName(parts[1]).unionByName(parts[2]), clock).collect()
    assert (expected[0].asset_name, expected[0].area_id, expected[0].voltage_kv, expected[0].metadata) == ("newest", 3, "500kV", {"a": "2", "b": "1"})
    for order in ((2, 0, 1), (1, 2, 0)):
        known, assets = None, stored
        for i in order:
            new = M.asset_attributes(parts[i])
            known = M.latest_attributes(known.unionByName(new) if known else new)
            assets = M.apply_attributes(assets, known, clock)
        assert assets.collect() == expected


def test_lookups_load_only_new_files_and_read_only_new_months(spark, small, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for t in ("asset_dim", "fetch_log"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    text = spark.read.parquet(f"{small}/intertie_text.parquet")
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    loaded = []
    gate = refresh.gate_feed
    monkeypatch.setattr(refresh, "gate_feed", lambda text, spec: loaded.append({r[0] for r in text.select("source_file").distinct().collect()}) or gate(text, spec))
    for part in (~late, late):
        text.where(part).write.mode("append").parquet(f"{folder}/intertie_text.parquet")
        found = jobs.query_intertie_flow(spark, folder, limit=100)
        assert jobs.query_intertie_flow(spark, folder, limit=100).collect() == found.collect()
    assert len(loaded) == 2 and not loaded[0] & loaded[1]
    facts = jobs.kept_facts(spark, folder, "occto_intertie")
    columns = ["market_ts_jst", "asset_code", "actual_flow_mw", "source_file"]
    assert sorted(facts.select(columns).collect()) == sorted(jobs.load_intertie(spark, folder).select(columns).collect())
    months = {f.split("ts_month=")[1][:7] for f in found.inputFiles() if "ts_month=" in f}
    assert len(months) == 1 < len({f.split("ts_month=")[1][:7] for f in facts.inputFiles()})

    text.where(late).write.mode("overwrite").parquet(f"{folder}/intertie_text.parquet")  # replaced, not extended
    assert sorted(jobs.kept_facts(spark, folder, "occto_intertie").select(columns).collect()) == sorted(jobs.load_intertie(spark, folder).select(columns).collect())


def test_retention_drops_months_and_cuts_one(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.init_tables()
    days = [dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 9, 23, 30), dt.datetime(2026, 2, 10), dt.datetime(2026, 3, 1)]
    facts = spark.createDataFrame([(t, "東京", i) for i, t in enumerate(days)], "market_ts_jst timestamp_ntz, area_name string, snapshot_id long")
    warehouse.merge_facts("fact_reserve_ratio_30m", facts)
    snapshots = [(0, dt.date(2026, 1, 5)), (2, dt.date(2026, 1, 6)), (9, dt.date(2026, 3, 9))]
    warehouse.overwrite("source_snapshot", spark.createDataFrame(snapshots, "snapshot_id long, biz_date date"))
    untouched = warehouse.read("fact_reserve_ratio_30m", ["2026-03"]).inputFiles()
    branch = warehouse.fork("short")
    counts = {r.table_name: (r.kept, r.dropped) for r in audit.apply_retention(branch, dt.date(2026, 3, 12), 30).collect()}
    assert counts["fact_reserve_ratio_30m"] == (2, 2) and counts["source_snapshot"] == (2, 1)
    kept = branch.read("fact_reserve_ratio_30m")
    assert sorted(r.market_ts_jst for r in kept.collect()) == days[2:] and branch.read("fact_reserve_ratio_30m", ["2026-03"]).inputFiles() == untouched
    assert warehouse.read("fact_reserve_ratio_30m").count() == 4


def test_one_aggregate_finds_what_the_single_checks_find(spark, small):
    for source in SOURCES:
        normalized = NORMALIZERS[source](jobs.text_table(spark, small, source))
        rows, spec = normalized.rows.cache(), FEEDS[source]
        found = Q.file_checks(rows.withColumn("bad_time", F.lit(False)), spec).collect()
        for rule, check in {"unique": Q.duplicate_keys, "not_null": Q.not_null_check, "range": Q.range_check, "gaps": Q.time_gaps}.items():
            assert {r.source_file for r in found if r[rule]} == {r.source_file for r in check(rows, spec).collect()}, (source, rule)


@pytest.fixture()
def assets_twice(spark, small, files, tmp_path):
    """A folder of input tables in which the stored line is registered under three ids."""
    spark.read.parquet(f"{small}/intraday_text.parquet").write.parquet(f"{tmp_path}/intraday_text.parquet")
    for name, table in zip(("landed_files", "fetch_log"), files):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    twice = [(i, "intertie", LINE, name, None, 1, 2, None, None, {}, T1, at) for i, name, at in ((7, "old", T1), (9, "new", T2), (8, "new", T2))]
    spark.createDataFrame(twice, ASSET_SCHEMA).write.parquet(f"{tmp_path}/asset_dim.parquet")
    return str(tmp_path)


def test_lookups_take_assets_registered_under_several_ids(spark, assets_twice):
    store = jobs.kept_store(spark, assets_twice, "jepx_intraday")
    assert [(r.asset_id, r.asset_name) for r in store.read("dim_asset").collect()] == [(8, "new")]


def test_ingest_takes_assets_registered_under_several_ids(spark, assets_twice):
    assert raw_jobs.ingest_intertie_files(spark, assets_twice).count() == 288
