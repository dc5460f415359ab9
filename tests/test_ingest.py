"""Landed files built here → ingest → stored star tables → queries.

The files are made up for the tests: one day of intertie flows in two versions.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from denryu import raw_jobs
from denryu.plans import ingest as I
from denryu.plans import queries as QY
from denryu.plans.audit import lineage_audit
from denryu.plans.star import Warehouse
from denryu.sources.landing import raw_manifest, raw_scan

LANDED = "path string, modification_time timestamp, length bigint, content binary"
FETCH = ("fetch_id bigint, source_name string, biz_date date, mode string, saved_path string, raw_filename string, "
         "http_status int, content_type string, fetched_at timestamp, encoding string, metadata map<string,string>")
LINE = "北海道・本州間電力連系設備"


def intertie_file(values):
    head = '"連系線","対象日付","対象時刻","潮流実績"\r\n'
    body = "".join(f'"{LINE}","2026/03/15","{h:02d}:{m:02d}","{v}"\r\n' for (h, m), v in values)
    return (head + body).encode("cp932")


def slots(n):
    return [((i * 5) // 60, (i * 5) % 60) for i in range(n)]


@pytest.fixture()
def files(spark):
    v1 = intertie_file(zip(slots(288), [100.0] * 288))
    v2 = intertie_file(zip(slots(12), [200.0] * 12))
    bad = intertie_file([((0, 0), 1.0), ((0, 5), 1.0), ((24, 30), 1.0)])
    t1, t2 = dt.datetime(2026, 3, 15, 18), dt.datetime(2026, 3, 16, 18)
    base = "/landing/occto_intertie/2026-03-15"
    landed = spark.createDataFrame([
        (f"{base}/v1/intertie-20260315-01-x.csv", t1, len(v1), bytearray(v1)),
        (f"{base}/v2/intertie-20260315-01-x.csv", t2, len(v2), bytearray(v2)),
        (f"{base}/v3/intertie-20260315-01-x.csv", t2, len(bad), bytearray(bad)),
        ("/elsewhere/readme.txt", t1, 1, bytearray(b"x")),
    ], LANDED)
    fetch = spark.createDataFrame([
        (1, "occto_intertie", dt.date(2026, 3, 15), "daily", f"{base}/v1/intertie-20260315-01-x.csv", "x.csv", None, None,
         t1, "", {"line_name": LINE}),
        (2, "occto_intertie", dt.date(2026, 3, 15), "now", f"{base}/v2/intertie-20260315-01-x.csv", "x.csv", None, None,
         t2, "", {}),
    ], FETCH)
    return landed, fetch


def test_scan_and_manifest(spark, files):
    landed, fetch = files
    scanned = raw_scan(landed.drop("content"))
    assert scanned.count() == 3
    assert {r["version"] for r in scanned.collect()} == {"v1", "v2", "v3"}
    m = {r["path"].split("/")[4]: r for r in raw_manifest(landed, fetch).collect()}
    assert m["v2"]["mode"] == "now" and len(m["v2"]["raw_sha256"]) == 64
    assert m["v3"]["mode"] is None and m["v3"]["fetched_at"] == dt.datetime(2026, 3, 16, 18)


def test_ingest_revision_idempotency_and_lineage(spark, files):
    landed, fetch = files
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="denryu-wh-"))
    wh.init_tables()
    status = {r["path"].split("/")[4]: r for r in I.ingest_feed(wh, landed, fetch, "occto_intertie").collect()}
    assert status["v1"]["status"] == "loaded" and status["v1"]["row_count"] == 288
    assert status["v2"]["status"] == "loaded"
    assert status["v3"]["status"] == "failed" and status["v3"]["failed_rule"] == "reject"
    facts = I.ingest_result(wh, "occto_intertie")
    rows = {r["market_ts_jst"]: (r["actual_flow_mw"], r["raw_relpath"].split("/")[2]) for r in facts.collect()}
    assert len(rows) == 288
    assert rows[dt.datetime(2026, 3, 15, 0, 0)] == (200.0, "v2")
    assert rows[dt.datetime(2026, 3, 15, 23, 55)] == (100.0, "v1")
    before = sorted(facts.collect())
    I.ingest_feed(wh, landed, fetch, "occto_intertie")
    assert sorted(I.ingest_result(wh, "occto_intertie").collect()) == before
    assert wh.read("source_snapshot").count() == 2
    assets = wh.read("dim_asset").collect()
    assert [(a["asset_code"], a["from_area_id"], a["to_area_id"]) for a in assets] == [(LINE, 1, 2)]
    manifest = raw_manifest(landed, fetch).join(raw_scan(landed.drop("content")).select("path", "raw_relpath"), "path")
    assert lineage_audit(wh, manifest).count() == 0
    areas = wh.read("dim_area")
    top = QY.query_intertie_flow(wh.read("fact_intertie_flow_5m"), wh.read("dim_asset"), areas,
                                 to_ts="2026-03-15 00:05:00", limit=5).collect()
    assert [r["market_ts_jst"] for r in top] == [dt.datetime(2026, 3, 15, 0, 5), dt.datetime(2026, 3, 15, 0, 0)]
    assert top[0]["from_area"] == "北海道" and top[0]["to_area"] == "東北"
    prof = QY.intertie_day_profile(wh.read("fact_intertie_flow_5m"), wh.read("dim_asset"), LINE, "2026-03-15")
    assert prof.count() == 288


def test_limits_are_checked():
    for bad in (0, 5001, -1, True, 1.5):
        with pytest.raises(ValueError):
            QY.check_limit(bad)
    assert QY.check_limit(None) is None and QY.check_limit(5000) == 5000


def test_dry_run_writes_nothing(spark, files):
    landed, fetch = files
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="denryu-wh-") + "/w")
    out = I.ingest_feed(wh, landed, fetch, "occto_intertie", dry_run=True)
    assert {r["status"] for r in out.collect()} == {"skipped", "failed"}
    assert not wh.exists("fact_intertie_flow_5m")
    assert F is not None


def test_gate_names_the_first_broken_rule_of_a_landed_file(spark):
    good = intertie_file(zip(slots(288), [100.0] * 288))
    contents = {
        "good": good,
        "renamed_header": good.replace("潮流実績".encode("cp932"), "潮流".encode("cp932")),
        "extra_header": good.replace('潮流実績"'.encode("cp932"), '潮流実績","備考"'.encode("cp932")),
        "gap": intertie_file([v for v in zip(slots(288), [100.0] * 288) if v[0] != (12, 0)]),
        "empty": b"",
    }
    base, at = "/landing/occto_intertie/2026-03-15", dt.datetime(2026, 3, 15, 18)
    landed = spark.createDataFrame([(f"{base}/{v}/intertie.csv", at, len(c), bytearray(c)) for v, c in contents.items()], LANDED)
    gated = I.gate_landed(I.read_landed(landed, spark.createDataFrame([], FETCH)), "occto_intertie", load_rules=False)
    assert {r.source_file.split("/")[-2]: r.failed_rule for r in gated.status.collect()} == {
        "good": None, "renamed_header": "schema", "extra_header": "schema", "gap": "gaps", "empty": "reject",
    }


def test_quarantine_holds_every_failing_file_once(spark, small):
    status = {r.source_file: r for r in raw_jobs.quality_gate(spark, small).collect()}
    landed = {r.path for r in raw_jobs.landed(spark, small).select("path").collect()}
    assert landed <= status.keys()
    held = raw_jobs.quarantine_bad_files(spark, small).collect()
    assert sorted((r.source_file, r.failed_rule) for r in held) == sorted((f, r.failed_rule) for f, r in status.items() if r.status == "fail")


def test_batch_reports_each_file_once_and_days_without_files(spark, files, tmp_path):
    landed, fetch = files
    days = spark.createDataFrame([(dt.date(2026, 3, 15),), (dt.date(2026, 3, 16),)], "biz_date date")
    wh = Warehouse(spark, str(tmp_path / "star"))
    status, missing = I.ingest_batch(wh, landed, fetch, days, ("occto_intertie",), dry_run=True)
    assert sorted((r.path.split("/")[-2], r.status) for r in status.collect()) == [("v1", "skipped"), ("v2", "skipped"), ("v3", "failed")]
    assert [tuple(r) for r in missing.collect()] == [("occto_intertie", dt.date(2026, 3, 16))]


def test_snapshot_keeps_the_encoding_of_its_first_fetch(files):
    landed, fetch = files
    again = fetch.where("fetch_id = 1").withColumns({"fetch_id": F.lit(9).cast("long"), "encoding": F.lit("cp932"), "mode": F.lit("now"), "http_status": F.lit(200),
                                                     "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 1 DAY"), "metadata": F.create_map(F.lit("try"), F.lit("2"))})
    log = fetch.unionByName(again)
    read = I.read_landed(landed, log)
    rows = I.snapshot_rows(read.manifest, read.lines, log.select(F.col("saved_path").alias("path")), log, require_fetch=True).collect()
    first = next(r for r in rows if "/v1/" in r.raw_relpath)
    assert len(rows) == 2 and (first.mode, first.encoding, first.http_status) == ("daily", "", 200)
    assert first.metadata == {"line_name": LINE, "try": "2"}
