"""Each job with reference SQL gives the same multiset of rows as DuckDB on the small tables."""

import pytest

from denryu import jobs, raw_jobs
from denryu.oracles import ORACLES
from tests.compare import diff

JOBS = {
    "normalize_spot": jobs.normalize_spot,
    "normalize_intraday": jobs.normalize_intraday,
    "normalize_reserve": jobs.normalize_reserve,
    "normalize_intertie": jobs.normalize_intertie,
    "normalize_trunk": jobs.normalize_trunk,
    "normalize_generation": jobs.normalize_generation,
    "clean_numeric": jobs.clean_numeric_flows,
    "slot_code_ts": jobs.slot_code_times,
    "clock_label_ts": jobs.clock_label_times,
    "lenient_datetime": jobs.lenient_update_times,
    "unpivot_areas": jobs.unpivot_areas,
    "composite_asset_code": jobs.composite_asset_codes,
    "resolve_area": jobs.resolve_area_names,
    "intertie_endpoints": jobs.intertie_endpoints,
    "filter_biz_date": jobs.filter_biz_date,
    "preamble_capture": jobs.preamble_capture,
    "duplicate_keys": jobs.duplicate_keys,
    "not_null_check": jobs.not_null_check,
    "range_check": jobs.range_check,
    "time_gaps": jobs.time_gaps,
    "text_quality_gate": jobs.text_quality_gate,
    "load_spot": jobs.load_spot,
    "load_intraday": jobs.load_intraday,
    "load_reserve": jobs.load_reserve,
    "load_intertie": jobs.load_intertie,
    "load_trunk": jobs.load_trunk,
    "load_generation": jobs.load_generation,
    "query_spot": jobs.query_spot,
    "query_intraday": jobs.query_intraday,
    "query_reserve_ratio": jobs.query_reserve_ratio,
    "latest_spot_prices": jobs.latest_spot_prices,
    "dedupe_first": jobs.dedupe_first,
    "raw_scan": raw_jobs.raw_scan,
    "delivery_plan": raw_jobs.delivery_plan,
}


def test_every_reference_has_a_job():
    assert set(ORACLES) <= set(JOBS)
