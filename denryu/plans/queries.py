"""The lookup queries over the stored star tables.

Each query takes the fact table and the dimensions it joins as DataFrames and returns a
lazy DataFrame: filters only for the arguments given, broadcast joins to the dimensions
(areas and markets are fixed-size tables; assets are broadcast only after a size check)
and a top-k sort, which Spark plans as ``TakeOrderedAndProject``.  When the fact table
is read from storage it carries ``ts_month``; time bounds are then also applied to that
column so whole month folders are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.operators.files import BROADCAST_FILE_ROWS
from denryu.specs import DEFAULT_LIMIT, MAX_LIMIT

if TYPE_CHECKING:
    from denryu.plans.star import Warehouse

TimeArg = dt.datetime | str | None


def check_limit(limit: int | None) -> int | None:
    """Validate a row limit: 1 … 5000, or ``None`` for bulk export with no limit."""
    if limit is None:
        return None
    if isinstance(limit, bool) or not isinstance(limit, int) or not (1 <= limit <= MAX_LIMIT):
        raise ValueError(f"limit must be an integer between 1 and {MAX_LIMIT}, got {limit!r}")
    return limit


def _ts(value: TimeArg) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def time_filter(facts: DataFrame, from_ts: TimeArg, to_ts: TimeArg, col: str = "market_ts_jst") -> DataFrame:
    """Inclusive bounds on market time, plus month-partition bounds when stored."""
    out = facts
    has_month = "ts_month" in facts.columns
    if from_ts is not None:
        out = out.where(F.col(col) >= _ts(from_ts))
        if has_month:
            out = out.where(F.col("ts_month") >= F.date_format(_ts(from_ts), "yyyy-MM"))
    if to_ts is not None:
        out = out.where(F.col(col) <= _ts(to_ts))
        if has_month:
            out = out.where(F.col("ts_month") <= F.date_format(_ts(to_ts), "yyyy-MM"))
    return out


def _top(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered


def newest_first(warehouse: Warehouse, table: str, query: Callable[[DataFrame], DataFrame], limit: int | None) -> DataFrame:
    """The result of a ``query`` that orders facts newest first, read from as few of the newest months as fill its ``limit``."""
    months, n = warehouse.months(table)[::-1], 1
    while limit is not None and n < len(months):
        result = query(warehouse.read(table, months[:n]))
        if result.count() >= limit:
            return result
        n *= 4
    return query(warehouse.read(table))


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_FILE_ROWS) -> DataFrame:
    """Broadcast a dimension only when a count proves it small; else leave it to the planner."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def query_spot(facts: DataFrame, areas: DataFrame, markets: DataFrame, *, from_ts: TimeArg = None,
               to_ts: TimeArg = None, area: str | None = None, limit: int | None = DEFAULT_LIMIT,
               asset: str | None = None) -> DataFrame:
    """Day-ahead prices and volumes by slot and area, newest first.

    ``asset`` is accepted and ignored.  Facts whose area or market is not in its
    dimension are left out.  Order: time descending, then area display order.
    """
    limit = check_limit(limit)
    f = time_filter(facts, from_ts, to_ts)
    a = areas.select("area_id", "area_name", "display_order")
    if area is not None:
        a = a.where(F.col("area_name") == F.lit(area))
    m = markets.where(F.col("market_code") == "jepx_spot").select("market_code")
    joined = (
        f.drop("area_name")
        .join(F.broadcast(a), "area_id")
        .join(F.broadcast(m), "market_code")
    )
    result = joined.select(
        "market_ts_jst",
        "area_name",
        "system_price_jpy_per_kwh",
        "area_price_jpy_per_kwh",
        "sell_bid_volume_kwh",
        "buy_bid_volume_kwh",
        "contracted_volume_kwh",
        "display_order",
    )
    return _top(result, [F.col("market_ts_jst").desc(), F.col("display_order")], limit).drop("display_order")


def query_intraday(facts: DataFrame, *, from_ts: TimeArg = None, to_ts: TimeArg = None,
                   limit: int | None = DEFAULT_LIMIT, area: str | None = None,
                   asset: str | None = None) -> DataFrame:
    """Intraday OHLC, average, volume and count per slot, newest first (no join)."""
    limit = check_limit(limit)
    f = time_filter(facts, from_ts, to_ts)
    result = f.select(
        "market_ts_jst",
        "open_price_jpy_per_kwh",
        "high_price_jpy_per_kwh",
        "low_price_jpy_per_kwh",
        "close_price_jpy_per_kwh",
        "average_price_jpy_per_kwh",
        "total_contracted_volume_kwh",
        "contract_count",
    )
    return _top(result, [F.col("market_ts_jst").desc()], limit)


def query_reserve_ratio(facts: DataFrame, areas: DataFrame, *, from_ts: TimeArg = None, to_ts: TimeArg = None,
                        area: str | None = None, limit: int | None = DEFAULT_LIMIT,
                        asset: str | None = None) -> DataFrame:
    """Reserve rates and margins by slot and area, newest first."""
    limit = check_limit(limit)
    f = time_filter(facts, from_ts, to_ts)
    a = areas.select("area_id", "area_name", "display_order")
    if area is not None:
        a = a.where(F.col("area_name") == F.lit(area))
    joined = f.drop("area_name").join(F.broadcast(a), "area_id")
    result = joined.select(
        "market_ts_jst",
        "area_name",
        "block_no",
        "block_reserve_rate_pct",
        "block_reserve_mw",
        "area_reserve_mw",
        "area_demand_mw",
        "area_supply_mw",
        "display_order",
    )
    return _top(result, [F.col("market_ts_jst").desc(), F.col("display_order")], limit).drop("display_order")


def _asset_filter(df: DataFrame, asset: str | None) -> DataFrame:
    if asset is None:
        return df
    return df.where((F.col("asset_name") == F.lit(asset)) | (F.col("asset_code") == F.lit(asset)))


def query_intertie_flow(facts: DataFrame, assets: DataFrame, areas: DataFrame, *, from_ts: TimeArg = None,
                        to_ts: TimeArg = None, asset: str | None = None, limit: int | None = DEFAULT_LIMIT,
                        area: str | None = None) -> DataFrame:
    """5-minute intertie flows with both end areas, newest first.

    Facts join their asset (inner) and the asset's from and to areas (left).  Order: time
    descending, then asset name and code in binary string order.
    """
    limit = check_limit(limit)
    f = time_filter(facts, from_ts, to_ts)
    a = _asset_filter(
        assets.where(F.col("asset_type") == "intertie").select(
            "asset_type", "asset_code", "asset_name", "from_area_id", "to_area_id"
        ),
        asset,
    )
    frm = areas.select(F.col("area_id").alias("from_area_id"), F.col("area_name").alias("from_area"))
    to = areas.select(F.col("area_id").alias("to_area_id"), F.col("area_name").alias("to_area"))
    joined = (
        f.join(sized_broadcast(a), ["asset_type", "asset_code"])
        .join(F.broadcast(frm), "from_area_id", "left")
        .join(F.broadcast(to), "to_area_id", "left")
    )
    result = joined.select("market_ts_jst", "asset_name", "asset_code", "from_area", "to_area", "actual_flow_mw")
    order = [F.col("market_ts_jst").desc(), F.col("asset_name"), F.col("asset_code")]
    return _top(result, order, limit)


def query_trunk_flow(facts: DataFrame, assets: DataFrame, areas: DataFrame, *, from_ts: TimeArg = None,
                     to_ts: TimeArg = None, area: str | None = None, asset: str | None = None,
                     limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Half-hour trunk-line flows by area and line, newest first; voltage from the asset."""
    limit = check_limit(limit)
    f = time_filter(facts, from_ts, to_ts)
    a = _asset_filter(
        assets.where(F.col("asset_type") == "trunk_line").select("asset_code", "asset_name", "voltage_kv"), asset
    )
    ar = areas.select("area_id", "area_name", "display_order")
    if area is not None:
        ar = ar.where(F.col("area_name") == F.lit(area))
    joined = f.join(sized_broadcast(a), "asset_code").join(F.broadcast(ar), "area_id")
    result = joined.select(
        "market_ts_jst", "area_name", "asset_name", "asset_code", "voltage_kv", "flow_mw", "display_order"
    )
    order = [F.col("market_ts_jst").desc(), F.col("display_order"), F.col("asset_name"), F.col("asset_code")]
    return _top(result, order, limit).drop("display_order")


def query_generation_unit(facts: DataFrame, assets: DataFrame, areas: DataFrame, *, from_ts: TimeArg = None,
                          to_ts: TimeArg = None, area: str | None = None, asset: str | None = None,
                          limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Half-hour unit generation with fuel, daily total and update time, newest first.

    Unit names repeat across plants, so the asset code breaks ties after the name.
    """
    limit = check_limit(limit)
    f = time_filter(facts, from_ts, to_ts)
    a = _asset_filter(
        assets.where(F.col("asset_type") == "generation_unit").select("asset_code", "asset_name", "source_type"),
        asset,
    )
    ar = areas.select("area_id", "area_name", "display_order")
    if area is not None:
        ar = ar.where(F.col("area_name") == F.lit(area))
    joined = f.join(sized_broadcast(a), "asset_code").join(F.broadcast(ar), "area_id")
    result = joined.select(
        "market_ts_jst",
        "area_name",
        "asset_code",
        "asset_name",
        "source_type",
        "generation_kwh",
        "daily_total_kwh",
        "updated_at_jst",
        "display_order",
    )
    order = [F.col("market_ts_jst").desc(), F.col("display_order"), F.col("asset_name"), F.col("asset_code")]
    return _top(result, order, limit).drop("display_order")


def latest_spot_prices(facts: DataFrame, areas: DataFrame, markets: DataFrame, rows: int = 48) -> DataFrame:
    """The newest ``rows`` day-ahead area prices overall (not per area)."""
    top = query_spot(facts, areas, markets, limit=rows)
    return top.select("area_name", "market_ts_jst", "area_price_jpy_per_kwh")


def intertie_day_profile(facts: DataFrame, assets: DataFrame, asset_code: str, day: dt.date | str) -> DataFrame:
    """Every 5-minute flow of one line over one day (half-open), in time order."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(1), start)
    f = facts.where((F.col("asset_code") == F.lit(asset_code)) & (F.col("market_ts_jst") >= start)
                    & (F.col("market_ts_jst") < end))
    if "ts_month" in facts.columns:
        f = f.where(F.col("ts_month") == F.date_format(start, "yyyy-MM"))
    a = assets.where((F.col("asset_type") == "intertie") & (F.col("asset_code") == F.lit(asset_code)))
    joined = f.join(F.broadcast(a.select("asset_type", "asset_code", "asset_name")), ["asset_type", "asset_code"])
    return joined.select("asset_name", "market_ts_jst", "actual_flow_mw").orderBy("market_ts_jst")


def reserve_lineage(facts: DataFrame, areas: DataFrame, snapshots: DataFrame, area: str = "東京",
                    rows: int = 96) -> DataFrame:
    """The newest ``rows`` reserve rates of one area with the hash and path of their file.

    ``facts`` carry ``snapshot_id``; each joins its area and snapshot (inner).  The
    snapshot table grows with every fetch, so it is joined by key, not broadcast blindly.
    """
    a = areas.where(F.col("area_name") == F.lit(area)).select("area_id", "area_name")
    s = snapshots.select("snapshot_id", "raw_sha256", "raw_relpath")
    joined = facts.drop("area_name").join(F.broadcast(a), "area_id").join(s, "snapshot_id")
    result = joined.select("area_name", "market_ts_jst", "block_reserve_rate_pct", "raw_sha256", "raw_relpath")
    return result.orderBy(F.col("market_ts_jst").desc()).limit(rows)
