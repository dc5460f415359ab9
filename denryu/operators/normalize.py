"""Feed normalisation: landed text rows → typed, timestamped rows per feed.

Each ``normalize_<feed>`` takes the feed's text rows (every cell a string, tagged with
``source_file``, ``biz_date``, ``fetched_at`` and ``row_no``) and returns a
:class:`Normalized` pair: the typed rows and the files it rejected, with a reason.  A file
is rejected as a whole when it holds no row for its business day (market feeds), has no
slot columns (wide feeds) or has a row whose timestamp cannot be formed; its rows are then
left out entirely.

Everything is expressed with built-in column functions and one per-file aggregate, so
the work is a narrow scan/project per partition plus one small aggregate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.functions import clean_numeric, clock_label_ts, composite_code, lenient_datetime, parse_day, slot_code_ts
from denryu.operators.files import join_file_table
from denryu.operators.lookups import intertie_from, intertie_to
from denryu.specs import GENERATION, INTERTIE, INTRADAY, MARKET_AREAS, RESERVE, SPOT, TRUNK

FILE_COLS = ("source_file", "biz_date", "fetched_at", "row_no")

SPOT_MEASURES = (
    "sell_bid_volume_kwh",
    "buy_bid_volume_kwh",
    "contracted_volume_kwh",
    "sell_block_bid_volume_kwh",
    "sell_block_contract_volume_kwh",
    "buy_block_bid_volume_kwh",
    "buy_block_contract_volume_kwh",
)
INTRADAY_MEASURES = (
    "open_price_jpy_per_kwh",
    "high_price_jpy_per_kwh",
    "low_price_jpy_per_kwh",
    "close_price_jpy_per_kwh",
    "average_price_jpy_per_kwh",
    "total_contracted_volume_kwh",
    "contract_count",
)
RESERVE_MEASURES = (
    "block_demand_mw",
    "block_supply_mw",
    "block_reserve_mw",
    "block_reserve_rate_pct",
    "block_usage_rate_pct",
    "area_demand_mw",
    "area_supply_mw",
    "area_reserve_mw",
)

REJECT_SCHEMA = "source_name string, source_file string, reason string"

# Reject reasons, in the order a file is tested.
NO_ROWS_FOR_DAY = "no_rows_for_biz_date"
NO_SLOT_COLUMNS = "no_slot_columns"
BAD_TIMESTAMP = "bad_timestamp"

TRUNK_SLOT = r"^[0-9]{2}:[0-9]{2}$"
GENERATION_SLOT = r"^[0-9]{2}:[0-9]{2}\[kWh\]$"


@dataclass
class Normalized:
    """Typed rows of one feed and the files rejected while forming them.

    ``kept`` holds the rows of all files, those with ``bad_time`` included, so that a caller who checks
    whole files anyway needs no look at the rejects first.  ``rows`` leaves the rejected files out.
    """

    source_name: str
    kept: DataFrame
    rejects: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        return join_file_table(self.kept.drop("bad_time"), self.rejects.select("source_file"), "left_anti")


def biz_day_text(biz_date: Column | str) -> Column:
    """The business day written ``YYYY/MM/DD``, the form market files use."""
    c = F.col(biz_date) if isinstance(biz_date, str) else biz_date
    return F.date_format(c, "yyyy/MM/dd")


def _finish(source_name: str, staged: DataFrame, shape: Callable[[DataFrame], DataFrame], *, kept: bool = False,
            slots: bool = False) -> Normalized:
    """Find the files to reject, and shape the kept rows.

    ``staged`` carries ``_keep`` (row belongs to the output), ``bad_time`` (a kept row whose
    timestamp failed) and optionally ``_slots`` (the row has slot columns).
    """
    aggs = [F.max(F.col("bad_time").cast("int")).alias("_any_err")]
    if kept:
        aggs.append(F.max(F.col("_keep").cast("int")).alias("_any_keep"))
    if slots:
        aggs.append(F.max(F.col("_slots").cast("int")).alias("_any_slots"))
    per_file = staged.groupBy("source_file").agg(*aggs)
    reason = F.lit(None).cast("string")
    # Later `when`s wrap earlier ones, so the first applicable reason wins.
    reason = F.when(F.col("_any_err") == 1, F.lit(BAD_TIMESTAMP)).otherwise(reason)
    if slots:
        reason = F.when(F.col("_any_slots") == 0, F.lit(NO_SLOT_COLUMNS)).otherwise(reason)
    if kept:
        reason = F.when(F.col("_any_keep") == 0, F.lit(NO_ROWS_FOR_DAY)).otherwise(reason)
    rejects = (
        per_file.select(F.lit(source_name).alias("source_name"), "source_file", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return Normalized(source_name, shape(staged.where("_keep")), rejects)


def normalize_spot(text: DataFrame) -> Normalized:
    """Day-ahead lines of the file's business day → one row per slot and market area.

    Keeps rows whose ``delivery_date`` text equals the business day as ``YYYY/MM/DD``;
    the slot code gives the slot start; each line becomes nine area rows, the system
    price and volumes repeating on each.
    """
    keep = F.coalesce(F.col("delivery_date") == biz_day_text("biz_date"), F.lit(False))
    ts, err = slot_code_ts("delivery_date", "slot_code")
    staged = text.select(
        *FILE_COLS,
        keep.alias("_keep"),
        F.when(keep, ts).alias("market_ts_jst"),
        (keep & err).alias("bad_time"),
        clean_numeric("system_price_jpy_per_kwh").alias("system_price_jpy_per_kwh"),
        *[clean_numeric(m).alias(m) for m in SPOT_MEASURES],
        F.array(
            *[
                F.struct(F.lit(name).alias("area_name"), F.col(f"area_price_{code}").alias("area_price"))
                for code, name in MARKET_AREAS
            ]
        ).alias("_areas"),
    )
    head = [*FILE_COLS, "bad_time", "market_ts_jst"]

    def per_area(rows: DataFrame) -> DataFrame:
        areas = rows.select(*head, F.inline("_areas"), "system_price_jpy_per_kwh", *SPOT_MEASURES)
        price = clean_numeric("area_price").alias("area_price_jpy_per_kwh")
        return areas.select(*head, "area_name", "system_price_jpy_per_kwh", price, *SPOT_MEASURES)

    return _finish(SPOT.source_name, staged, per_area, kept=True)


def normalize_intraday(text: DataFrame) -> Normalized:
    """Intraday lines of the file's business day → one OHLC row per slot.

    ``contract_count`` stays a double here; it becomes an integer when loaded.
    """
    keep = F.coalesce(F.col("trade_date") == biz_day_text("biz_date"), F.lit(False))
    ts, err = slot_code_ts("trade_date", "slot_code")
    staged = text.select(
        *FILE_COLS,
        keep.alias("_keep"),
        F.when(keep, ts).alias("market_ts_jst"),
        (keep & err).alias("bad_time"),
        *[clean_numeric(m).alias(m) for m in INTRADAY_MEASURES],
    )
    return _finish(INTRADAY.source_name, staged, lambda rows: rows.drop("_keep"), kept=True)


def normalize_reserve(text: DataFrame) -> Normalized:
    """Reserve block lines → one row per half-hour and area; every row is kept.

    Labels are slot ends (``00:30`` … ``24:00``) and are kept as written; ``24:00`` is the
    next midnight.  ``area_name`` and ``block_no`` stay text, untrimmed.
    """
    ts, err = clock_label_ts("target_date", "clock_label")
    staged = text.select(
        *FILE_COLS,
        F.lit(True).alias("_keep"),
        ts.alias("market_ts_jst"),
        err.alias("bad_time"),
        "area_name",
        "block_no",
        *[clean_numeric(m).alias(m) for m in RESERVE_MEASURES],
    )
    return _finish(RESERVE.source_name, staged, lambda rows: rows.drop("_keep"))


def normalize_intertie(text: DataFrame) -> Normalized:
    """5-minute intertie lines → signed flows with the line's two end areas.

    No business-day filter: late rows of the day before stay.  The line name is both the
    asset code and name; an unknown line keeps its row with null end areas.
    """
    ts, err = clock_label_ts("target_date", "clock_label")
    line = F.col("line_name")
    staged = text.select(
        *FILE_COLS,
        F.lit(True).alias("_keep"),
        ts.alias("market_ts_jst"),
        err.alias("bad_time"),
        line.alias("asset_code"),
        line.alias("asset_name"),
        intertie_from(line).alias("source_area_name"),
        intertie_to(line).alias("target_area_name"),
        clean_numeric("actual_flow_mw").alias("actual_flow_mw"),
    )
    return _finish(INTERTIE.source_name, staged, lambda rows: rows.drop("_keep"))


def slot_cells(labels: str, values: str, pattern: str) -> Column:
    """Pairs ``(clock_label, value_text)`` of a wide row, keeping labels that match ``pattern``.

    Position i of the labels pairs with position i of the values (null when the values
    run short); non-slot columns such as a trailing remark are dropped.
    """
    pairs = F.transform(
        F.col(labels),
        lambda label, i: F.struct(label.alias("clock_label"), F.get(F.col(values), i).alias("value_text")),
    )
    return F.filter(pairs, lambda p: p["clock_label"].rlike(pattern))


def _normalize_wide(text: DataFrame, source_name: str, pattern: str, select_cols: list[Column],
                    out_cols: list[str]) -> Normalized:
    # A select of its own, so that Spark parses a row's cells before it is spread over its slots, not once a slot.
    parsed = text.select(
        *FILE_COLS, "target_date", parse_day("target_date").alias("_day"), *select_cols,
        slot_cells("slot_labels", "slot_values", pattern).alias("_cells"),
    )
    exploded = parsed.select("*", F.coalesce(F.size("_cells") > 0, F.lit(False)).alias("_slots"), F.explode_outer("_cells").alias("_cell"))
    ts, _ = clock_label_ts("target_date", F.col("_cell.clock_label"), day=F.col("_day"))
    has_cell = F.col("_cell").isNotNull()
    # Two steps, so that Spark forms each time once.
    timed = exploded.select("*", has_cell.alias("_keep"), F.when(has_cell, ts).alias("market_ts_jst"))
    staged = timed.select("*", (F.col("_keep") & F.col("market_ts_jst").isNull()).alias("bad_time"))
    return _finish(source_name, staged, lambda rows: rows.select("bad_time", *out_cols), slots=True)


def normalize_trunk(text: DataFrame) -> Normalized:
    """Wide trunk-line rows → one flow row per line and ``HH:MM`` column.

    The asset code is ``area|voltage|line`` (null when a part is null).
    """
    select_cols = [
        "area_name",
        composite_code("area_name", "voltage", "line_name").alias("asset_code"),
        F.col("line_name").alias("asset_name"),
        F.col("voltage").alias("voltage_kv"),
        F.col("positive_direction").alias("positive_direction_label"),
    ]
    out = [
        *FILE_COLS,
        "market_ts_jst",
        "area_name",
        "asset_code",
        "asset_name",
        "voltage_kv",
        "positive_direction_label",
        clean_numeric(F.col("_cell.value_text")).alias("flow_mw"),
    ]
    return _normalize_wide(text, TRUNK.source_name, TRUNK_SLOT, select_cols, out)


def normalize_generation(text: DataFrame) -> Normalized:
    """Wide unit-generation rows → one row per unit and ``HH:MM[kWh]`` column.

    Labels are kept as written (``00:30`` … ``24:00``, no shift).  The asset code is
    ``plant_code|unit_name``; the daily total repeats on every slot.
    """
    select_cols = [
        "area_name",
        composite_code("plant_code", "unit_name").alias("asset_code"),
        F.col("unit_name").alias("asset_name"),
        "plant_code",
        "plant_name",
        "unit_name",
        "source_type",
        clean_numeric("daily_total_kwh").alias("daily_total_kwh"),
        lenient_datetime("updated_at").alias("updated_at_jst"),
    ]
    out = [
        *FILE_COLS,
        "market_ts_jst",
        "area_name",
        "asset_code",
        "asset_name",
        "plant_code",
        "plant_name",
        "unit_name",
        "source_type",
        clean_numeric(F.col("_cell.value_text")).alias("generation_kwh"),
        "daily_total_kwh",
        "updated_at_jst",
    ]
    return _normalize_wide(text, GENERATION.source_name, GENERATION_SLOT, select_cols, out)


NORMALIZERS = {
    SPOT.source_name: normalize_spot,
    INTRADAY.source_name: normalize_intraday,
    RESERVE.source_name: normalize_reserve,
    INTERTIE.source_name: normalize_intertie,
    TRUNK.source_name: normalize_trunk,
    GENERATION.source_name: normalize_generation,
}
