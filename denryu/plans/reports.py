"""Reports over stored facts and ingest runs, each a plain function of DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from denryu.functions import clean_numeric, to_int_checked
from denryu.operators.lookups import area_name_of
from denryu.operators.merge import dedupe_first
from denryu.operators.normalize import INTRADAY_MEASURES, RESERVE_MEASURES, SPOT_MEASURES
from denryu.plans.queries import sized_broadcast
from denryu.plans.runs import delivery_plan
from denryu.specs import AREAS, INTERTIES, FeedSpec

MEASURES = {
    "jepx_spot": ("system_price_jpy_per_kwh", "area_price_jpy_per_kwh", *SPOT_MEASURES),
    "jepx_intraday": INTRADAY_MEASURES,
    "occto_reserve_ratio": ("block_no", *RESERVE_MEASURES),
    "occto_intertie": ("actual_flow_mw",),
    "occto_trunk": ("flow_mw",),
    "occto_generation_unit": ("generation_kwh", "daily_total_kwh"),
}


def series_of(spec: FeedSpec) -> Column:
    """What tells a feed's series apart: its area, its asset, or the feed's name where it has one series."""
    names = {"jepx_spot": "area_name", "occto_reserve_ratio": "area_name", "jepx_intraday": None}
    name = names.get(spec.source_name, "asset_code")
    return F.col(name) if name else F.lit(spec.source_name)


def freshness(facts: DataFrame, spec: FeedSpec) -> DataFrame:
    """The newest market time per series, and the fetch time of the file whose values that fact holds."""
    newest = facts.groupBy(series_of(spec).alias("series")).agg(
        F.max("market_ts_jst").alias("newest_ts_jst"), F.max_by("fetched_at", "market_ts_jst").alias("fetched_at")
    )
    return newest.select(F.lit(spec.fact_table).alias("table_name"), "series", "newest_ts_jst", "fetched_at")


def _stored_value(measure: str) -> Column:
    """A normalised measure as the load would store it, as a double."""
    if measure == "contract_count":
        return to_int_checked(F.coalesce(F.col(measure), F.lit(0.0)), -(2**31), 2**31 - 1)[0].cast("double")
    if measure == "block_no":
        return to_int_checked(clean_numeric(measure), -32768, 32767)[0].cast("double")
    return F.col(measure)


def revisions(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per fact, measure and file whose value differs from that of the file before it.

    ``rows`` are the normalised rows of accepted files.  Files follow each other by
    ``(fetched_at, source_file)``, and the first row of a fact within a file counts.  Two
    nulls are equal; null and a value differ.
    """
    measures = MEASURES[spec.source_name]
    versions = rows.select(
        "market_ts_jst", series_of(spec).alias("series"), "source_file", "fetched_at", "row_no",
        F.struct(*(_stored_value(m).alias(m) for m in measures)).alias("new"),
    )
    # Dealt out by fact once, for both the first row per file and the order of files.
    versions = dedupe_first(versions.repartition("series", "market_ts_jst"), ["source_file", "market_ts_jst", "series"])
    by_file = Window.partitionBy("series", "market_ts_jst").orderBy("fetched_at", "source_file")
    changed = versions.withColumns({"previous_file": F.lag("source_file").over(by_file), "old": F.lag("new").over(by_file)})
    values = F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in measures
    ))
    return (
        changed.where("previous_file is not null")
        .select("series", "market_ts_jst", "source_file", "fetched_at", "previous_file", F.inline(values))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(F.lit(spec.fact_table).alias("table_name"), "series", "market_ts_jst", "measure", "source_file", "fetched_at",
                "previous_file", "old_value", "new_value")
    )


def area_panel(spot: DataFrame, reserve: DataFrame, generation: DataFrame) -> DataFrame:
    """One row per half-hour and area that has a fact in any of the three tables.

    Spot names a half-hour by its start, the other two by its end, so theirs move back by 30
    minutes.  The three tables share one aggregate instead of two outer joins: a half-hour and
    area has one spot and one reserve fact at most, and its generation units are summed.
    """
    start = F.timestamp_add("MINUTE", F.lit(-30), F.col("market_ts_jst")).alias("slot_start_jst")
    prices, loads = ["system_price_jpy_per_kwh", "area_price_jpy_per_kwh"], ["area_demand_mw", "area_supply_mw", "block_reserve_rate_pct"]
    facts = (
        spot.select(F.col("market_ts_jst").alias("slot_start_jst"), "area_name", *prices)
        .unionByName(reserve.select(start, "area_name", *loads), allowMissingColumns=True)
        .unionByName(generation.select(start, area_name_of(F.col("area_id")).alias("area_name"), "generation_kwh"), allowMissingColumns=True)
    )
    return facts.groupBy("slot_start_jst", "area_name").agg(
        *(F.max(c).alias(c) for c in (*prices, *loads)), F.sum("generation_kwh").alias("generation_kwh"), F.count("generation_kwh").alias("unit_count")
    )


def price_spread(flows: DataFrame, ends: DataFrame, spot: DataFrame) -> DataFrame:
    """Mean flow per line and half-hour with the prices of its two end areas.

    ``ends`` has one row per ``asset_code`` with ``from_area`` and ``to_area``; an unknown end
    has no price.  The prices of a half-hour, one per market area, travel as one row.
    """
    slot = F.timestamp_add("MINUTE", -(F.minute("market_ts_jst") % 30), F.col("market_ts_jst"))
    means = flows.groupBy("asset_code", slot.alias("slot_start_jst")).agg(
        F.avg("actual_flow_mw").alias("mean_flow_mw"), F.count("*").alias("flow_count")
    )
    prices = spot.groupBy(F.col("market_ts_jst").alias("slot_start_jst")).agg(
        F.map_from_entries(F.collect_list(F.struct("area_name", "area_price_jpy_per_kwh"))).alias("prices")
    )
    priced = (
        means.join(sized_broadcast(ends), "asset_code", "left").join(prices, "slot_start_jst", "left")
        .withColumns({"from_price": F.try_element_at("prices", F.col("from_area")), "to_price": F.try_element_at("prices", F.col("to_area"))})
    )
    return priced.select("asset_code", "slot_start_jst", "from_area", "to_area", "mean_flow_mw", "flow_count", "from_price", "to_price",
                         (F.col("to_price") - F.col("from_price")).alias("price_spread"))


def run_report(days: DataFrame, sources: tuple[str, ...], status: DataFrame, scanned: DataFrame) -> DataFrame:
    """Loaded, failed and missing files per source and day of a run, also for days without a file.

    ``status`` has one row per file of the run and ``scanned`` the landed files split by path.
    A due file name is missing if no version of that day has it; a source without fixed names
    misses one file on a day when nothing landed.
    """
    key = ["source_name", "biz_date"]
    pairs = days.select("biz_date", F.explode(F.array(*map(F.lit, sources))).alias("source_name"))
    files = status.groupBy(*key).agg(
        F.count_if(F.col("status") == "loaded").alias("loaded_files"), F.count_if(F.col("status") == "failed").alias("failed_files")
    )
    landed = scanned.groupBy(*key).agg(F.collect_set("raw_filename").alias("names"))
    here = F.when(F.col("expected_file").isNull(), F.col("names").isNotNull()).otherwise(F.coalesce(F.array_contains("names", F.col("expected_file")), F.lit(False)))
    missing = delivery_plan(pairs).join(landed, key, "left").groupBy(*key).agg(F.count_if(~here).alias("missing_files"))
    counts = pairs.join(files, key, "left").join(missing, key, "left")
    return counts.select(*key, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loaded_files", "failed_files", "missing_files")))


def _start(label: str = "market_ts_jst") -> Column:
    """The start of a half-hour that its end labels."""
    return F.timestamp_add("MINUTE", F.lit(-30), F.col(label))


def _month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def unit_day_totals(generation: DataFrame) -> DataFrame:
    """Sum of each unit's half-hours per day beside the daily total that its file published.

    Every fact of a day repeats the total, so that of the file applied last counts, from its latest half-hour.
    """
    applied = F.struct("fetched_at", "source_file", "market_ts_jst")
    days = generation.groupBy("asset_code", _start().cast("date").alias("day")).agg(
        F.count("generation_kwh").alias("slot_count"), F.sum("generation_kwh").alias("slots_kwh"), F.max_by("daily_total_kwh", applied).alias("published_kwh")
    )
    return days.withColumn("difference_kwh", F.col("slots_kwh") - F.col("published_kwh"))


def unit_standstills(generation: DataFrame, assets: DataFrame) -> DataFrame:
    """Longest runs of half-hours in which a unit's output was exactly 0.

    A half-hour without an output is unknown and ends a run.  A unit has at most 48 facts a day, so its own stay in one window.
    """
    in_time = Window.partitionBy("asset_code").orderBy("market_ts_jst")
    apart = lambda other, minutes: F.timestamp_diff("MINUTE", F.col("market_ts_jst"), other) == minutes
    still = F.coalesce(F.col("generation_kwh") == 0, F.lit(False))
    rows = generation.select("asset_code", "market_ts_jst", "generation_kwh", still.alias("still")).withColumns({
        "goes_on": F.coalesce(F.lag("still").over(in_time) & apart(F.lag("market_ts_jst").over(in_time), -30), F.lit(False)),
        "restarts": F.coalesce((F.lead("generation_kwh").over(in_time) > 0) & apart(F.lead("market_ts_jst").over(in_time), 30), F.lit(False)),
    })
    runs = rows.where("still").withColumn("run", F.count_if(~F.col("goes_on")).over(in_time)).groupBy("asset_code", "run").agg(
        F.min(_start()).alias("start_jst"), F.max("market_ts_jst").alias("end_jst"),
        F.count("*").alias("half_hours"), F.max("restarts").alias("restarted"),
    )
    fuels = assets.where("asset_type = 'generation_unit'").select("asset_code", "source_type")
    return runs.drop("run").join(sized_broadcast(fuels), "asset_code")


def line_peaks(flows: DataFrame) -> DataFrame:
    """How hard each line was used per month, and its peak in either direction.

    ``flows`` has ``asset_type, asset_code, market_ts_jst, mw``.  Of equal peaks the earliest counts.
    """
    mw, time = F.col("mw"), F.col("market_ts_jst")
    forward, reverse = F.when(mw > 0, F.struct(-mw, time)), F.when(mw < 0, F.struct(mw, time))
    return flows.groupBy("asset_type", "asset_code", _month(time).alias("month")).agg(
        F.count("*").alias("flow_count"), F.avg(F.abs(mw)).alias("mean_abs_mw"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY abs(mw))").alias("p95_abs_mw"),
        F.min_by(mw, forward).alias("peak_forward_mw"), F.min_by(time, forward).alias("peak_forward_ts"),
        F.min_by(mw, reverse).alias("peak_reverse_mw"), F.min_by(time, reverse).alias("peak_reverse_ts"),
    )


def capture_prices(generation: DataFrame, spot: DataFrame) -> DataFrame:
    """Output per month, area and fuel, and what the day-ahead market paid for it.

    ``generation`` has ``market_ts_jst, area_name, source_type, generation_kwh``.  Output is summed per half-hour before it
    meets the prices.  Output without a price counts in ``generation_kwh`` only.
    """
    start = F.col("start_jst")
    output = generation.where("generation_kwh is not null").groupBy(_start().alias("start_jst"), "area_name", "source_type").agg(F.sum("generation_kwh").alias("kwh"))
    prices = spot.select(F.col("market_ts_jst").alias("start_jst"), "area_name", F.col("area_price_jpy_per_kwh").alias("price")).where("price is not null")
    zero = F.lit(0.0)
    sums = output.join(prices, ["start_jst", "area_name"], "left").groupBy(_month(start).alias("month"), "area_name", "source_type").agg(
        F.sum("kwh").alias("generation_kwh"), F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("kwh"))), zero).alias("priced_kwh"),
        F.coalesce(F.sum(F.col("kwh") * F.col("price")), zero).alias("value_jpy"),
    )
    means = prices.groupBy(_month(start).alias("month"), "area_name").agg(F.avg("price").alias("mean_price"))
    capture = F.when(F.col("priced_kwh") != 0, F.col("value_jpy") / F.col("priced_kwh")).alias("capture_price")
    return sums.join(means, ["month", "area_name"], "left").select(
        "month", "area_name", "source_type", "generation_kwh", "priced_kwh", "value_jpy", capture, "mean_price"
    )


def area_energy_balance(generation: DataFrame, flows: DataFrame, ends: DataFrame, reserve: DataFrame) -> DataFrame:
    """Demand, generation and net import of each area per half-hour, in MWh.

    ``ends`` has one row per ``asset_code`` with ``from_area`` and ``to_area``.  A line's flow is the mean of its values in a
    half-hour; it counts for the area it goes to and against the one it comes from.
    """
    slot = F.timestamp_add("MINUTE", -(F.minute("market_ts_jst") % 30), F.col("market_ts_jst")).alias("slot_start_jst")
    means = flows.groupBy(slot, "asset_code").agg((F.avg("actual_flow_mw") / 2).alias("mwh")).join(sized_broadcast(ends), "asset_code")
    both = F.array(F.struct(F.col("to_area").alias("area_name"), F.col("mwh").alias("import_mwh")), F.struct(F.col("from_area").alias("area_name"), (-F.col("mwh")).alias("import_mwh")))
    parts = [
        generation.select(_start().alias("slot_start_jst"), area_name_of(F.col("area_id")).alias("area_name"), (F.col("generation_kwh") / 1000).alias("made_mwh")),
        reserve.select(_start().alias("slot_start_jst"), "area_name", (F.col("area_demand_mw") / 2).alias("used_mwh")),
        means.select("slot_start_jst", F.inline(both)).where("area_name is not null"),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = rows.groupBy("slot_start_jst", "area_name").agg(
        F.sum("made_mwh").alias("generation_mwh"), F.sum("import_mwh").alias("net_import_mwh"), F.count("import_mwh").alias("line_count"), F.max("used_mwh").alias("demand_mwh")
    )
    return sums.withColumn("unexplained_mwh", F.col("demand_mwh") - F.col("generation_mwh") - F.col("net_import_mwh"))


def price_zones(spot: DataFrame) -> DataFrame:
    """Connected areas that cleared at one price in each half-hour.

    A half-hour has one price per market area at most, so its prices travel as one row.  Each area starts as its own
    zone and takes the lowest zone of the areas it shares a line and a price with, as often as there are areas.
    """
    ids = {name: i for i, _, name, _, _ in AREAS}
    joined = [(ids[a], ids[b]) for _, a, b in INTERTIES] + [(ids[b], ids[a]) for _, a, b in INTERTIES]
    lines = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in sorted(set(joined))])
    price = lambda area: F.try_element_at("prices", area)
    same = lambda line: F.coalesce(price(line["a"]) == price(line["b"]), F.lit(False))
    own = F.sequence(F.lit(1), F.lit(len(AREAS)))

    def spread(zones: Column, _: Column) -> Column:
        near = lambda i: F.transform(F.filter("links", lambda line: line["a"] == i + 1), lambda line: F.element_at(zones, line["b"]))
        return F.transform(zones, lambda zone, i: F.array_min(F.concat(F.array(zone), near(i))))

    rows = spot.where("area_price_jpy_per_kwh is not null").groupBy("market_ts_jst").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("area_id").cast("int"), "area_price_jpy_per_kwh"))).alias("prices")
    )
    rows = rows.withColumn("links", F.filter(lines, same)).withColumn("zones", F.aggregate(own, own, spread))
    rows = rows.select("market_ts_jst", F.explode("prices").alias("area", "area_price_jpy_per_kwh"), "zones", F.transform(F.map_keys("prices"), lambda a: F.element_at("zones", a)).alias("taken"))
    zone = F.element_at("zones", F.col("area"))
    return rows.select(
        "market_ts_jst", area_name_of(F.col("area")).alias("area_name"), "area_price_jpy_per_kwh", area_name_of(zone).alias("zone_area"),
        F.size(F.filter("taken", lambda z: z == zone)).cast("long").alias("zone_size"), F.size(F.array_distinct("taken")).cast("long").alias("zone_count"),
    )


def market_days(spot: DataFrame, intraday: DataFrame) -> DataFrame:
    """Day-ahead prices of each delivery day and area, beside the volume-weighted intraday price of the day."""
    price, time = F.col("area_price_jpy_per_kwh"), F.col("market_ts_jst")
    days = spot.groupBy(time.cast("date").alias("delivery_date"), "area_name").agg(
        F.avg(price).alias("mean_price"), F.min(price).alias("low_price"), F.max(price).alias("high_price"),
        F.min_by(time, F.when(price.isNotNull(), F.struct(-price, time))).alias("high_ts_jst"), F.count(price).alias("priced_slots"),
        F.avg("system_price_jpy_per_kwh").alias("system_mean_price"),
    )
    paid, volume = F.col("average_price_jpy_per_kwh"), F.col("total_contracted_volume_kwh")
    both = intraday.where(paid.isNotNull() & volume.isNotNull()).groupBy(time.cast("date").alias("delivery_date"))
    return days.join(both.agg(F.try_divide(F.sum(paid * volume), F.sum(volume)).alias("intraday_price")), "delivery_date", "left")


def refetch_ranges(pairs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Longest ranges of days to fetch again per source.

    ``pairs`` are the sources and days of a run, ``loaded`` the loaded files (``source_name, biz_date, raw_filename``).  A day is
    due again if a file name due that day has no loaded version, or nothing loaded where a source has no fixed names.
    """
    key = ["source_name", "biz_date"]
    names = loaded.groupBy(*key).agg(F.collect_set("raw_filename").alias("names"))
    here = F.when(F.col("expected_file").isNull(), F.col("names").isNotNull()).otherwise(F.coalesce(F.array_contains("names", F.col("expected_file")), F.lit(False)))
    due = delivery_plan(pairs).join(names, key, "left").where(~here).select(*key).distinct()
    stretch = F.date_sub("biz_date", F.row_number().over(Window.partitionBy("source_name").orderBy("biz_date")))
    ranges = due.withColumn("stretch", stretch).groupBy("source_name", "stretch")
    return ranges.agg(F.min("biz_date").alias("from_date"), F.max("biz_date").alias("to_date"), F.count("*").alias("days")).drop("stretch")
