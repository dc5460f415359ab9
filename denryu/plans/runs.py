"""Run planning: which business days a run covers, which files are due, what did not arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.specs import AREAS, SOURCES

JST = dt.timezone(dt.timedelta(hours=9))

PLAN_SCHEMA = "source_name string, biz_date date, fiscal_year int, expected_file string, min_files int"


def resolve_dates(mode: str, *, clock: dt.datetime, date: dt.date | None = None,
                  from_date: dt.date | None = None, to_date: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """First and last business day of a run.

    ``now`` is ``date`` or today in JST; ``daily`` is ``date`` or yesterday in JST;
    ``backfill`` needs both ends, in order.  Anything else is an error.
    """
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    today = clock.astimezone(JST).date()
    if mode == "now":
        day = date or today
        return day, day
    if mode == "daily":
        day = date or today - dt.timedelta(days=1)
        return day, day
    if mode == "backfill":
        if from_date is None or to_date is None:
            raise ValueError("backfill needs both from_date and to_date")
        if from_date > to_date:
            raise ValueError(f"backfill range is reversed: {from_date} > {to_date}")
        return from_date, to_date
    raise ValueError(f"unknown run mode: {mode!r}")


def date_spine(spark: SparkSession, mode: str, *, clock: dt.datetime, date: dt.date | None = None,
               from_date: dt.date | None = None, to_date: dt.date | None = None) -> DataFrame:
    """One row per business day of the run, ascending."""
    first, last = resolve_dates(mode, clock=clock, date=date, from_date=from_date, to_date=to_date)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("biz_date")
    )


def fiscal_year(day: F.Column) -> F.Column:
    """Fiscal year of a day: the year of the day three months earlier (years start 1 April)."""
    return F.year(F.add_months(day, -3))


def delivery_plan(pairs: DataFrame) -> DataFrame:
    """The files due per ``(source_name, biz_date)``.

    Market feeds: the fiscal-year file; reserve and generation: one daily file; trunk: one
    file per area (ten, all due); intertie: at least one file of any name.
    """
    ymd = F.date_format("biz_date", "yyyyMMdd")
    fy = fiscal_year(F.col("biz_date"))
    trunk_files = F.array(
        *[F.format_string(f"trunk-%s-{code}-{name}.csv", ymd) for _, code, name, _, _ in AREAS]
    )
    files = (
        F.when(F.col("source_name") == "jepx_spot", F.array(F.format_string("spot_summary_%d.csv", fy)))
        .when(F.col("source_name") == "jepx_intraday", F.array(F.format_string("intraday_%d.csv", fy)))
        .when(F.col("source_name") == "occto_reserve_ratio", F.array(F.format_string("reserve_ratio_%s.zip", ymd)))
        .when(F.col("source_name") == "occto_generation_unit", F.array(F.format_string("generation-%s.csv", ymd)))
        .when(F.col("source_name") == "occto_trunk", trunk_files)
        .when(F.col("source_name") == "occto_intertie", F.array(F.lit(None).cast("string")))
    )
    return (
        pairs.where(F.col("source_name").isin(*SOURCES))
        .select("source_name", "biz_date")
        .distinct()
        .select(
            "source_name",
            "biz_date",
            fy.cast("int").alias("fiscal_year"),
            F.explode(files).alias("expected_file"),
            F.when(F.col("source_name") == "occto_trunk", F.lit(10)).otherwise(F.lit(1)).alias("min_files"),
        )
    )


def delivery_check(plan: DataFrame, scanned: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Source-days with too few or absent files, empty files and files yielding no rows.

    ``scanned`` is the landing table split by path (source, day, file name, length);
    ``loaded_rows`` has one row per ``path`` with its normalised row count.  Files are
    reported whether or not their day is planned.
    """
    landed = scanned.select("path", "source_name", "biz_date", "raw_filename", "length")
    per_day = landed.groupBy("source_name", "biz_date").agg(F.count(F.lit(1)).alias("n_files"))
    days = plan.select("source_name", "biz_date", "min_files").distinct()
    too_few = (
        days.join(per_day, ["source_name", "biz_date"], "left")
        .where(F.coalesce(F.col("n_files"), F.lit(0)) < F.col("min_files"))
        .select("source_name", "biz_date", F.lit(None).cast("string").alias("path"), F.lit("missing").alias("reason"))
    )
    named = plan.where(F.col("expected_file").isNotNull())
    absent = (
        named.join(
            landed.select("source_name", "biz_date", F.col("raw_filename").alias("expected_file")),
            ["source_name", "biz_date", "expected_file"],
            "left_anti",
        )
        .select("source_name", "biz_date", F.lit(None).cast("string").alias("path"), F.lit("missing").alias("reason"))
    )
    empty = landed.where(F.col("length") == 0).select(
        "source_name", "biz_date", "path", F.lit("empty").alias("reason")
    )
    no_rows = (
        landed.where(F.col("length") > 0)
        .join(loaded_rows.where(F.col("row_count") > 0).select("path"), "path", "left_anti")
        .select("source_name", "biz_date", "path", F.lit("no_rows").alias("reason"))
    )
    return too_few.unionByName(absent).distinct().unionByName(empty).unionByName(no_rows)
