"""Gate and load: normalised rows → per-file status → one fact row per key.

:func:`gate_feed` normalises a feed, runs every check and returns the per-file status
together with the rows of passing files.  The ``*_facts`` builders reduce those rows to
the stored fact tables: files apply in order of ``(fetched_at, source_file)``, only the
first row per key within a file counts, and a later file replaces every non-key column of
its keys, nulls included.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.functions import clean_numeric, to_int_checked
from denryu.operators.files import join_file_table
from denryu.operators.lookups import area_id_of
from denryu.operators.merge import latest_per_key
from denryu.operators.normalize import (
    INTRADAY_MEASURES,
    NORMALIZERS,
    RESERVE_MEASURES,
    SPOT_MEASURES,
)
from denryu.operators.quality import LOAD_RULES, RULE_ORDER, file_checks
from denryu.session import checkpoint
from denryu.specs import FeedSpec

STRICT_AREA_FEEDS = ("jepx_spot", "occto_reserve_ratio", "occto_trunk", "occto_generation_unit")


@dataclass
class GatedFeed:
    """A feed after normalisation and checks.

    ``files`` has one row per file: ``source_name, source_file, biz_date, fetched_at, status,
    failed_rule, row_count``.  ``passing`` (the normalised rows of passing files) is formed on
    first use, so a caller that only needs the statuses runs no join.
    """

    spec: FeedSpec
    rows: DataFrame
    files: DataFrame

    @property
    def status(self) -> DataFrame:
        return self.files.select("source_name", "source_file", "status", "failed_rule")

    @cached_property
    def passing(self) -> DataFrame:
        return join_file_table(self.rows.drop("bad_time"), self.files.where("status = 'pass'").select("source_file"), "left_semi")


def load_rules_of(spec: FeedSpec) -> dict[str, Column]:
    """Rules a load adds after the gate, as conditions of a broken row: unknown area names and stored-table constraints."""
    out = {r: F.lit(False) for r in LOAD_RULES}
    if spec.source_name in STRICT_AREA_FEEDS:
        out["unknown_area"] = area_id_of(F.col("area_name")).isNull()
    if spec.source_name == "occto_reserve_ratio":
        value, err = to_int_checked(clean_numeric("block_no"), -32768, 32767)
        out["constraint"] = value.isNull() | err
    elif spec.source_name == "occto_trunk":
        out["constraint"] = F.col("flow_mw").isNull() | F.col("asset_code").isNull()
    elif spec.source_name == "occto_intertie":
        out["constraint"] = F.col("actual_flow_mw").isNull() | F.col("asset_code").isNull()
    elif spec.source_name == "occto_generation_unit":
        out["constraint"] = F.col("asset_code").isNull()
    return out


def gate_feed(text: DataFrame, spec: FeedSpec, *, extra_findings: list[DataFrame] | None = None,
              load_rules: bool = True, files: DataFrame | None = None) -> GatedFeed:
    """Normalise a feed's text rows and find the first rule that each file breaks, in one pass over them.

    ``extra_findings`` adds finding tables (``source_file``, ``rule``) such as schema
    drift.  With ``load_rules`` the unknown-area and constraint rules follow the gate's.
    ``files`` may name more files than ``text`` has rows of; ``has_rows`` tells which have any.
    A file with rows of which normalisation keeps none is rejected.
    """
    # The checks and the load read the same rows: materialise them once.
    rows = checkpoint(NORMALIZERS[spec.source_name](text).kept)
    checks = file_checks(rows, spec, load_rules_of(spec) if load_rules else None)
    if files is None:
        files = text.select("source_file", "biz_date", "fetched_at").distinct().withColumn("has_rows", F.lit(True))
    files = files.join(checks, "source_file", "left")
    order = RULE_ORDER + LOAD_RULES if load_rules else RULE_ORDER
    broken = {"reject": F.coalesce("bad_time", "has_rows")} | {r: F.col(r) for r in order if r in checks.columns}
    if extra_findings:
        extra = reduce(DataFrame.unionByName, extra_findings).groupBy("source_file").agg(F.collect_set("rule").alias("extra"))
        files = files.join(extra, "source_file", "left")
        broken |= {r: broken.get(r, F.lit(False)) | F.coalesce(F.array_contains("extra", r), F.lit(False)) for r in ("reject", "schema")}
    failed = F.coalesce(*[F.when(broken[r], r) for r in order if r in broken])
    rejected = F.coalesce(failed == "reject", F.lit(False))
    named = files.select(
        F.lit(spec.source_name).alias("source_name"), "source_file", "biz_date", "fetched_at",
        F.when(failed.isNull(), "pass").otherwise("fail").alias("status"), failed.alias("failed_rule"),
        F.when(rejected, 0).otherwise(F.coalesce("row_count", F.lit(0))).cast("long").alias("row_count"),
    )
    return GatedFeed(spec, rows, checkpoint(named))


def market_day_parts(text: DataFrame, day_column: str) -> DataFrame:
    """Market lines dealt into one part per file and day, each with that day as its business day.

    ``source_file`` names the part: the file, a line feed and the day, so parts sort by file
    and then by day.  Lines whose date isn't written ``YYYY/MM/DD`` belong to no part.
    """
    day = F.try_to_date(day_column, "yyyy/MM/dd")
    return (
        text.withColumn("biz_date", day).where(F.col(day_column) == F.date_format("biz_date", "yyyy/MM/dd"))
        .withColumn("source_file", F.concat("source_file", F.lit("\n"), day_column))
    )


def spot_day_parts(text: DataFrame) -> DataFrame:
    """Day-ahead lines, one part per file and delivery day."""
    return market_day_parts(text, "delivery_date")


def file_of_part(part: str) -> Column:
    """The file that a part of :func:`market_day_parts` comes from."""
    return F.substring_index(part, "\n", 1)


def latest_facts(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of each fact that applies last.

    Rows are dealt out by fact before they are sorted.  Few files hold the same fact, so sorting where the rows are
    read would drop hardly any, and stored rows are so compact that one task can read tens of millions.
    """
    return latest_per_key(rows.repartition(*key), key)


def spot_facts(rows: DataFrame) -> DataFrame:
    """Day-ahead facts: one row per ``(market_ts_jst, area_name)``."""
    key = ["market_ts_jst", "area_name"]
    values = ["system_price_jpy_per_kwh", "area_price_jpy_per_kwh", *SPOT_MEASURES, "source_file", "fetched_at", "row_no"]
    latest = latest_facts(rows.select(*key, *values), key)
    return latest.select(
        "market_ts_jst",
        F.lit("jepx_spot").alias("market_code"),
        area_id_of(F.col("area_name")).alias("area_id"),
        "area_name",
        "system_price_jpy_per_kwh",
        "area_price_jpy_per_kwh",
        *SPOT_MEASURES,
        "source_file",
        "fetched_at",
    )


def intraday_facts(rows: DataFrame) -> DataFrame:
    """Intraday facts: one row per ``market_ts_jst``, with an integer contract count."""
    key = ["market_ts_jst"]
    values = [*INTRADAY_MEASURES, "source_file", "fetched_at", "row_no"]
    latest = latest_facts(rows.select(*key, *values), key)
    count, _ = to_int_checked(F.coalesce(F.col("contract_count"), F.lit(0.0)), -(2**31), 2**31 - 1)
    return latest.select(
        "market_ts_jst",
        F.lit("jepx_intraday").alias("market_code"),
        *[m for m in INTRADAY_MEASURES if m != "contract_count"],
        count.cast("int").alias("contract_count"),
        "source_file",
        "fetched_at",
    )


def reserve_facts(rows: DataFrame) -> DataFrame:
    """Reserve facts: one row per ``(market_ts_jst, area_name)`` with a smallint block number."""
    key = ["market_ts_jst", "area_name"]
    values = ["block_no", *RESERVE_MEASURES, "source_file", "fetched_at", "row_no"]
    latest = latest_facts(rows.select(*key, *values), key)
    block, _ = to_int_checked(clean_numeric("block_no"), -32768, 32767)
    return latest.select(
        "market_ts_jst",
        area_id_of(F.col("area_name")).alias("area_id"),
        "area_name",
        block.cast("smallint").alias("block_no"),
        *RESERVE_MEASURES,
        "source_file",
        "fetched_at",
    )


def intertie_facts(rows: DataFrame) -> DataFrame:
    """Intertie facts: one row per ``(market_ts_jst, asset_code)``."""
    key = ["market_ts_jst", "asset_code"]
    latest = latest_facts(rows.select(*key, "actual_flow_mw", "source_file", "fetched_at", "row_no"), key)
    return latest.select(
        "market_ts_jst",
        F.lit("intertie").alias("asset_type"),
        "asset_code",
        "actual_flow_mw",
        "source_file",
        "fetched_at",
    )


def trunk_facts(rows: DataFrame) -> DataFrame:
    """Trunk-line facts: one row per ``(market_ts_jst, asset_code)`` with the fact's own area."""
    key = ["market_ts_jst", "asset_code"]
    latest = latest_facts(
        rows.select(*key, "area_name", "flow_mw", "source_file", "fetched_at", "row_no"), key
    )
    return latest.select(
        "market_ts_jst",
        "asset_code",
        area_id_of(F.col("area_name")).alias("area_id"),
        "flow_mw",
        "source_file",
        "fetched_at",
    )


def generation_facts(rows: DataFrame) -> DataFrame:
    """Generation facts: one row per ``(market_ts_jst, asset_code)``."""
    key = ["market_ts_jst", "asset_code"]
    latest = latest_facts(
        rows.select(
            *key, "area_name", "generation_kwh", "daily_total_kwh", "updated_at_jst", "source_file", "fetched_at",
            "row_no",
        ),
        key,
    )
    return latest.select(
        "market_ts_jst",
        "asset_code",
        area_id_of(F.col("area_name")).alias("area_id"),
        "generation_kwh",
        "daily_total_kwh",
        "updated_at_jst",
        "source_file",
        "fetched_at",
    )


FACT_BUILDERS = {
    "jepx_spot": spot_facts,
    "jepx_intraday": intraday_facts,
    "occto_reserve_ratio": reserve_facts,
    "occto_intertie": intertie_facts,
    "occto_trunk": trunk_facts,
    "occto_generation_unit": generation_facts,
}


def store_by_month(facts: DataFrame, path: str) -> DataFrame:
    """Write facts partitioned by month of market time, and read them back."""
    (
        facts.withColumn("ts_month", F.date_format("market_ts_jst", "yyyy-MM"))
        # Range partitioning splits a heavy month over many tasks and keeps files time-sorted.
        .repartitionByRange("ts_month", "market_ts_jst")
        .sortWithinPartitions("ts_month", "market_ts_jst")
        .write.partitionBy("ts_month").parquet(path)
    )
    return facts.sparkSession.read.schema(facts.schema).parquet(path).select(facts.columns)
