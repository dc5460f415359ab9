"""Data-quality checks over normalised rows, per landed file.

Every check groups by the file a row came from, so one bad file never hides or taints
another.  The single checks return violation rows rather than raising.  :func:`file_checks` finds out
in one pass which rules a file breaks, for the gate, which names the first one in the
feed's fixed order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from denryu.specs import FeedSpec

# Gate rules in the order they are applied.
RULE_ORDER: tuple[str, ...] = ("reject", "schema", "unique", "not_null", "range", "gaps")
# Extra rules a load applies after the gate: unknown area names and stored-table constraints.
LOAD_RULES: tuple[str, ...] = ("unknown_area", "constraint")


def _series_col(spec: FeedSpec) -> str | None:
    others = [k for k in spec.key if k != "market_ts_jst"]
    return others[0] if others else None


def duplicate_keys(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Key values that occur more than once within one file, with their count.

    Null key parts compare equal.  ``key_part`` is the key column besides the timestamp
    (area or asset), null for a timestamp-only key.
    """
    part = _series_col(spec)
    part_col = F.col(part) if part else F.lit(None).cast("string")
    return (
        rows.groupBy("source_file", "market_ts_jst", part_col.alias("key_part"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(spec.source_name).alias("source_name"),
            "source_file",
            "market_ts_jst",
            "key_part",
            "occurrences",
        )
    )


def _null_or_empty(rows: DataFrame, name: str) -> Column:
    c = F.col(name)
    if dict(rows.dtypes)[name] == "string":
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def _out_of_range(name: str, bounds: tuple[float | None, float | None]) -> Column:
    low, high = bounds
    c = F.col(name)
    cond = F.isnan(c)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return c.isNotNull() & cond


def _count_rule(rows: DataFrame, spec: FeedSpec, rule: str, conditions: dict[str, Column]) -> DataFrame:
    if not conditions:
        schema = "source_name string, source_file string, rule string, column_name string, violations bigint"
        return rows.sparkSession.createDataFrame([], schema)
    counts = rows.groupBy("source_file").agg(
        *[F.count_if(cond).alias(f"_v{i}") for i, cond in enumerate(conditions.values())]
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.col(f"_v{i}").alias("violations"))
                for i, name in enumerate(conditions)
            ]
        )
    )
    return (
        counts.select("source_file", stacked)
        .where(F.col("violations") > 0)
        .select(
            F.lit(spec.source_name).alias("source_name"),
            "source_file",
            F.lit(rule).alias("rule"),
            "column_name",
            "violations",
        )
    )


def not_null_check(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file and required column, rows whose value is null or exactly the empty string."""
    present = set(rows.columns)
    conds = {name: _null_or_empty(rows, name) for name in spec.not_null if name in present}
    return _count_rule(rows, spec, "not_null", conds)


def range_check(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file and measure, values outside the inclusive bounds; null passes, NaN fails."""
    present = set(rows.columns)
    conds = {name: _out_of_range(name, b) for name, b in spec.ranges.items() if name in present}
    return _count_rule(rows, spec, "range", conds)


def time_gaps(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Steps between consecutive distinct timestamps of a file that differ from the frequency.

    All series of a file are pooled.  Timestamps are made distinct per file first (a
    partial aggregate), so the window only sees one row per slot of the file.
    """
    distinct_ts = rows.where(F.col("market_ts_jst").isNotNull()).select("source_file", "market_ts_jst").distinct()
    w = Window.partitionBy("source_file").orderBy("market_ts_jst")
    prev = F.lag("market_ts_jst").over(w)
    steps = distinct_ts.select(
        "source_file",
        prev.alias("previous_ts"),
        "market_ts_jst",
    ).where(F.col("previous_ts").isNotNull())
    step_minutes = F.timestamp_diff("MINUTE", F.col("previous_ts"), F.col("market_ts_jst"))
    return steps.select(
        F.lit(spec.source_name).alias("source_name"),
        "source_file",
        "previous_ts",
        "market_ts_jst",
        step_minutes.alias("step_minutes"),
    ).where(F.col("step_minutes") != F.lit(spec.frequency_minutes))


def expected_day_slots(spec: FeedSpec) -> tuple[int, int]:
    """First and last minute offsets of a feed's slots within its business day."""
    if spec.source_name == "occto_intertie":
        return 0, 24 * 60 - 5
    if spec.source_name == "occto_trunk":
        return 0, 24 * 60 - 30
    return 30, 24 * 60


def series_time_gaps(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Missing timestamps per file and series over the file's business day.

    Each (file, series) gets the day's full slot grid; grid points the series lacks are
    reported, including absent first and last slots.  Rows outside the day are ignored.
    Null series values form their own series.
    """
    series = spec.series_column or _series_col(spec)
    start, end = expected_day_slots(spec)
    day0 = F.col("biz_date").cast("timestamp_ntz")
    # A series has at most one time per slot of its file, so its times fit in one row and need no join.
    found = rows.groupBy("source_file", F.col(series).alias("series")).agg(
        F.collect_set("biz_date").alias("days"), F.collect_set("market_ts_jst").alias("times")
    )
    grid = F.sequence(
        F.timestamp_add("MINUTE", F.lit(start), day0),
        F.timestamp_add("MINUTE", F.lit(end), day0),
        F.expr(f"INTERVAL {spec.frequency_minutes} MINUTES"),
    )
    days = found.select("source_file", "series", "times", F.explode("days").alias("biz_date"))
    return days.select("source_file", "series", F.explode(F.array_except(grid, "times")).alias("missing_ts"))


def schema_drift(headers: DataFrame, expected: dict[str, tuple[str, ...]], patterns: dict[str, str]) -> DataFrame:
    """Missing and unexpected header names per file.

    ``headers`` has ``path``, ``source_name`` and ``observed_columns`` (normalised names).
    Missing = expected not observed; unexpected = observed, not expected and not a full
    match of the feed's slot pattern.  Order does not matter.
    """
    exp_map = F.create_map(
        *[x for name, cols in expected.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
    )
    pat_map = F.create_map(*[x for name, p in patterns.items() for x in (F.lit(name), F.lit(p))])
    exp = F.coalesce(F.try_element_at(exp_map, F.col("source_name")), F.array().cast("array<string>"))
    pat = F.try_element_at(pat_map, F.col("source_name"))
    observed = F.col("observed_columns")
    missing = F.array_except(exp, observed)
    unexpected = F.filter(
        F.array_except(observed, exp), lambda c: F.when(pat.isNull(), F.lit(True)).otherwise(~F.regexp_like(c, pat))
    )
    found = F.array_union(
        F.transform(missing, lambda c: F.struct(c.alias("column_name"), F.lit("missing").alias("kind"))),
        F.transform(unexpected, lambda c: F.struct(c.alias("column_name"), F.lit("unexpected").alias("kind"))),
    )
    return headers.select("path", "source_name", F.inline(found))


def findings(rule: str, df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Distinct ``(source_file, rule)`` pairs of a check's violation rows."""
    return df.select(F.col(file_col).alias("source_file"), F.lit(rule).alias("rule")).distinct()


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def file_checks(rows: DataFrame, spec: FeedSpec, more: dict[str, Column] | None = None) -> DataFrame:
    """What every rule finds in each file, from one aggregate over its rows.

    Returns ``source_file``, ``row_count``, ``bad_time`` and one boolean per rule: ``unique``, ``not_null``, ``range``,
    ``gaps`` and those of ``more``, whose conditions mark a broken row.  Market times have whole minutes, so the times
    of an hour are the bits of one number: more rows than bits are duplicates, and the bits of all series together
    show whether every step has the feed's frequency.
    """
    part = _series_col(spec)
    minute = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("market_ts_jst"))
    rules = {
        "bad_time": F.col("bad_time"),
        "not_null": _any([_null_or_empty(rows, c) for c in spec.not_null if c in rows.columns]),
        "range": _any([_out_of_range(c, b) for c, b in spec.ranges.items() if c in rows.columns]),
        **(more or {}),
    }
    kept = [F.max(r).alias(r) for r in rules]
    phase = F.col("minute") % spec.frequency_minutes
    times = [F.min("first").alias("first"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high")]
    marked = rows.select(
        "source_file", (F.col(part) if part else F.lit(None).cast("string")).alias("part"), minute.alias("minute"),
        *(F.coalesce(c, F.lit(False)).alias(r) for r, c in rules.items()),
    )
    by_series = (
        # An hour of a series has few rows, so counting where they are read would hold nearly all rows of a task in memory.
        # With a number, Spark doesn't merge the parts again.
        marked.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_file", "part")
        .groupBy("source_file", "part", F.floor(F.col("minute") / 60).alias("hour"))
        .agg(
            F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, int(pmod(minute, 60)))")).alias("bits"), *kept,
            F.min("minute").alias("first"), F.max("minute").alias("last"), F.min(phase).alias("low"), F.max(phase).alias("high"),
        )
    )
    by_hour = by_series.groupBy("source_file", "hour").agg(
        F.sum("n").alias("n"), F.max(F.col("n") > F.bit_count("bits")).alias("unique"), F.bit_or("bits").alias("bits"), *kept, *times
    )
    by_file = by_hour.groupBy("source_file").agg(F.sum("n").alias("row_count"), F.max("unique").alias("unique"), F.sum(F.bit_count("bits")).alias("slots"), *kept, *times)
    even = (F.col("low") == F.col("high")) & (F.col("last") - F.col("first") == (F.col("slots") - 1) * spec.frequency_minutes)
    return by_file.select("source_file", "row_count", *rules, F.coalesce("unique", F.lit(False)).alias("unique"), F.coalesce(~even, F.lit(False)).alias("gaps"))
