"""Deduplication and keyed merges as set-based DataFrame operations.

A stored table is never updated row by row.  Incoming rows are first reduced to one row
per key (the latest file wins, the first line within a file), then combined with the
stored rows in one join or union.  The reductions are ``max_by`` aggregates, which Spark
runs partially before the shuffle, so a key repeated by many re-fetches costs one row per
partition on the wire, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.functions import stable_id
from denryu.operators.lookups import area_id_of, area_seed, intertie_from, intertie_to


def load_order(fetched_at: str = "fetched_at", source_file: str = "source_file", row_no: str = "row_no") -> Column:
    """Ordering of rows as they apply: by file ``(fetched_at, source_file)``, then first line first."""
    return F.struct(F.col(fetched_at), F.col(source_file), (-F.col(row_no)).alias("_neg_row"))


def latest_per_key(rows: DataFrame, key: list[str], order: Column | None = None) -> DataFrame:
    """One row per key: the row that applies last.

    Files apply in order of ``(fetched_at, source_file)`` and, within a file, only the
    first row per key (lowest ``row_no``) counts.  Every other column comes from the winning
    row, nulls included.  Null key parts form their own group.
    """
    order = order if order is not None else load_order()
    values = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_w")).select(*key, "_w.*")


def dedupe_first(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keep the first row per key within each file, by line order; files never collapse."""
    keys = ["source_file", *[k for k in key if k != "source_file"]]
    values = [c for c in rows.columns if c not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(F.struct(*values), F.col("row_no")).alias("_w"))
        .select(*keys, "_w.*")
        .select(*rows.columns)
    )


def replace_by_key(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows whose key the batch lacks, plus every incoming row.

    ``incoming`` must already hold one row per key.  Null key parts compare equal.
    """
    cond = [stored[k].eqNullSafe(incoming[k]) for k in key]
    kept = stored.join(incoming.select(*key), cond, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


# ---------------------------------------------------------------- assets

ASSET_COLUMNS = (
    "asset_type, asset_code, asset_name, area_name, from_area_name, to_area_name, voltage_kv, source_type, "
    "metadata"
)


def _meta(*pairs: tuple[str, Column]) -> Column:
    """A string map of the pairs with non-null values only."""
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in pairs])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def _first_lines(rows: DataFrame, *attributes: str) -> DataFrame:
    """The first line of each file with the same attributes.

    Feeds repeat an asset for each of its times.  As only a number is aggregated, Spark counts in a hash
    table here and sorts just what is left.
    """
    return rows.groupBy("source_file", "fetched_at", *attributes).agg(F.min("row_no").alias("row_no"))


def intertie_assets(rows: DataFrame, line_col: str = "line_name") -> DataFrame:
    """Intertie asset rows (code = line name) with their end areas, one per file and line."""
    line = F.col(line_col)
    frm, to = intertie_from(line), intertie_to(line)
    return _first_lines(rows, line_col).select(
        "source_file", "fetched_at", "row_no",
        F.lit("intertie").alias("asset_type"),
        line.alias("asset_code"),
        line.alias("asset_name"),
        F.lit(None).cast("string").alias("area_name"),
        frm.alias("from_area_name"),
        to.alias("to_area_name"),
        F.lit(None).cast("string").alias("voltage_kv"),
        F.lit(None).cast("string").alias("source_type"),
        _meta(("from_area_name", frm), ("to_area_name", to)).alias("metadata"),
    )


def trunk_assets(rows: DataFrame) -> DataFrame:
    """Trunk-line asset rows (code = area|voltage|line), one per file and distinct attributes."""
    return _first_lines(rows, "asset_code", "asset_name", "area_name", "voltage_kv", "positive_direction_label").select(
        "source_file", "fetched_at", "row_no",
        F.lit("trunk_line").alias("asset_type"),
        "asset_code",
        "asset_name",
        "area_name",
        F.lit(None).cast("string").alias("from_area_name"),
        F.lit(None).cast("string").alias("to_area_name"),
        "voltage_kv",
        F.lit(None).cast("string").alias("source_type"),
        _meta(("positive_direction_label", F.col("positive_direction_label"))).alias("metadata"),
    )


def generation_assets(rows: DataFrame) -> DataFrame:
    """Generation-unit asset rows (code = plant_code|unit_name), one per file and distinct attributes."""
    units = _first_lines(rows, "asset_code", "asset_name", "area_name", "source_type", "plant_code", "plant_name", "unit_name")
    return units.select(
        "source_file", "fetched_at", "row_no",
        F.lit("generation_unit").alias("asset_type"),
        "asset_code",
        "asset_name",
        "area_name",
        F.lit(None).cast("string").alias("from_area_name"),
        F.lit(None).cast("string").alias("to_area_name"),
        F.lit(None).cast("string").alias("voltage_kv"),
        "source_type",
        _meta(
            ("plant_code", F.col("plant_code")),
            ("plant_name", F.col("plant_name")),
            ("unit_name", F.col("unit_name")),
        ).alias("metadata"),
    )


def assets_per_file(asset_rows: DataFrame) -> DataFrame:
    """First row per asset within each file (rows with a null code are skipped)."""
    rows = asset_rows.where(F.col("asset_code").isNotNull())
    return dedupe_first(rows, ["asset_type", "asset_code"])


def asset_extract(asset_rows: DataFrame) -> DataFrame:
    """One row per asset type and code, from its first row in its latest file."""
    rows = asset_rows.where(F.col("asset_code").isNotNull())
    latest = latest_per_key(rows, ["asset_type", "asset_code"])
    return latest.select(*[c.strip() for c in ASSET_COLUMNS.split(",")])


ATTRIBUTE_SCHEMA = "asset_type string, asset_code string, attribute string, value string, fetched_at timestamp, source_file string"
_ATTRIBUTES = {
    "asset_name": "string", "area_id": "smallint", "from_area_id": "smallint", "to_area_id": "smallint", "voltage_kv": "string", "source_type": "string",
}
_META = "metadata."


def asset_attributes(asset_rows: DataFrame) -> DataFrame:
    """The value of each attribute of each asset, and the file that set it.

    The first row per asset within a file counts.  Nulls set nothing, so an attribute has its value from the last
    file, by ``(fetched_at, source_file)``, that has one.  Each metadata key is an attribute of its own.
    """
    per_file = assets_per_file(asset_rows).withColumns(
        {c: area_id_of(F.col(c.replace("_id", "_name"))).cast("string") for c in ("area_id", "from_area_id", "to_area_id")}
    )
    plain = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in _ATTRIBUTES])
    extra = F.transform(F.map_entries("metadata"), lambda e: F.struct(F.concat(F.lit(_META), e["key"]).alias("attribute"), e["value"].alias("value")))
    extra = F.coalesce(extra, F.slice(plain, 1, 0))
    long = per_file.select("asset_type", "asset_code", "fetched_at", "source_file", F.inline(F.concat(plain, extra)))
    return latest_attributes(long.where("value is not null"))


def latest_attributes(attributes: DataFrame) -> DataFrame:
    """One row per asset and attribute, from the file fetched last, in whatever order the rows came."""
    columns = [c.split(" ")[0] for c in ATTRIBUTE_SCHEMA.split(", ")]
    return latest_per_key(attributes.select(*columns), columns[:3], F.struct("fetched_at", "source_file")).select(*columns)


def apply_attributes(stored: DataFrame, attributes: DataFrame, clock: Column) -> DataFrame:
    """The asset dimension with the given attributes set.

    Stored assets keep their id, ``created_at`` and all attributes that aren't given; new ones get a stable id and
    ``created_at = clock``.  ``updated_at`` moves to ``clock`` for the given assets only.
    """
    is_meta = F.col("attribute").startswith(_META)
    entry = F.when(is_meta, F.struct(F.substring("attribute", len(_META) + 1, 1_000_000).alias("key"), "value"))
    incoming = attributes.groupBy("asset_type", "asset_code").agg(
        *[F.max(F.when(F.col("attribute") == c, F.col("value"))).cast(kind).alias(c) for c, kind in _ATTRIBUTES.items()],
        F.map_from_entries(F.collect_list(entry)).alias("new_meta"),
    )
    s = stored.alias("s")
    n = incoming.alias("n")
    joined = s.join(n, [F.col(f"s.{k}") == F.col(f"n.{k}") for k in ("asset_type", "asset_code")], "full_outer")
    touched = F.col("n.asset_type").isNotNull()
    old_meta = F.coalesce(F.col("s.metadata"), F.create_map().cast("map<string,string>"))
    merged_meta = F.map_concat(F.map_filter(old_meta, lambda k, v: ~F.array_contains(F.map_keys("n.new_meta"), k)), F.col("n.new_meta"))
    asset_type = F.coalesce(F.col("s.asset_type"), F.col("n.asset_type"))
    asset_code = F.coalesce(F.col("s.asset_code"), F.col("n.asset_code"))
    return joined.select(
        F.coalesce(F.col("s.asset_id"), stable_id(asset_type, asset_code)).alias("asset_id"),
        asset_type.alias("asset_type"),
        asset_code.alias("asset_code"),
        *[F.coalesce(F.col(f"n.{c}"), F.col(f"s.{c}")).cast(kind).alias(c) for c, kind in _ATTRIBUTES.items()],
        F.when(touched, merged_meta).otherwise(F.col("s.metadata")).alias("metadata"),
        F.coalesce(F.col("s.created_at"), clock).alias("created_at"),
        F.when(touched, clock).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


def upsert_asset(stored: DataFrame, asset_rows: DataFrame, clock: Column) -> DataFrame:
    """Merge the feeds' assets into the stored asset dimension.

    Files apply in order of ``(fetched_at, source_file)``, the first row per asset within a
    file counting.  Names, area ids, voltage and fuel take the new value unless it is null;
    metadata gains the new keys, which replace old ones.
    """
    return apply_attributes(stored, asset_attributes(asset_rows), clock)


def one_per_asset(stored: DataFrame) -> DataFrame:
    """Stored assets with one row per type and code, as the asset dimension needs them.

    An asset registered under several ids keeps the row updated last and, of equal ones, the smallest id.
    """
    return latest_per_key(stored, ["asset_type", "asset_code"], F.struct("updated_at", -F.col("asset_id"))).select(*stored.columns)


def surrogate_keys(natural_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """One 64-bit id per ``(asset_type, asset_code)``: stored ids kept, new keys hashed."""
    keys = natural_keys.select("asset_type", "asset_code").unionByName(stored.select("asset_type", "asset_code"))
    keys = keys.distinct()
    ids = stored.select("asset_type", "asset_code", "asset_id")
    return keys.join(ids, ["asset_type", "asset_code"], "left").select(
        "asset_type",
        "asset_code",
        F.coalesce(F.col("asset_id"), stable_id("asset_type", "asset_code")).alias("asset_id"),
    )


# ---------------------------------------------------------------- areas and markets


def seed_areas(stored: DataFrame) -> DataFrame:
    """The area dimension with the ten seed areas added where their code is not stored.

    ``stored`` is the stored area table (an empty DataFrame when absent); stored rows win,
    so running it twice changes nothing.
    """
    cols = ["area_id", "area_code", "area_name", "display_order", "is_market_area"]
    stored = stored.select(*cols)
    seed = area_seed(stored.sparkSession)
    missing = seed.join(F.broadcast(stored.select("area_code")), "area_code", "left_anti").select(*cols)
    return stored.unionByName(missing)


def upsert_market(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Overwrite name and description by market code; new codes get new ids.

    ``stored`` has ``market_id, market_code, market_name, description``; ``incoming`` the
    same without the id.  Stored ids are kept; new codes are numbered after the largest
    stored id in code order, so re-running the same registration changes nothing.  Both
    tables are market dimensions of a handful of rows.
    """
    from pyspark.sql import Window

    base = stored.agg(F.max("market_id").alias("m")).first()["m"] or 0
    s = stored.alias("s")
    n = incoming.alias("n")
    joined = s.join(n, F.col("s.market_code") == F.col("n.market_code"), "full_outer")
    merged = joined.select(
        F.col("s.market_id").alias("market_id"),
        F.coalesce(F.col("n.market_code"), F.col("s.market_code")).alias("market_code"),
        F.coalesce(F.col("n.market_name"), F.col("s.market_name")).alias("market_name"),
        F.when(F.col("n.market_code").isNotNull(), F.col("n.description"))
        .otherwise(F.col("s.description"))
        .alias("description"),
    )
    fresh = merged.where(F.col("market_id").isNull()).select(
        (F.lit(base) + F.row_number().over(Window.orderBy("market_code"))).alias("market_id"),
        "market_code",
        "market_name",
        "description",
    )
    return (
        merged.where(F.col("market_id").isNotNull())
        .unionByName(fresh)
        .select(F.col("market_id").cast("smallint").alias("market_id"), "market_code", "market_name", "description")
    )
