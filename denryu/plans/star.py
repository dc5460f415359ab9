"""The stored star schema: snapshots, three dimensions and six fact tables as Parquet.

Facts are partitioned by the month of ``market_ts_jst`` (``ts_month = 'YYYY-MM'``) and
sorted by time within each file, so time filters skip whole folders and row groups.  A
merge rewrites only the months its batch touches; untouched months are never read or
written.  Dimensions are small and rewritten whole.  A missing table reads as empty, so
every job can run against a fresh warehouse.

Nothing is ever written over.  A write goes to a new folder, and a small version file then
names the folder of every table and month.  All writes of a batch appear together with that
file or, if the batch fails or breaks a rule, not at all.  Folders that no version needs any
more stay until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.operators.lookups import AREA_SCHEMA
from denryu.operators.merge import ATTRIBUTE_SCHEMA, latest_per_key, replace_by_key, seed_areas
from denryu.session import checkpoint
from denryu.specs import STAR_KEYS

SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, source_name string, biz_date date, raw_sha256 string, raw_relpath string, "
    "raw_filename string, raw_size_bytes bigint, mode string, encoding string, fetched_at timestamp, "
    "http_status int, content_type string, observed_columns array<string>, schema_signature string, "
    "metadata map<string,string>"
)
MARKET_SCHEMA = "market_id smallint, market_code string, market_name string, description string"
ASSET_SCHEMA = (
    "asset_id bigint, asset_type string, asset_code string, asset_name string, area_id smallint, "
    "from_area_id smallint, to_area_id smallint, voltage_kv string, source_type string, "
    "metadata map<string,string>, created_at timestamp, updated_at timestamp"
)
_LINEAGE = "snapshot_id bigint, source_file string, fetched_at timestamp, ts_month string"
FACT_SCHEMAS: dict[str, str] = {
    "fact_spot_30m": (
        "market_ts_jst timestamp_ntz, market_id smallint, market_code string, area_id smallint, area_name string, "
        "system_price_jpy_per_kwh double, area_price_jpy_per_kwh double, sell_bid_volume_kwh double, "
        "buy_bid_volume_kwh double, contracted_volume_kwh double, sell_block_bid_volume_kwh double, "
        "sell_block_contract_volume_kwh double, buy_block_bid_volume_kwh double, "
        "buy_block_contract_volume_kwh double, " + _LINEAGE
    ),
    "fact_intraday_30m": (
        "market_ts_jst timestamp_ntz, market_id smallint, market_code string, open_price_jpy_per_kwh double, "
        "high_price_jpy_per_kwh double, low_price_jpy_per_kwh double, close_price_jpy_per_kwh double, "
        "average_price_jpy_per_kwh double, total_contracted_volume_kwh double, contract_count int, " + _LINEAGE
    ),
    "fact_reserve_ratio_30m": (
        "market_ts_jst timestamp_ntz, area_id smallint, area_name string, block_no smallint, "
        "block_demand_mw double, block_supply_mw double, block_reserve_mw double, block_reserve_rate_pct double, "
        "block_usage_rate_pct double, area_demand_mw double, area_supply_mw double, area_reserve_mw double, "
        + _LINEAGE
    ),
    "fact_intertie_flow_5m": (
        "market_ts_jst timestamp_ntz, asset_id bigint, asset_type string, asset_code string, "
        "actual_flow_mw double, " + _LINEAGE
    ),
    "fact_trunk_flow_30m": (
        "market_ts_jst timestamp_ntz, asset_id bigint, asset_code string, area_id smallint, flow_mw double, "
        + _LINEAGE
    ),
    "fact_generation_unit_30m": (
        "market_ts_jst timestamp_ntz, asset_id bigint, asset_code string, area_id smallint, "
        "generation_kwh double, daily_total_kwh double, updated_at_jst timestamp_ntz, " + _LINEAGE
    ),
}
# Natural merge key of each fact table as the loads produce it (codes, not ids).
FACT_MERGE_KEYS: dict[str, list[str]] = {
    "fact_spot_30m": ["market_ts_jst", "area_name"],
    "fact_intraday_30m": ["market_ts_jst"],
    "fact_reserve_ratio_30m": ["market_ts_jst", "area_name"],
    "fact_intertie_flow_5m": ["market_ts_jst", "asset_code"],
    "fact_trunk_flow_30m": ["market_ts_jst", "asset_code"],
    "fact_generation_unit_30m": ["market_ts_jst", "asset_code"],
}
TABLE_SCHEMAS: dict[str, str] = {
    "source_snapshot": SNAPSHOT_SCHEMA,
    "dim_area": AREA_SCHEMA,
    "dim_market": MARKET_SCHEMA,
    "dim_asset": ASSET_SCHEMA,
    **FACT_SCHEMAS,
}


#: Tables beside the star: which file set each asset attribute, and which files were judged.
_OWN_SCHEMAS = {
    "asset_attribute": ATTRIBUTE_SCHEMA,
    "judged_file": "path string, source_name string, biz_date date, file_hash string, status string, failed_rule string, row_count bigint",
}
_SCHEMAS = TABLE_SCHEMAS | _OWN_SCHEMAS


class PublishConflict(RuntimeError):
    """Another job has published since this one read the tables."""


class Warehouse:
    """A folder of stored tables.  ``branch`` names a line of versions of its own over the same folders."""

    def __init__(self, spark: SparkSession, root: str, branch: str = "main"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.branch = branch
        self._batch: dict | None = None
        #: Fact rows that the running batch has merged, by table.
        self.incoming: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ versions

    def _versions(self):
        """The file system and the folder of version files."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions-{self.branch}")
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _newest(self) -> dict:
        """The newest version: its number, marks, and folders by table and part (a month, or a write)."""
        fs, folder = self._versions()
        found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        names = sorted((n for n in found if n.endswith(".json") and n[0] != "."), reverse=True)
        for name in names:
            file = fs.open(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name))
            text = bytes(file.readAllBytes()).decode()
            file.close()
            if text.endswith("\n"):  # the last sign is there once the file is whole
                # A writer that was lost may have left a broken file with a later number.
                return json.loads(text) | {"number": int(names[0].partition(".")[0])}
        return {"number": int(names[0].partition(".")[0]) if names else 0, "marks": {}, "tables": {}}

    def _publish(self, version: dict) -> None:
        fs, folder = self._versions()
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{version['number'] + 1:08d}.json")
        try:
            out = fs.create(path, False)
        except Py4JJavaError as fault:
            raise PublishConflict(f"another job has published to {self.root} since this one began; run it again") from fault
        out.write(bytearray((json.dumps(version | {"number": version["number"] + 1}, ensure_ascii=False) + "\n").encode()))
        out.close()

    @contextmanager
    def batch(self) -> Iterator[dict]:
        """Publish all writes inside together at the end; an error leaves every table as it was.

        Yields the version in the making.  A batch inside another one is part of it.
        """
        if self._batch is not None:
            yield self._batch
            return
        self._batch, self.incoming = self._newest(), {}
        before = json.dumps(self._batch)
        try:
            yield self._batch
            if json.dumps(self._batch) != before:
                self._publish(self._batch)
        finally:
            self._batch = None

    def _tables(self) -> dict[str, dict[str, str]]:
        return (self._batch or self._newest())["tables"]

    def fork(self, branch: str) -> Warehouse:
        """The same tables under a line of versions of its own; no data is copied."""
        other = Warehouse(self.spark, self.root, branch)
        with other.batch() as version:
            version["tables"] = json.loads(json.dumps(self._tables()))
        return other

    # ------------------------------------------------------------ reading

    def exists(self, table: str) -> bool:
        return table in self._tables()

    def months(self, table: str) -> list[str]:
        """The stored months of a fact table, oldest first."""
        return sorted(self._tables().get(table, {}))

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The stored table, or some months of a fact table; empty with its declared schema when absent."""
        parts = self._tables().get(table, {})
        paths = [path for part, path in parts.items() if months is None or part in months]
        columns = self.columns(table)
        if not paths:
            return self.spark.createDataFrame([], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).option("basePath", f"{self.root}/{table}").parquet(*paths).select(*columns)

    def columns(self, table: str) -> list[str]:
        return [column.split(" ")[0] for column in _SCHEMAS[table].split(", ")]

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """Columns of ``df`` cast to the table's declared schema; absent ones become null."""
        fields = self.spark.createDataFrame([], _SCHEMAS[table]).schema.fields
        return df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in fields
            ]
        )

    def _write(self, table: str, df: DataFrame) -> str:
        path = f"{self.root}/{table}/write={uuid.uuid4().hex}"
        df.write.mode("error").parquet(path)
        return path

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a whole (small) table."""
        with self.batch() as version:
            version["tables"][table] = {"": self._write(table, self.conform(table, df))}

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table that isn't split by month."""
        with self.batch() as version:
            path = self._write(table, self.conform(table, df))
            version["tables"].setdefault(table, {})[path.rpartition("=")[2]] = path

    def merge_facts(self, table: str, incoming: DataFrame, ordered: bool = False) -> list[str]:
        """Merge one-row-per-key facts into a fact table, rewriting only touched months.

        By default the batch wins for every key it carries (the last load wins).  With
        ``ordered`` a stored row is kept when its file is later by ``(fetched_at,
        source_file)``, so batches may arrive in any order.  Returns the months written;
        stored keys the batch lacks stay unchanged.
        """
        key = FACT_MERGE_KEYS[table]
        incoming = checkpoint(self.conform(table, incoming.withColumn("ts_month", F.date_format("market_ts_jst", "yyyy-MM"))))
        months = sorted(r["ts_month"] for r in incoming.select("ts_month").distinct().collect())
        with self.batch() as version:
            self.incoming[table] = self.incoming[table].unionByName(incoming) if table in self.incoming else incoming
            stored = self.read(table, months)
            if not set(months) & set(self.months(table)):
                merged = incoming
            elif ordered:
                # Of two rows of one file the new one counts.
                both = stored.withColumn("row_no", F.lit(1)).unionByName(incoming.withColumn("row_no", F.lit(0)))
                merged = latest_per_key(both, key).select(*self.columns(table))
            else:
                merged = replace_by_key(stored, incoming, key)
            self._store_months(version, table, merged, months)
        return months

    def _store_months(self, version: dict, table: str, facts: DataFrame, months: list[str]) -> None:
        path = f"{self.root}/{table}/write={uuid.uuid4().hex}"
        (
            # Range partitioning splits a heavy month over many tasks and keeps files time-sorted.
            facts.repartitionByRange("ts_month", "market_ts_jst")
            .sortWithinPartitions("ts_month", "market_ts_jst")
            .write.mode("error").partitionBy("ts_month").parquet(path)
        )
        version["tables"].setdefault(table, {}).update({m: f"{path}/ts_month={m}" for m in months})

    def drop_before(self, table: str, cutoff: str) -> int:
        """Drop facts before a time (``YYYY-MM-DD HH:MM:SS``); returns their number.

        Whole months leave the version file; only the month of the cutoff is rewritten.
        """
        month, old = cutoff[:7], F.col("market_ts_jst") < F.lit(cutoff).cast("timestamp_ntz")
        with self.batch() as version:
            parts = version["tables"].get(table, {})
            past = [m for m in parts if m < month]
            dropped = self.read(table, past).count()
            at_cutoff = self.read(table, [month])
            cut = at_cutoff.where(old).count()
            if cut:
                left = checkpoint(at_cutoff.where(~old))
                past.append(month)
            for m in past:
                del parts[m]
            if cut and not left.isEmpty():
                self._store_months(version, table, left, [month])
            return dropped + cut

    def init_tables(self, asset_dim: DataFrame | None = None) -> DataFrame:
        """Create every missing table with its declared schema and seed the areas.

        Existing tables and rows are kept.  A given ``asset_dim`` becomes ``dim_asset``
        when that table is absent.  Returns one row per table with its row count.
        """
        with self.batch() as version:
            for table in TABLE_SCHEMAS:
                if self.exists(table):
                    if table == "dim_area":
                        stored = self.read(table)
                        seeded = seed_areas(stored)
                        if seeded.count() != stored.count():
                            self.overwrite(table, seeded)
                    continue
                if table == "dim_area":
                    self.overwrite(table, seed_areas(self.spark.createDataFrame([], AREA_SCHEMA)))
                elif table == "dim_asset" and asset_dim is not None:
                    self.overwrite(table, asset_dim)
                elif table in FACT_SCHEMAS:
                    version["tables"][table] = {}
                else:
                    self.overwrite(table, self.spark.createDataFrame([], TABLE_SCHEMAS[table]))
        rows = [
            (table, list(STAR_KEYS[table]), table in FACT_SCHEMAS, self.read(table).count())
            for table in TABLE_SCHEMAS
        ]
        return self.spark.createDataFrame(
            rows, "table_name string, key_columns array<string>, partitioned boolean, row_count bigint"
        )
