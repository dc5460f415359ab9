"""The fixed lookup tables as DataFrames, and the joins that use them.

Areas (10 rows), markets (2) and intertie lines (11) are fixed by the grid's layout, so
they carry a proven size bound and are broadcast in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from denryu.specs import AREAS, INTERTIES, MARKETS

AREA_SCHEMA = "area_id smallint, area_code string, area_name string, display_order smallint, is_market_area boolean"
MARKET_SCHEMA = "market_code string, market_name string, description string"


def area_seed(spark: SparkSession) -> DataFrame:
    """The ten seed rows of the area dimension."""
    return spark.createDataFrame(list(AREAS), AREA_SCHEMA)


def market_seed(spark: SparkSession) -> DataFrame:
    """The two market rows as they are registered."""
    return spark.createDataFrame(list(MARKETS), MARKET_SCHEMA)


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(v) for pair in pairs for v in pair])


def intertie_from(line: Column) -> Column:
    """From-area name of an intertie line by exact name, null for an unknown line."""
    return F.try_element_at(_literal_map((n, a) for n, a, _ in INTERTIES), line)


def intertie_to(line: Column) -> Column:
    """To-area name of an intertie line by exact name, null for an unknown line."""
    return F.try_element_at(_literal_map((n, b) for n, _, b in INTERTIES), line)


def area_id_of(name: Column) -> Column:
    """Area id of an exact area name (no trimming or case folding), null when unknown."""
    ids = F.create_map(*[x for area_id, _, area_name, _, _ in AREAS for x in (F.lit(area_name), F.lit(area_id).cast("smallint"))])
    return F.try_element_at(ids, name)


def area_name_of(area_id: Column) -> Column:
    """Area name of an area id, null when unknown."""
    names = F.create_map(*[x for i, _, n, _, _ in AREAS for x in (F.lit(i).cast("smallint"), F.lit(n))])
    return F.try_element_at(names, area_id.cast("smallint"))


def intertie_endpoints(lines: DataFrame, line_col: str = "line_name") -> DataFrame:
    """Attach ``from_area_name`` and ``to_area_name`` by exact line name.

    A line that is not in the topology keeps its row with both endpoints null.  The
    11-line topology is applied as an inline map lookup, so no join is planned.
    """
    line = F.col(line_col)
    return lines.withColumn("from_area_name", intertie_from(line)).withColumn("to_area_name", intertie_to(line))


def resolve_area(df: DataFrame, name_col: str = "area_name", id_col: str = "area_id") -> DataFrame:
    """Map an area name to its id by exact match; adds ``id_col`` and ``unknown``.

    No trimming or case folding: ``'東京 '`` and ``'Tokyo'`` are unknown.  A null name is
    unknown too.  Rows are never dropped; strict feeds turn unknown rows into a file failure.
    """
    return df.withColumn(id_col, area_id_of(F.col(name_col))).withColumn("unknown", F.col(id_col).isNull())
