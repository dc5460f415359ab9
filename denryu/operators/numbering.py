"""Row numbers over results and groups of any size, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from denryu.operators.files import BROADCAST_FILE_ROWS
from denryu.session import checkpoint

_TASK_ROWS = 1 << 33  # monotonically_increasing_id counts this many ids for each task


def numbered(rows: DataFrame, order: Sequence[Column | str] = (), group: Sequence[str] = (), name: str = "position") -> DataFrame:
    """``rows`` with a long column ``name``: their place from 0 in ``order`` within their ``group``.

    The rows are sorted into ranges, so a group that holds most of them spreads over many tasks; each
    range then needs only the number of rows before it.  Rows equal in ``order`` are numbered in any order.
    Null group values form a group.  Without an order or group, rows are numbered as they come, e.g. from a sorted query.
    """
    at, task, base = f"_{name}_at", f"_{name}_task", f"_{name}_base"
    keys = [*(F.col(g) for g in group), *order]
    if keys:
        placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    else:
        placed = rows
    placed = checkpoint(placed.withColumn(at, F.monotonically_increasing_id()))
    runs = placed.groupBy(*group, F.floor(F.col(at) / _TASK_ROWS).alias(task)).agg(F.min(at).alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*group).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    runs = checkpoint(runs.select(*[F.col(g).alias(f"_{name}_{g}") for g in group], F.col(task), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias(base)))
    if runs.count() <= BROADCAST_FILE_ROWS:
        runs = F.broadcast(runs)
    same = F.floor(F.col(at) / _TASK_ROWS) == F.col(task)
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{name}_{g}"))
    return placed.join(runs, same).select(*rows.columns, (F.col(at) + F.col(base)).alias(name))
