"""Per-file status joins.

Many rules act on whole files: a file with one unreadable timestamp loses all its rows,
a file that fails a check is not loaded.  The per-file table is an aggregate, so it is
small next to the rows, but the number of files still grows with the data.  These helpers
broadcast it only after counting it, and fall back to a shuffle join beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-file table that is broadcast to every executor (rows).
BROADCAST_FILE_ROWS = 200_000


def join_file_table(rows: DataFrame, files: DataFrame, how: str, on: str = "source_file") -> DataFrame:
    """Join ``rows`` to a per-file table, broadcasting it only when it is proven small.

    ``files`` is counted first; up to ``BROADCAST_FILE_ROWS`` rows it is broadcast (no
    shuffle of ``rows``), above that the join is left to a shuffle join with AQE skew
    handling.  ``how`` is any join type (``left_anti`` and ``left_semi`` are typical).
    """
    files = files.cache()
    n = files.count()
    if n == 0:
        if how == "left_anti":
            files.unpersist()
            return rows
        if how in ("left_semi", "inner"):
            files.unpersist()
            return rows.limit(0) if how == "left_semi" else rows.join(files, on, how)
    right = F.broadcast(files) if n <= BROADCAST_FILE_ROWS else files
    return rows.join(right, on, how)
