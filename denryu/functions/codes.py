"""Natural asset codes and stable surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_code(*parts: Column | str, sep: str = "|") -> Column:
    """Join code parts with a pipe, unchanged; any null part makes the code null.

    ``concat`` is used on purpose: ``concat_ws`` would silently skip null parts.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.concat(*pieces)


def stable_id(*parts: Column | str) -> Column:
    """A positive 60-bit id from the SHA-256 of the key parts.

    The parts are JSON-encoded as an array first, so ``('a|b', 'c')`` and ``('a', 'b|c')``
    hash differently.  The same key gives the same id on every run, whatever the order,
    partitioning or other rows of the input; the constraint check reports collisions.
    """
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    digest = F.sha2(F.to_json(F.array(*cols)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
