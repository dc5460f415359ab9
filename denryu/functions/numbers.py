"""Number text to doubles and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commas and any Unicode white space (U+3000 included) are dropped before parsing.
_DROP = (
    ",\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A plain decimal literal with ASCII digits; Spark's cast alone would also take 1d or 0x1p3.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same literal with nothing after it, not even a line end: such text needs no cleaning.
_PLAIN = _DECIMAL.removesuffix("$") + r"\z"
_SPECIAL = r"^(?i)[+-]?(nan|infinity)$"


def clean_numeric(col: Column | str) -> Column:
    """Landed number text as a double; junk, empty and null markers become null.

    ``'1,234.5'`` → 1234.5, ``'12　345'`` → 12345, ``' -5 '`` → -5, ``'abc'`` → null.
    ``NaN`` and ``Infinity`` (any case, optional sign) keep their special values so the
    range check can reject them.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.translate(c, _DROP, "")
    special = s.rlike(_SPECIAL)
    negative = s.startswith("-")
    special_value = (
        F.when(F.lower(s).contains("nan"), F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(c.rlike(_PLAIN), c.try_cast("double"))
        .when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(special, special_value)
        .otherwise(F.lit(None).cast("double"))
    )


def to_int_checked(value: Column, low: int, high: int) -> tuple[Column, Column]:
    """Truncate a double toward zero into ``[low, high]``.

    Returns ``(int_value, bad)`` where ``bad`` is true for NaN, infinities and values
    outside the range; ``int_value`` is null then.  A null input gives ``(null, false)``.
    """
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    bad = value.isNotNull() & (
        F.isnan(value) | (value >= F.lit(high + 1.0)) | (value <= F.lit(low - 1.0))
    )
    int_value = F.when(value.isNotNull() & ~bad, truncated.cast("long"))
    return int_value, bad
