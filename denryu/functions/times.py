"""Market time parsing.

Market times are JST wall clock and are kept as ``timestamp_ntz``: nothing here converts
time zones, so results do not depend on the session time zone.  Each parser returns a
``(timestamp, error)`` pair where that makes sense, so that a job can reject a whole file
when one of its timestamps cannot be formed instead of failing the Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No sum of a day and more minutes than these lands in the years 1 to 9999.
_MOST_MINUTES = 5_300_000_000


# Unicode white space, as Python's str.strip removes it (``trim`` only removes ASCII space).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_DATE_SHAPE = r"^[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2}$"
_CLOCK_SHAPE = r"^(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)$"
# A label as feeds mostly write it, which needs no cleaning.
_PLAIN_CLOCK = _CLOCK_SHAPE.removesuffix("$") + r"(?:\[kWh\])?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ustrip(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips ASCII space)."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def parse_day(col: Column | str) -> Column:
    """Midnight of a ``Y/M/D`` or ``Y-M-D`` date text (trimmed, one- or two-digit fields), or null."""
    s = ustrip(col)
    day = F.coalesce(F.try_to_date(s, "yyyy/M/d"), F.try_to_date(s, "yyyy-M-d"))
    return F.when(s.rlike(_DATE_SHAPE), day.cast("timestamp_ntz"))


def slot_code_ts(date_col: Column | str, code_col: Column | str, interval_minutes: int = 30) -> tuple[Column, Column]:
    """Start of a numbered slot: the day's midnight plus ``(code - 1) × interval``.

    Code 1 is 00:00, 48 is 23:30, 49 the next midnight and 0 is 23:30 of the day before.
    Returns ``(market_ts_jst, error)``; an unreadable date or code, or a time outside the
    years 1 to 9999, gives ``(null, true)``.
    """
    day = parse_day(date_col)
    code_text = ustrip(code_col)
    code = F.when(code_text.rlike(r"^[+-]?[0-9]+$"), code_text.try_cast("long"))
    most = _MOST_MINUTES // interval_minutes
    code_ok = code.isNotNull() & code.between(-most, most)
    ts = F.when(
        day.isNotNull() & code_ok,
        F.timestamp_add("MINUTE", (code - F.lit(1)) * F.lit(interval_minutes), day),
    )
    ts = F.when(F.year(ts).between(1, 9999), ts)
    return ts, ts.isNull()


def clock_label_ts(date_col: Column | str, label_col: Column | str, *, day: Column | None = None) -> tuple[Column, Column]:
    """Date plus an ``HH:MM`` label (``[kWh]`` removed, trimmed); ``24:00`` is the next midnight.

    ``24:30``, ``0:30``, ``12:3`` and ``25:00`` are errors.  Returns ``(market_ts_jst, error)``.
    ``day`` may pass an already parsed midnight (for wide rows, parsed once per row).
    """
    day = parse_day(date_col) if day is None else day
    label = ustrip(F.replace(_c(label_col), F.lit("[kWh]"), F.lit("")))

    def at(text: Column) -> Column:
        return F.timestamp_add("MINUTE", F.substring(text, 1, 2).try_cast("int") * 60 + F.substring(text, 4, 2).try_cast("int"), day)

    ts = F.when(day.isNull(), None).when(_c(label_col).rlike(_PLAIN_CLOCK), at(_c(label_col))).when(label.rlike(_CLOCK_SHAPE), at(label))
    return ts, ts.isNull()


def lenient_datetime(col: Column | str) -> Column:
    """``Y/M/D H:M`` or ``Y-M-D H:M`` text as a timestamp, else null (seconds included)."""
    s = F.translate(ustrip(col), "\u3000", " ")
    slash = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?U)\s+([0-9]{1,2}):([0-9]{1,2})$"
    dash = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?U)\s+([0-9]{1,2}):([0-9]{1,2})$"

    def build(pattern: str) -> Column:
        parts = [F.regexp_extract(s, pattern, i).try_cast("int") for i in range(1, 6)]
        return F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], F.lit(0))

    return F.when(s.rlike(slash), build(slash)).when(s.rlike(dash), build(dash))
