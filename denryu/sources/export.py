"""CSV and JSON export of query results.

Rendering is a column expression per row (``to_csv``/``to_json`` of a struct), so it runs
on the executors; the line numbers come from the result order.  A large export is a folder of
text parts that follow each other in name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from denryu.operators.numbering import numbered

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _text_fields(df: DataFrame, ts_format: str) -> list[Column]:
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, ts_format)
        out.append(c.alias(f.name))
    return out


def csv_lines(result: DataFrame) -> DataFrame:
    """A result as CSV text lines: line 1 the header, then one line per row, in order.

    Fields are quoted only when they hold a comma, quote or line break; null is empty;
    timestamps are ``YYYY-MM-DD HH:MM:SS``.  No rows gives no lines, not even a header.
    """
    cols = result.columns
    body = numbered(result, name="_n").select(
        (F.col("_n") + 2).cast("int").alias("line_no"),
        F.to_csv(
            F.struct(*_text_fields(result, TS_FORMAT)),
            {"quoteAll": "false", "escape": '"', "nullValue": "", "emptyValue": '""', "timestampNTZFormat": TS_FORMAT},
        ).alias("line"),
    )
    header = ",".join(_csv_field(c) for c in cols)
    head = body.limit(1).select(F.lit(1).alias("line_no"), F.lit(header).alias("line"))
    return head.unionByName(body)


def _csv_field(text: str) -> str:
    if any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def json_objects(result: DataFrame) -> DataFrame:
    """A result as JSON objects, one per row in order, nulls kept and ISO timestamps."""
    return numbered(result, name="_n").select(
        (F.col("_n") + 1).cast("int").alias("row_no"),
        F.to_json(
            F.struct(*_text_fields(result, ISO_FORMAT)),
            {"ignoreNullFields": "false"},
        ).alias("json"),
    )


def write_lines(lines: DataFrame, path: str, line_end: str = "\n") -> None:
    """Write numbered text lines (number, text) in order, many at a time."""
    number, text = lines.columns
    lines.repartitionByRange(number).sortWithinPartitions(number).select(text).write.mode("error").option("lineSep", line_end).text(path)
