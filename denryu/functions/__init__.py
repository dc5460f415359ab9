"""Column expressions shared by the jobs: number cleaning, time parsing and codes.

Every function here returns a ``pyspark.sql.Column`` built from built-in functions, so it
runs inside whole-stage code generation on the executors.
"""

from denryu.functions.numbers import clean_numeric, to_int_checked
from denryu.functions.times import (
    clock_label_ts,
    lenient_datetime,
    parse_day,
    slot_code_ts,
    ustrip,
)
from denryu.functions.codes import composite_code, stable_id

__all__ = [
    "clean_numeric",
    "to_int_checked",
    "clock_label_ts",
    "lenient_datetime",
    "parse_day",
    "slot_code_ts",
    "ustrip",
    "composite_code",
    "stable_id",
]
