"""Column expressions shared by every job; all are built-in Spark SQL expressions."""

from paysift.functions.flags import flag_is_valid, flag_level, flag_number
from paysift.functions.labels import latest_report_key, pick_latest_report
from paysift.functions.times import (
    plain_decimal,
    strict_date,
    strict_timestamp,
    is_plain_decimal,
    is_strict_timestamp,
    days_between,
    ntz_micros,
    ntz_literal,
)

__all__ = [
    "flag_is_valid", "flag_level", "flag_number",
    "latest_report_key", "pick_latest_report",
    
    "plain_decimal", "strict_date", "strict_timestamp", "is_plain_decimal",
    "is_strict_timestamp", "days_between", "ntz_micros", "ntz_literal",
]
