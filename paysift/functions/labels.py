"""Ordering of fraud reports.

A payment may be reported several times.  Its label is its *latest* report:
the greatest ``fraud_reported_date`` (null dates lose), ties broken by
``fraud_type`` ascending with null types last.  The winner is expressed as
the minimum of a sortable struct so that Spark can reduce it with a
map-side partial aggregate instead of sorting every report of a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.functions.times import ntz_micros


def latest_report_key(date_col: str = "fraud_reported_date", type_col: str = "fraud_type") -> Column:
    """Struct whose minimum is the latest report, carrying the report's values.

    Fields, in comparison order: date is null, minus the date in microseconds,
    type is null, type, then the payload (type and date as given).
    """
    date = F.col(date_col)
    kind = F.col(type_col)
    return F.struct(
        date.isNull().alias("date_missing"),
        (-ntz_micros(date)).alias("neg_date"),
        kind.isNull().alias("type_missing"),
        kind.alias("type_order"),
        kind.alias("fraud_type"),
        date.alias("fraud_reported_date"),
    )


def pick_latest_report(date_col: str = "fraud_reported_date", type_col: str = "fraud_type") -> Column:
    """Aggregate expression: the latest report of a group (a struct with
    ``fraud_type`` and ``fraud_reported_date`` fields)."""
    return F.min(latest_report_key(date_col, type_col))
