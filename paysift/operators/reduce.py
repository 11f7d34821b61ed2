"""Reduction of each dimension feed to one row per key.

Every reduction is a grouped aggregate, so Spark combines rows map-side
before the shuffle: a key that holds a third of all rows still sends only
one partial row per input partition across the network.

* accounts: the last row of a snapshot per account (greatest ``line_no``),
  even when its opening date is older or null;
* risk: the highest repaired level per account over every delivery;
* labels: the latest report per payment, marked as fraud.

Ids are exact text and a null id is a key of its own, as in a SQL GROUP BY.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import flag_level, ntz_literal, pick_latest_report


def newest_snapshot(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the snapshot with the greatest ``snapshot_date``.

    The newest date is a one-row aggregate joined back by broadcast, so only
    that snapshot's rows flow on; Parquet row-group statistics let the scan
    skip older snapshots.
    """
    newest = snapshots.agg(F.max(date_col).alias("_newest"))
    return (snapshots.join(F.broadcast(newest), F.col(date_col) == F.col("_newest"), "left_semi"))


def accounts_keep_last(snapshots: DataFrame, per_snapshot: bool = True) -> DataFrame:
    """One row per (snapshot_date, account_id): the opening date of the row
    with the greatest ``line_no``.  With ``per_snapshot=False`` the input must
    already be a single snapshot and the date column is dropped."""
    keys = ["snapshot_date", "account_id"] if per_snapshot else ["account_id"]
    return (snapshots.groupBy(*keys)
            .agg(F.max_by("opening_date", "line_no").alias("opening_date")))


def current_accounts(snapshots: DataFrame) -> DataFrame:
    """The account dimension: the newest snapshot, last row per account.

    Columns: ``account_id``, ``opening_date``."""
    return accounts_keep_last(newest_snapshot(snapshots).select("account_id", "opening_date", "line_no"),
                              per_snapshot=False)


def risk_highest(risk_rows: DataFrame, flag_col: str = "risk_flag") -> DataFrame:
    """One row per account_id with the highest repaired level over all rows.

    A later, lower flag never lowers it.  Columns: ``account_id``, ``risk_flag``."""
    return (risk_rows.groupBy("account_id")
            .agg(F.max(flag_level(F.col(flag_col))).alias("risk_flag")))


def labels_latest(reports: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """One label per payment_id from its latest report, with ``fraud_flag`` true.

    With ``as_of`` only reports dated on or before it count (inclusive), so
    null dates never count; the filter is applied before the reduction.
    """
    if as_of is not None:
        reports = reports.where(F.col("fraud_reported_date") <= ntz_literal(as_of))
    return (reports.groupBy("payment_id")
            .agg(pick_latest_report().alias("_latest"))
            .select("payment_id",
                    F.col("_latest.fraud_type").alias("fraud_type"),
                    F.col("_latest.fraud_reported_date").alias("fraud_reported_date"),
                    F.lit(True).alias("fraud_flag")))
