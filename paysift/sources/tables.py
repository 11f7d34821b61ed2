"""The four payment feeds as landed Parquet tables.

A feed root is a folder holding one Parquet table per feed, named
``<feed>.parquet``:

* ``payments`` - the payment API feed, one row per delivered record;
* ``account_snapshots`` - full account snapshots, one per ``snapshot_date``;
* ``risk_flags`` - raw risk-flag rows as delivered, with their file;
* ``fraud_reports`` - fraud reports arriving weeks after the payment;
* ``feed_files`` / ``feed_columns`` - raw CSV drops line by line, and the
  declared feed contract.

Only the columns a job selects are read: Parquet column pruning and filter
pushdown happen in the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


FEEDS = ("payments", "account_snapshots", "risk_flags", "fraud_reports")

PAYMENT_COLUMNS = ["payment_id", "src_account_id", "dest_account_id",
                   "payment_reference", "amount", "timestamp"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; a missing table raises ``FileNotFoundError``."""
    try:
        df = spark.read.parquet(table_path(root, name))
    except AnalysisException as exc:
        raise FileNotFoundError(f"feed table {name!r} is not readable under {root}: {exc}") from exc
    return df


@dataclass(frozen=True)
class Feeds:
    """The four feeds of one run.  Any of them may be absent (None) in the
    incremental job before its first delivery."""

    payments: DataFrame
    account_snapshots: DataFrame | None = None
    risk_flags: DataFrame | None = None
    fraud_reports: DataFrame | None = None


def read_feeds(spark: SparkSession, root: str, require_all: bool = True) -> Feeds:
    """Read the four feeds under ``root``.

    With ``require_all`` the run is refused (``ValueError``) unless every feed
    is readable, and the message names the missing ones.
    """
    found: dict[str, DataFrame | None] = {}
    missing = []
    for name in FEEDS:
        try:
            found[name] = read_table(spark, root, name)
        except FileNotFoundError:
            found[name] = None
            missing.append(name)
    if missing and (require_all or "payments" in missing):
        raise ValueError(f"cannot consolidate: feeds not readable: {', '.join(missing)}")
    return Feeds(**found)
