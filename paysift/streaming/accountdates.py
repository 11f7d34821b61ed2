"""Which payment dates a change of accounts revises.

An index holds the payment dates on which each account paid or was paid, in
buckets of accounts: ``<index>/refresh=N/bucket=K``.  A delivery that changes
ten accounts reads at most ten buckets of it, and no payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.streaming import feeds as fs

BUCKETS = 32
_INDEX = "account_id STRING, payment_date DATE, refresh INT, bucket INT"


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS)).cast("int")


def on_dates(dates: list[dt.date | None], day: Column | None = None) -> Column:
    """Whether ``day`` (default: ``payment_date``) is one of ``dates``, null among them."""
    day = F.col("payment_date") if day is None else day
    found = day.isin([d for d in dates if d is not None])
    return F.coalesce(found, F.lit(False)) | day.isNull() if None in dates else found


def add_dates(payments: DataFrame, index: str, refresh: int) -> None:
    """Add the accounts and dates of ``payments``; repeated with the same
    number, it replaces what it wrote."""
    roles = F.array_distinct(F.array("src_account_id", "dest_account_id"))
    (payments.select(F.explode(roles).alias("account_id"), F.to_date("timestamp").alias("payment_date")).distinct()
     .withColumn("bucket", _bucket()).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{index}/refresh={refresh}"))


def dates_of(spark: SparkSession, index: str, accounts: DataFrame, before: int) -> DataFrame:
    """Payment dates, null among them, of ``accounts`` (column ``account_id``)
    in what was added before refresh ``before``."""
    if not fs.folder_exists(spark, index):
        return spark.createDataFrame([], "payment_date DATE")
    buckets = [r[0] for r in accounts.select(_bucket()).distinct().collect()]
    dates = spark.read.schema(_INDEX).parquet(index).where((F.col("refresh") < before) & F.col("bucket").isin(buckets))
    changed = accounts.select(F.col("account_id").alias("_id"))
    return dates.join(changed, F.col("account_id").eqNullSafe(F.col("_id")), "left_semi").select("payment_date").distinct()


def changed_accounts(before: tuple[DataFrame | None, DataFrame | None],
                     after: tuple[DataFrame | None, DataFrame | None]) -> DataFrame:
    """Accounts whose opening date or risk level, as payments show them, differ
    between two states, with their values in the second; a state is its accounts
    and its risk levels."""
    sides = []
    for side, (accounts, risk) in (("old", before), ("new", after)):
        opening = F.col("opening_date").alias(f"{side}_opening")
        level = F.col("risk_flag").alias(f"{side}_risk")
        sides += [df.select("account_id", value) for df, value in ((accounts, opening), (risk, level)) if df is not None]
    if not sides:
        raise ValueError("neither state has accounts or risk levels")
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.unionByName(side, allowMissingColumns=True)
    value = {c: F.max(c) if c in rows.columns else F.first(F.lit(None)) for c in ("old_opening", "new_opening", "old_risk", "new_risk")}
    same = (value["old_opening"].eqNullSafe(value["new_opening"])
            & (F.coalesce(value["old_risk"], F.lit(0)) == F.coalesce(value["new_risk"], F.lit(0))))
    return (rows.groupBy("account_id")
            .agg(same.alias("same"), value["new_opening"].cast("timestamp_ntz").alias("opening_date"),
                 F.coalesce(value["new_risk"], F.lit(0)).cast("int").alias("risk_flag"))
            .where("not same").drop("same"))


def revised_rows(payments: DataFrame, accounts: DataFrame, dates: DataFrame) -> DataFrame:
    """For each of ``dates``: its payments that name one of ``accounts``
    (``changed_rows``) and all its payments (``total_rows``)."""
    day, out = dates.select(F.col("payment_date").alias("_day")), payments.withColumn("payment_date", F.to_date("timestamp"))
    out = out.join(day, F.col("payment_date").eqNullSafe(F.col("_day")), "left_semi")
    for role in ("src", "dest"):
        changed = accounts.select(F.col("account_id").alias(f"_{role}"), F.lit(1).alias(f"_by_{role}"))
        out = out.join(changed, F.col(f"{role}_account_id").eqNullSafe(F.col(f"_{role}")), "left")
    return out.groupBy("payment_date").agg(F.count(F.coalesce("_by_src", "_by_dest")).alias("changed_rows"),
                                           F.count(F.lit(1)).alias("total_rows"))
