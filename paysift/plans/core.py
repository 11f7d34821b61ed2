"""The unified table and the reductions and enrichments it is built from.

Each job takes the session and the feed root and returns a DataFrame.  The
``*_SQL`` constants state the same result in SQL over the landed tables
(DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import flag_is_valid, flag_level
from paysift.operators import enrich, reduce
from paysift.plans import sqlparts as sp
from paysift.session import new_run_dir
from paysift.sources.tables import Feeds, read_feeds, read_table


def build_unified(feeds: Feeds, keep: list[str] | None = None) -> DataFrame:
    """The unified table over four feeds (lazy).  Absent feeds take defaults."""
    accounts = (reduce.current_accounts(feeds.account_snapshots)
                if feeds.account_snapshots is not None else None)
    risk = reduce.risk_highest(feeds.risk_flags) if feeds.risk_flags is not None else None
    labels = reduce.labels_latest(feeds.fraud_reports) if feeds.fraud_reports is not None else None
    return enrich.unify(feeds.payments, accounts, risk, labels, keep=keep)


def unified_frame(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """The unified table over the feeds under ``root``, not written."""
    return build_unified(read_feeds(spark, root, require_all=True), keep=keep)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def unified_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The batch job: refuse to run unless all four feeds are readable, build
    the unified table and write it as Parquet at ``output`` (replacing the
    previous table; a fresh folder in the work area by default).  Returns
    the written table."""
    feeds = read_feeds(spark, root, require_all=True)
    output = output or new_run_dir(spark, "unified_table")
    write_parquet(build_unified(feeds), output)
    return spark.read.parquet(output)


UNIFIED_TABLE_SQL = f"WITH {sp.UNIFIED} SELECT * FROM unified"


def accounts_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot reduced to one row per account: the last row in
    delivery order (greatest line_no) wins, even if older or null."""
    return reduce.accounts_keep_last(read_table(spark, root, "account_snapshots"))


ACCOUNTS_KEEP_LAST_SQL = """
SELECT snapshot_date, account_id, opening_date FROM (
  SELECT snapshot_date, account_id, opening_date,
         row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY line_no DESC) rn
  FROM account_snapshots) t WHERE rn = 1"""


def account_snapshot_refresh_batch(spark: SparkSession, root: str) -> DataFrame:
    """The current account dimension: newest snapshot, last row per account."""
    return reduce.current_accounts(read_table(spark, root, "account_snapshots"))


ACCOUNT_SNAPSHOT_REFRESH_SQL = f"WITH {sp.CURRENT_ACCOUNTS} SELECT * FROM current_accounts"


def risk_flag_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every raw risk row with its repaired level and a validity marker."""
    risk = read_table(spark, root, "risk_flags")
    return risk.select("delivery_file", "line_no", "account_id",
                       F.col("risk_flag").alias("raw_flag"),
                       flag_level("risk_flag").alias("risk_flag"),
                       flag_is_valid("risk_flag").alias("valid"))


RISK_FLAG_REPAIR_SQL = f"""
SELECT delivery_file, line_no, account_id, risk_flag AS raw_flag,
       {sp.flag_level('risk_flag')} AS risk_flag, {sp.flag_valid('risk_flag')} AS valid
FROM risk_flags"""


def invalid_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct invalid raw flag texts (exact; null is one value) with counts."""
    risk = read_table(spark, root, "risk_flags")
    return (risk.where(~flag_is_valid("risk_flag"))
            .groupBy(F.col("risk_flag").alias("raw_flag"))
            .agg(F.count(F.lit(1)).alias("rows")))


INVALID_RISK_FLAGS_SQL = f"""
SELECT risk_flag AS raw_flag, count(*) AS rows FROM risk_flags
WHERE NOT {sp.flag_valid('risk_flag')} GROUP BY risk_flag"""


def risk_highest(spark: SparkSession, root: str) -> DataFrame:
    """One flag per account: the highest repaired level over every delivery."""
    return reduce.risk_highest(read_table(spark, root, "risk_flags"))


RISK_HIGHEST_SQL = f"WITH {sp.RISK_HIGHEST} SELECT * FROM risk_highest"


def labels_latest(spark: SparkSession, root: str) -> DataFrame:
    """One label per reported payment: its latest report, marked as fraud."""
    return (reduce.labels_latest(read_table(spark, root, "fraud_reports"))
            .select("payment_id", "fraud_type", "fraud_reported_date", "fraud_flag"))


LABELS_LATEST_SQL = f"WITH {sp.latest_labels()} SELECT * FROM labels_latest"

LABELS_AS_OF = dt.datetime(2024, 12, 31)


def labels_as_of(spark: SparkSession, root: str, as_of: dt.datetime = LABELS_AS_OF) -> DataFrame:
    """Labels visible at ``as_of``: reports dated on or before it (inclusive),
    reduced to the latest per payment."""
    return (reduce.labels_latest(read_table(spark, root, "fraud_reports"), as_of=as_of)
            .select("payment_id", "fraud_type", "fraud_reported_date", "fraud_flag"))


_AS_OF_FILTER = "fraud_reported_date <= TIMESTAMP '2024-12-31 00:00:00'"
LABELS_AS_OF_SQL = f"WITH {sp.latest_labels(where=_AS_OF_FILTER)} SELECT * FROM labels_latest"


def enrich_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Payments with both parties' opening dates from the current snapshot."""
    payments = read_table(spark, root, "payments")
    accounts = reduce.current_accounts(read_table(spark, root, "account_snapshots"))
    return enrich.enrich_accounts(payments, accounts)


ENRICH_ACCOUNTS_SQL = f"""
WITH {sp.CURRENT_ACCOUNTS}
SELECT p.payment_id, p.src_account_id, p.dest_account_id, p.payment_reference, p.amount, p."timestamp",
       s.opening_date AS src_opening_date, d.opening_date AS dest_opening_date
FROM payments p
LEFT JOIN current_accounts s ON p.src_account_id IS NOT DISTINCT FROM s.account_id
LEFT JOIN current_accounts d ON p.dest_account_id IS NOT DISTINCT FROM d.account_id"""


def enrich_risk(spark: SparkSession, root: str) -> DataFrame:
    """Payments with both parties' highest risk levels; 0 when unflagged."""
    payments = read_table(spark, root, "payments")
    risk = reduce.risk_highest(read_table(spark, root, "risk_flags"))
    return enrich.enrich_risk(payments, risk)


ENRICH_RISK_SQL = f"""
WITH {sp.RISK_HIGHEST}
SELECT p.payment_id, p.src_account_id, p.dest_account_id, p.payment_reference, p.amount, p."timestamp",
       coalesce(s.risk_flag, 0) AS src_risk_flag, coalesce(d.risk_flag, 0) AS dest_risk_flag
FROM payments p
LEFT JOIN risk_highest s ON p.src_account_id IS NOT DISTINCT FROM s.account_id
LEFT JOIN risk_highest d ON p.dest_account_id IS NOT DISTINCT FROM d.account_id"""


def enrich_labels(spark: SparkSession, root: str) -> DataFrame:
    """Payments with their fraud label; unreported payments are not fraud."""
    payments = read_table(spark, root, "payments")
    labels = reduce.labels_latest(read_table(spark, root, "fraud_reports"))
    return enrich.enrich_labels(payments, labels)


ENRICH_LABELS_SQL = f"""
WITH {sp.latest_labels()}
SELECT p.payment_id, p.src_account_id, p.dest_account_id, p.payment_reference, p.amount, p."timestamp",
       coalesce(l.fraud_flag, false) AS fraud_flag, l.fraud_type, l.fraud_reported_date
FROM payments p LEFT JOIN labels_latest l ON p.payment_id IS NOT DISTINCT FROM l.payment_id"""


def unified_missing_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The unified table when only payments have arrived: every dimension
    column takes its default.  Empty payments give an empty typed table."""
    payments = read_table(spark, root, "payments")
    return enrich.unify(payments)


UNIFIED_MISSING_FEEDS_SQL = """
SELECT payment_id, src_account_id, dest_account_id, payment_reference, amount, "timestamp",
       CAST(NULL AS TIMESTAMP) AS src_opening_date, CAST(NULL AS TIMESTAMP) AS dest_opening_date,
       0 AS src_risk_flag, 0 AS dest_risk_flag, false AS fraud_flag,
       CAST(NULL AS VARCHAR) AS fraud_type, CAST(NULL AS TIMESTAMP) AS fraud_reported_date
FROM payments"""



def risk_delivery_selection(spark: SparkSession, root: str) -> DataFrame:
    """The risk input the incremental job uses: the weekly batch deliveries
    if any exist, otherwise the full risk file, never both; then the
    highest repaired level per account."""
    from paysift.operators.history import FULL_RISK_FILE
    risk = read_table(spark, root, "risk_flags")
    is_batch = F.col("delivery_file").rlike(r"^risk_feed_batch_.*[.]csv$")
    has_batch = risk.select(F.count_if(is_batch) > 0).scalar()
    chosen = risk.where(F.when(has_batch, is_batch).otherwise(F.col("delivery_file") == FULL_RISK_FILE))
    return reduce.risk_highest(chosen)


RISK_DELIVERY_SELECTION_SQL = f"""
WITH chosen AS (
  SELECT * FROM risk_flags
  WHERE CASE WHEN EXISTS (SELECT 1 FROM risk_flags
                          WHERE regexp_full_match(delivery_file, '^risk_feed_batch_.*[.]csv$'))
             THEN regexp_full_match(delivery_file, '^risk_feed_batch_.*[.]csv$')
             ELSE delivery_file = 'external_risk_feed.csv' END)
SELECT account_id, max({sp.flag_level('risk_flag')}) AS risk_flag FROM chosen GROUP BY 1"""

