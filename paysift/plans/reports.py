"""Reporting and monitoring jobs over the feeds and the unified table.

Every job is a function of (spark, root) returning a DataFrame; the
``*_SQL`` constants restate each result in SQL for comparison in tests.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import metrics, reduce
from paysift.operators.enrich import UNIFIED_COLUMNS
from paysift.operators.timewindows import max_rows_within
from paysift.plans import sqlparts as sp
from paysift.plans.core import build_unified, enrich_labels, unified_frame
from paysift.session import materialize, new_run_dir
from paysift.sources.tables import read_feeds, read_table


def feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each feed as received and after reduction to one row per key,
    plus the unified result."""
    feeds = read_feeds(spark, root)
    payments = feeds.payments.agg(F.count(F.lit(1)).alias("n"))
    snaps = feeds.account_snapshots
    newest = snaps.select(F.max("snapshot_date")).scalar()
    # A struct of the key counts a null id as one distinct value.
    accounts = snaps.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_distinct(F.when(F.col("snapshot_date") == newest, F.struct("account_id"))).alias("reduced"))
    risk = feeds.risk_flags.agg(F.count(F.lit(1)).alias("raw"),
                                F.count_distinct(F.struct("account_id")).alias("reduced"))
    labels = feeds.fraud_reports.agg(F.count(F.lit(1)).alias("raw"),
                                     F.count_distinct(F.struct("payment_id")).alias("reduced"))
    unified = build_unified(feeds).agg(F.count(F.lit(1)).alias("n"))
    def row(name: str, df: DataFrame, raw: str, reduced: str) -> DataFrame:
        return df.select(F.lit(name).alias("feed"), F.col(raw).cast("long").alias("raw_rows"),
                         F.col(reduced).cast("long").alias("reduced_rows"))
    return (row("payments", payments, "n", "n")
            .unionByName(row("accounts", accounts, "raw", "reduced"))
            .unionByName(row("risk", risk, "raw", "reduced"))
            .unionByName(row("labels", labels, "raw", "reduced"))
            .unionByName(row("unified", unified, "n", "n")))


FEED_COUNTS_SQL = f"""
WITH {sp.UNIFIED}
SELECT 'payments' AS feed, count(*) AS raw_rows, count(*) AS reduced_rows FROM payments
UNION ALL SELECT 'accounts', (SELECT count(*) FROM account_snapshots),
  (SELECT count(*) FROM (SELECT DISTINCT account_id FROM account_snapshots
     WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots)))
UNION ALL SELECT 'risk', count(*), count(DISTINCT coalesce(account_id, chr(0))) FROM risk_flags
UNION ALL SELECT 'labels', count(*), count(DISTINCT coalesce(payment_id, chr(0))) FROM fraud_reports
UNION ALL SELECT 'unified', count(*), count(*) FROM unified"""


def payment_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest payment time of the payment feed, with row and null counts."""
    return metrics.payment_time_range(read_table(spark, root, "payments"))


PAYMENT_TIME_RANGE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_ts,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM payments"""


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of accounts at each risk level, after one highest level per account."""
    return metrics.risk_distribution(reduce.risk_highest(read_table(spark, root, "risk_flags")))


RISK_DISTRIBUTION_SQL = f"WITH {sp.RISK_HIGHEST} SELECT risk_flag, count(*) AS accounts FROM risk_highest GROUP BY 1"


def fraud_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of reported payments per fraud type of their latest report (null types omitted)."""
    return metrics.fraud_type_distribution(reduce.labels_latest(read_table(spark, root, "fraud_reports")))


FRAUD_TYPE_DISTRIBUTION_SQL = f"""
WITH {sp.latest_labels()}
SELECT fraud_type, count(*) AS cases FROM labels_latest WHERE fraud_type IS NOT NULL GROUP BY 1"""


def unified_summary(spark: SparkSession, root: str) -> DataFrame:
    """The run summary of the unified table: size, time range, coverage of account details, flagged parties and fraud rate."""
    return metrics.unified_summary(unified_frame(spark, root))


UNIFIED_SUMMARY_SQL = f"""
WITH {sp.UNIFIED}, a AS (
  SELECT count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
         count(src_opening_date) AS src_with_details, count(dest_opening_date) AS dest_with_details,
         count(*) FILTER (WHERE src_risk_flag > 0) AS src_flagged,
         count(*) FILTER (WHERE dest_risk_flag > 0) AS dest_flagged,
         count(*) FILTER (WHERE fraud_flag) AS fraud_rows
  FROM unified)
SELECT rows, first_ts, last_ts, src_with_details, dest_with_details,
       rows - src_with_details AS src_missing, rows - dest_with_details AS dest_missing,
       src_flagged, dest_flagged, fraud_rows,
       100.0 * src_with_details / nullif(rows, 0) AS src_details_pct,
       100.0 * dest_with_details / nullif(rows, 0) AS dest_details_pct,
       100.0 * fraud_rows / nullif(rows, 0) AS fraud_pct
FROM a"""


def unified_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five unified rows in payment arrival order, with their position.
    The order is that of the payments, so only the first five are enriched."""
    feeds = read_feeds(spark, root, require_all=True)
    first = materialize(metrics.first_arrived(feeds.payments), "first_payments")
    return metrics.unified_preview(build_unified(replace(feeds, payments=first), keep=["received_at"]))


UNIFIED_PREVIEW_SQL = f"""
WITH {sp.UNIFIED_CTES},
u AS ({sp.UNIFIED_SELECT.format(extra=', p.received_at')})
SELECT CAST(row_number() OVER (ORDER BY received_at ASC NULLS LAST, payment_id ASC NULLS LAST,
       amount ASC NULLS LAST, payment_reference ASC NULLS LAST) AS INTEGER) AS position,
       {', '.join(UNIFIED_COLUMNS).replace('timestamp', '"timestamp"')}
FROM u
ORDER BY received_at ASC NULLS LAST, payment_id ASC NULLS LAST, amount ASC NULLS LAST,
         payment_reference ASC NULLS LAST
LIMIT 5"""


def daily_quality_metrics(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quality metrics per payment date, stored as a monitoring table
    partitioned by date: a run replaces only the dates it computes."""
    output = output or new_run_dir(spark, "daily_quality_metrics")
    daily = metrics.daily_quality_metrics(unified_frame(spark, root))
    with_part = daily.withColumn("metric_date", F.coalesce(F.col("payment_date").cast("string"), F.lit("none")))
    (with_part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric_date").parquet(output))
    return spark.read.parquet(output).drop("metric_date")


DAILY_QUALITY_METRICS_SQL = f"""
WITH {sp.UNIFIED}
SELECT CAST("timestamp" AS DATE) AS payment_date, count(*) AS rows,
       count(*) FILTER (WHERE src_opening_date IS NULL) AS src_missing,
       count(*) FILTER (WHERE dest_opening_date IS NULL) AS dest_missing,
       count(*) FILTER (WHERE src_risk_flag > 0) AS src_flagged,
       count(*) FILTER (WHERE dest_risk_flag > 0) AS dest_flagged,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
       100.0 * count(*) FILTER (WHERE fraud_flag) / count(*) AS fraud_pct,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM unified GROUP BY 1"""


def stream_progress(spark: SparkSession, root: str) -> DataFrame:
    """Payment records received per arrival day and cumulatively."""
    return metrics.stream_progress(read_table(spark, root, "payments"))


STREAM_PROGRESS_SQL = """
SELECT received_date, rows, CAST(sum(rows) OVER (ORDER BY received_date) AS BIGINT) AS cumulative_rows
FROM (SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows FROM payments GROUP BY 1)"""

VISIBLE_FIRST_DAY = "2024-10-01"
VISIBLE_LAST_DAY = "2025-04-30"


def labels_visible_by_day(spark: SparkSession, root: str, first_day: str = VISIBLE_FIRST_DAY,
                          last_day: str = VISIBLE_LAST_DAY) -> DataFrame:
    """Fraud reports and reported payments visible at each daily cutoff between two days."""
    return metrics.labels_visible_by_day(read_table(spark, root, "fraud_reports"), first_day, last_day)


LABELS_VISIBLE_BY_DAY_SQL = """
SELECT CAST(d AS DATE) AS day,
  (SELECT count(*) FROM fraud_reports WHERE fraud_reported_date <= d) AS reports,
  (SELECT count(DISTINCT payment_id) FROM fraud_reports WHERE fraud_reported_date <= d) AS payments
FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-04-30', INTERVAL 1 DAY) g(d)"""


def fraud_rate_by_risk_level(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per (source, destination) risk level pair: do risk flags predict reported fraud?"""
    return metrics.fraud_rate(unified_frame(spark, root), "src_risk_flag", "dest_risk_flag")


FRAUD_RATE_BY_RISK_LEVEL_SQL = f"""
WITH {sp.UNIFIED}
SELECT src_risk_flag, dest_risk_flag, count(*) AS payments,
       count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
       100.0 * count(*) FILTER (WHERE fraud_flag) / count(*) AS fraud_pct
FROM unified GROUP BY 1, 2"""


def fraud_rate_by_account_age(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate by the paying account's age at payment time, in fixed day bands."""
    return metrics.fraud_rate_by_account_age(unified_frame(spark, root))


FRAUD_RATE_BY_ACCOUNT_AGE_SQL = f"""
WITH {sp.UNIFIED}, b AS (
  SELECT *, CAST("timestamp" AS DATE) - CAST(src_opening_date AS DATE) AS age FROM unified)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'opened_after'
            WHEN age < 30 THEN '0-29' WHEN age < 90 THEN '30-89' WHEN age < 365 THEN '90-364'
            WHEN age < 1825 THEN '365-1824' ELSE '1825+' END AS band,
       count(*) AS payments, count(*) FILTER (WHERE fraud_flag) AS fraud_rows,
       100.0 * count(*) FILTER (WHERE fraud_flag) / count(*) AS fraud_pct
FROM b GROUP BY 1"""


def label_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Days from payment to the report that labels it, with the cumulative share of cases."""
    return metrics.label_lag_distribution(enrich_labels(spark, root))


LABEL_LAG_DISTRIBUTION_SQL = f"""
WITH {sp.UNIFIED}, l AS (
  SELECT CAST(CAST(fraud_reported_date AS DATE) - CAST("timestamp" AS DATE) AS INTEGER) AS lag_days
  FROM unified WHERE fraud_flag AND "timestamp" IS NOT NULL AND fraud_reported_date IS NOT NULL),
g AS (SELECT lag_days, count(*) AS cases FROM l GROUP BY 1)
SELECT lag_days, cases, sum(cases) OVER (ORDER BY lag_days) / sum(cases) OVER () AS cumulative_share FROM g"""


def top_fraud_destinations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 receiving accounts with the most reported-fraud payments, a first list for mule review."""
    return metrics.top_fraud_destinations(enrich_labels(spark, root))


TOP_FRAUD_DESTINATIONS_SQL = f"""
WITH {sp.UNIFIED}, g AS (
  SELECT dest_account_id, count(*) FILTER (WHERE fraud_flag) AS fraud_rows, count(*) AS payments,
         coalesce(sum(amount) FILTER (WHERE fraud_flag), 0.0) AS fraud_amount
  FROM unified WHERE dest_account_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fraud_rows DESC, dest_account_id) AS INTEGER) AS rank,
       dest_account_id, fraud_rows, payments, fraud_amount
FROM g WHERE fraud_rows > 0 ORDER BY fraud_rows DESC, dest_account_id LIMIT 20"""


def destination_concentration(spark: SparkSession, root: str) -> DataFrame:
    """The 10 receiving accounts with the most payments and their share of all payments."""
    return metrics.destination_concentration(read_table(spark, root, "payments"))


DESTINATION_CONCENTRATION_SQL = """
WITH g AS (
  SELECT dest_account_id, count(*) AS payments, count(DISTINCT src_account_id) AS distinct_senders
  FROM payments WHERE dest_account_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, dest_account_id) AS INTEGER) AS rank,
       dest_account_id, payments, payments / (SELECT count(*) FROM payments) AS share, distinct_senders
FROM g ORDER BY payments DESC, dest_account_id LIMIT 10"""


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per account seen in payments: money sent and received, fraud involvement, opening date and risk."""
    return metrics.account_activity_summary(unified_frame(spark, root))


ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
WITH {sp.UNIFIED}, r AS (
  SELECT src_account_id AS account_id, true AS is_src, amount, fraud_flag FROM unified
  WHERE src_account_id IS NOT NULL
  UNION ALL
  SELECT dest_account_id, false, amount, fraud_flag FROM unified WHERE dest_account_id IS NOT NULL),
g AS (
  SELECT account_id, count(*) FILTER (WHERE is_src) AS sent,
         coalesce(sum(amount) FILTER (WHERE is_src), 0.0) AS sent_amount,
         count(*) FILTER (WHERE NOT is_src) AS received,
         coalesce(sum(amount) FILTER (WHERE NOT is_src), 0.0) AS received_amount,
         count(*) FILTER (WHERE is_src AND fraud_flag) AS fraud_sent,
         count(*) FILTER (WHERE NOT is_src AND fraud_flag) AS fraud_received
  FROM r GROUP BY 1)
SELECT g.*, a.opening_date, coalesce(k.risk_flag, 0) AS risk_flag
FROM g LEFT JOIN current_accounts a ON g.account_id = a.account_id
LEFT JOIN risk_highest k ON g.account_id = k.account_id"""


def payment_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late payments reach the landing zone, per payment day: late arrivals and the worst delay."""
    return metrics.payment_arrival_lag(read_table(spark, root, "payments"))


PAYMENT_ARRIVAL_LAG_SQL = """
SELECT CAST("timestamp" AS DATE) AS payment_date, count(*) AS rows,
       count(*) FILTER (WHERE received_at > "timestamp" + INTERVAL 1 HOUR) AS late_rows,
       CAST(max(floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM payments WHERE "timestamp" IS NOT NULL GROUP BY 1"""


def fraud_cases_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reported fraud per payment month and fraud type: cases and amounts."""
    return metrics.fraud_cases_by_month(enrich_labels(spark, root))


FRAUD_CASES_BY_MONTH_SQL = f"""
WITH {sp.UNIFIED}
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, fraud_type,
       count(*) AS cases, sum(amount) AS amount
FROM unified WHERE fraud_flag GROUP BY 1, 2"""


def sender_bursts(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """Paying accounts whose busiest hour holds at least ``threshold`` payments."""
    best = max_rows_within(read_table(spark, root, "payments"), "src_account_id", "timestamp")
    return (best.where(F.col("max_count") >= threshold)
            .select("src_account_id", F.col("max_count").alias("max_per_hour"),
                    F.col("window_start").alias("burst_start")))


SENDER_BURSTS_SQL = """
WITH p AS (SELECT src_account_id, "timestamp" AS t FROM payments
           WHERE src_account_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT src_account_id, t, count(*) OVER (PARTITION BY src_account_id ORDER BY t
        RANGE BETWEEN CURRENT ROW AND INTERVAL '3599999999' MICROSECOND FOLLOWING) AS n FROM p),
m AS (SELECT src_account_id, max(n) AS max_per_hour FROM c GROUP BY 1)
SELECT m.src_account_id, m.max_per_hour, min(c.t) AS burst_start
FROM m JOIN c ON m.src_account_id = c.src_account_id AND c.n = m.max_per_hour
WHERE m.max_per_hour >= 20 GROUP BY 1, 2"""


def daily_distinct_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paying and receiving accounts per payment day (HyperLogLog, within a few percent)."""
    return metrics.daily_distinct_accounts_approx(read_table(spark, root, "payments"))


def amount_quantiles_by_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts of fraud and non-fraud payments."""
    return metrics.amount_quantiles_by_fraud(enrich_labels(spark, root))


def label_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile label lag per fraud type, to size the maturity window."""
    return metrics.label_lag_quantiles(enrich_labels(spark, root))


def mule_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked by reported money-mule payments, grouped into
    connected networks (component = least account id in the network)."""
    from paysift.operators.graph import connected_components
    from paysift.session import checkpoint_dir
    checkpoint_dir(spark)
    unified = enrich_labels(spark, root)
    edges = unified.where(F.col("fraud_flag") & (F.col("fraud_type") == "money_mule"))
    return (connected_components(edges, "src_account_id", "dest_account_id")
            .select(F.col("vertex").alias("account_id"), "component", "component_size"))
