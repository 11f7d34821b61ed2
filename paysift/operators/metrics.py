"""Run metrics and monitoring aggregates over the unified table.

All of them are grouped or global aggregates with map-side partial
aggregation; ordered outputs (previews, top lists) use Spark's top-k
(``orderBy().limit()``), which keeps only k rows per partition before the
final merge.  Cumulative columns are computed over the already aggregated,
bounded tables (one row per day or per lag value), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import days_between


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as DOUBLE; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def payment_time_range(payments: DataFrame) -> DataFrame:
    """rows, null_ts, first_ts, last_ts of the payment feed (one row)."""
    ts = F.col("timestamp")
    return payments.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(ts.isNull()).alias("null_ts"),
                        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def unified_summary(unified: DataFrame) -> DataFrame:
    """The run summary: size, time range, coverage, flagged parties, fraud rate.

    One row; with no payments the counts are 0 and times and rates null."""
    rows = F.count(F.lit(1))
    src_ok = F.count("src_opening_date")
    dest_ok = F.count("dest_opening_date")
    fraud = F.count_if(F.col("fraud_flag"))
    agg = unified.agg(
        rows.alias("rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        src_ok.alias("src_with_details"), dest_ok.alias("dest_with_details"),
        F.count_if(F.col("src_risk_flag") > 0).alias("src_flagged"),
        F.count_if(F.col("dest_risk_flag") > 0).alias("dest_flagged"),
        fraud.alias("fraud_rows"))
    return agg.select(
        "rows", "first_ts", "last_ts", "src_with_details", "dest_with_details",
        (F.col("rows") - F.col("src_with_details")).alias("src_missing"),
        (F.col("rows") - F.col("dest_with_details")).alias("dest_missing"),
        "src_flagged", "dest_flagged", "fraud_rows",
        pct(F.col("src_with_details"), F.col("rows")).alias("src_details_pct"),
        pct(F.col("dest_with_details"), F.col("rows")).alias("dest_details_pct"),
        pct(F.col("fraud_rows"), F.col("rows")).alias("fraud_pct"))


def daily_quality_metrics(unified: DataFrame) -> DataFrame:
    """unified_summary's counts per payment date (null timestamps form the
    null date)."""
    return (unified.groupBy(F.to_date("timestamp").alias("payment_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("src_opening_date").isNull()).alias("src_missing"),
                 F.count_if(F.col("dest_opening_date").isNull()).alias("dest_missing"),
                 F.count_if(F.col("src_risk_flag") > 0).alias("src_flagged"),
                 F.count_if(F.col("dest_risk_flag") > 0).alias("dest_flagged"),
                 F.count_if(F.col("fraud_flag")).alias("fraud_rows"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .select("payment_date", "rows", "src_missing", "dest_missing", "src_flagged",
                    "dest_flagged", "fraud_rows", pct(F.col("fraud_rows"), F.col("rows")).alias("fraud_pct"),
                    "first_ts", "last_ts"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The limit runs first as a distributed top-k; the ranking window then
    sees at most ``k`` rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _arrival_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("received_at", "payment_id", "amount", "payment_reference")]


def first_arrived(payments: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` payments in arrival order."""
    return payments.orderBy(*_arrival_order()).limit(n)


def unified_preview(unified_with_arrival: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` unified rows in payment arrival order, with position."""
    ranked = top_k(unified_with_arrival, n, _arrival_order(), "position")
    cols = [c for c in unified_with_arrival.columns if c != "received_at"]
    return ranked.select("position", *cols)


def stream_progress(payments: DataFrame) -> DataFrame:
    """Rows received per arrival day and cumulatively."""
    per_day = payments.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"))
    running = Window.orderBy("received_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_rows", F.sum("rows").over(running))


def first_visible_day(ts: Column) -> Column:
    """The first daily cutoff (day at 00:00, inclusive) at which a time is
    reached: its own date at midnight, else the next date."""
    day = F.to_date(ts)
    return F.when(ts == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def labels_visible_by_day(reports: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Reports and distinct reported payments visible at each daily cutoff
    from ``first_day`` to ``last_day`` (inclusive, yyyy-MM-dd)."""
    start, end = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    dated = reports.where(F.col("fraud_reported_date").isNotNull())
    report_days = dated.select(first_visible_day(F.col("fraud_reported_date")).alias("vday"),
                               F.lit(1).alias("r"), F.lit(0).alias("p"))
    # A payment becomes visible with its earliest report.
    payment_days = (dated.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(F.min("fraud_reported_date").alias("first"))
                    .select(first_visible_day(F.col("first")).alias("vday"),
                            F.lit(0).alias("r"), F.lit(1).alias("p")))
    per_day = (report_days.unionByName(payment_days)
               .where(F.col("vday") <= end)
               .withColumn("vday", F.greatest(F.col("vday"), start))
               .groupBy("vday").agg(F.sum("r").alias("r"), F.sum("p").alias("p")))
    days = (reports.sparkSession.range(1)
            .select(F.explode(F.sequence(start, end)).alias("day")))
    grid = days.join(per_day, days["day"] == per_day["vday"], "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("day",
                       F.coalesce(F.sum("r").over(running), F.lit(0)).cast("long").alias("reports"),
                       F.coalesce(F.sum("p").over(running), F.lit(0)).cast("long").alias("payments"))


def risk_distribution(risk: DataFrame) -> DataFrame:
    """Accounts per risk level, over one level per account."""
    return risk.groupBy("risk_flag").agg(F.count(F.lit(1)).alias("accounts"))


def fraud_type_distribution(labels: DataFrame) -> DataFrame:
    """Cases per non-null fraud type, over one latest label per payment."""
    return (labels.where(F.col("fraud_type").isNotNull())
            .groupBy("fraud_type").agg(F.count(F.lit(1)).alias("cases")))


def fraud_rate(df: DataFrame, *keys: Column | str) -> DataFrame:
    """payments, fraud_rows and fraud_pct per group."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if(F.col("fraud_flag")).alias("fraud_rows"))
            .withColumn("fraud_pct", pct(F.col("fraud_rows"), F.col("payments"))))


#: Account-age bands in days, lower bounds inclusive.
AGE_BANDS = [(0, "0-29"), (30, "30-89"), (90, "90-364"), (365, "365-1824"), (1825, "1825+")]


def age_band(age_days: Column) -> Column:
    band = F.when(age_days.isNull(), F.lit("unknown")).when(age_days < 0, F.lit("opened_after"))
    for (low, label), (high, _) in zip(AGE_BANDS, AGE_BANDS[1:]):
        band = band.when(age_days < high, F.lit(label))
    return band.otherwise(F.lit(AGE_BANDS[-1][1]))


def fraud_rate_by_account_age(unified: DataFrame) -> DataFrame:
    age = days_between(F.col("src_opening_date"), F.col("timestamp"))
    return fraud_rate(unified.withColumn("band", age_band(age)), "band")


def label_lag_days(unified: DataFrame) -> DataFrame:
    """Fraud rows with both times known, with ``lag_days``."""
    return (unified.where(F.col("fraud_flag") & F.col("timestamp").isNotNull()
                          & F.col("fraud_reported_date").isNotNull())
            .withColumn("lag_days", days_between(F.col("timestamp"), F.col("fraud_reported_date"))))


def label_lag_distribution(unified: DataFrame) -> DataFrame:
    per_lag = label_lag_days(unified).groupBy("lag_days").agg(F.count(F.lit(1)).alias("cases"))
    running = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return per_lag.select("lag_days", "cases",
                          (F.sum("cases").over(running) / F.sum("cases").over(everything))
                          .alias("cumulative_share"))


def top_fraud_destinations(unified: DataFrame, k: int = 20) -> DataFrame:
    fraud = F.col("fraud_flag")
    per_dest = (unified.where(F.col("dest_account_id").isNotNull())
                .groupBy("dest_account_id")
                .agg(F.count_if(fraud).alias("fraud_rows"), F.count(F.lit(1)).alias("payments"),
                     F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"))
                .where(F.col("fraud_rows") > 0))
    ranked = top_k(per_dest, k, [F.col("fraud_rows").desc(), F.col("dest_account_id").asc()])
    return ranked.select("rank", "dest_account_id", "fraud_rows", "payments", "fraud_amount")


def destination_concentration(payments: DataFrame, k: int = 10) -> DataFrame:
    total = payments.select(F.count(F.lit(1))).scalar()
    per_dest = (payments.where(F.col("dest_account_id").isNotNull())
                .groupBy("dest_account_id")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.count_distinct("src_account_id").alias("distinct_senders")))
    ranked = top_k(per_dest, k, [F.col("payments").desc(), F.col("dest_account_id").asc()])
    return ranked.select("rank", "dest_account_id", "payments",
                         (F.col("payments") / total).alias("share"), "distinct_senders")


def account_activity_summary(unified: DataFrame) -> DataFrame:
    """One profile row per account seen in payments; a self-payment counts
    on both sides.  Each payment becomes two role rows, which are reduced
    per account with partial aggregation."""
    roles = F.array(
        F.struct(F.col("src_account_id").alias("account_id"), F.lit(True).alias("is_src"),
                 F.col("src_opening_date").alias("opening_date"), F.col("src_risk_flag").alias("risk_flag")),
        F.struct(F.col("dest_account_id").alias("account_id"), F.lit(False).alias("is_src"),
                 F.col("dest_opening_date").alias("opening_date"), F.col("dest_risk_flag").alias("risk_flag")))
    r = (unified.select("amount", "fraud_flag", F.explode(roles).alias("r"))
         .select("r.*", "amount", "fraud_flag")
         .where(F.col("account_id").isNotNull()))
    sent, recv = F.col("is_src"), ~F.col("is_src")
    return (r.groupBy("account_id").agg(
        F.count_if(sent).alias("sent"),
        F.coalesce(F.sum(F.when(sent, F.col("amount"))), F.lit(0.0)).alias("sent_amount"),
        F.count_if(recv).alias("received"),
        F.coalesce(F.sum(F.when(recv, F.col("amount"))), F.lit(0.0)).alias("received_amount"),
        F.count_if(sent & F.col("fraud_flag")).alias("fraud_sent"),
        F.count_if(recv & F.col("fraud_flag")).alias("fraud_received"),
        F.max("opening_date").alias("opening_date"),
        F.max("risk_flag").alias("risk_flag")))


def payment_arrival_lag(payments: DataFrame) -> DataFrame:
    from paysift.functions import ntz_micros
    lag_micros = ntz_micros("received_at") - ntz_micros("timestamp")
    late = F.col("received_at") > F.col("timestamp") + F.expr("INTERVAL 1 HOUR")
    return (payments.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("payment_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max(F.floor(lag_micros / F.lit(1_000_000))).cast("long").alias("max_lag_seconds")))


def fraud_cases_by_month(unified: DataFrame) -> DataFrame:
    return (unified.where(F.col("fraud_flag"))
            .groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month"), "fraud_type")
            .agg(F.count(F.lit(1)).alias("cases"), F.sum("amount").alias("amount")))


def daily_distinct_accounts_approx(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct senders and receivers per day."""
    return (payments.groupBy(F.to_date("timestamp").alias("payment_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("src_account_id", rsd).alias("senders"),
                 F.approx_count_distinct("dest_account_id", rsd).alias("receivers")))


def amount_quantiles_by_fraud(unified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of non-null amounts per fraud_flag value
    (rank error at most 1/accuracy of the group size)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (unified.groupBy("fraud_flag")
            .agg(F.count("amount").alias("n"), q.alias("q"))
            .select("fraud_flag", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def label_lag_quantiles(unified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return (label_lag_days(unified).groupBy("fraud_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("fraud_type", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))
