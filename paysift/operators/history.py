"""Change history of the account and risk dimensions and of fraud labels.

Snapshots and risk deliveries are few and ordered (one per month, week or
day), so their ordering tables are tiny; per-account windows run over one
row per snapshot or delivery, never over payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import flag_level, latest_report_key
from paysift.operators.reduce import accounts_keep_last

FULL_RISK_FILE = "external_risk_feed.csv"
BATCH_RISK_FILE = r"^risk_feed_batch_([0-9]{8})[.]csv$"


def snapshot_sequence(reduced: DataFrame) -> DataFrame:
    """snapshot_date with its previous and next snapshot dates.

    One row per snapshot; the ordering window sees only those rows."""
    dates = reduced.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date", F.lag("snapshot_date").over(w).alias("previous_date"),
                        F.lead("snapshot_date").over(w).alias("next_date"))


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Accounts added, removed or with another opening date in each snapshot
    compared with the previous one."""
    reduced = accounts_keep_last(snapshots)
    seq = F.broadcast(snapshot_sequence(reduced))
    cur = (reduced.join(seq, "snapshot_date").where(F.col("previous_date").isNotNull())
           .select(F.col("snapshot_date").alias("c_date"), F.col("previous_date").alias("c_prev"),
                   F.col("account_id").alias("c_id"), F.col("opening_date").alias("new_opening_date")))
    prev = (reduced.join(seq, "snapshot_date").where(F.col("next_date").isNotNull())
            .select(F.col("next_date").alias("p_next"), F.col("snapshot_date").alias("p_date"),
                    F.col("account_id").alias("p_id"), F.col("opening_date").alias("old_opening_date")))
    cond = (F.col("c_date") == F.col("p_next")) & F.col("c_id").eqNullSafe(F.col("p_id"))
    both = cur.join(prev, cond, "full_outer")
    change = (F.when(F.col("p_date").isNull(), F.lit("added"))
              .when(F.col("c_date").isNull(), F.lit("removed"))
              .when(~F.col("old_opening_date").eqNullSafe(F.col("new_opening_date")), F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.coalesce("c_date", "p_next").alias("snapshot_date"),
                    F.coalesce("c_prev", "p_date").alias("previous_date"),
                    F.when(F.col("c_date").isNotNull(), F.col("c_id")).otherwise(F.col("p_id")).alias("account_id"),
                    "change", "old_opening_date", "new_opening_date"))


def account_history(snapshots: DataFrame) -> DataFrame:
    """Versioned accounts: each opening date with the snapshot range in
    which it held (valid_to is the first later snapshot where it no longer
    holds, null while it still does)."""
    reduced = accounts_keep_last(snapshots)
    seq = F.broadcast(snapshot_sequence(reduced))
    rows = reduced.join(seq, "snapshot_date")
    shifted = rows.select(F.col("next_date").alias("_d"), F.col("account_id").alias("_a"),
                          F.col("opening_date").alias("prev_opening_date"), F.lit(True).alias("prev_present"))
    cond = (F.col("snapshot_date") == F.col("_d")) & F.col("account_id").eqNullSafe(F.col("_a"))
    marked = (rows.join(shifted, cond, "left")
              .withColumn("starts", F.col("prev_present").isNull()
                          | ~F.col("prev_opening_date").eqNullSafe(F.col("opening_date"))))
    w = (Window.partitionBy("account_id").orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    versioned = marked.withColumn("valid_from", F.max(F.when(F.col("starts"), F.col("snapshot_date"))).over(w))
    # A version also ends where the account is absent from the next snapshot:
    # consecutive rows must be adjacent snapshots.
    return (versioned.groupBy("account_id", "valid_from")
            .agg(F.max_by("next_date", "snapshot_date").alias("valid_to"),
                 F.max_by("opening_date", "snapshot_date").alias("opening_date")))


def delivery_order(file_col: Column) -> Column:
    """Sort key of a risk delivery: the full file first, then batch files by
    the date in their name."""
    batch_date = F.regexp_extract(file_col, BATCH_RISK_FILE, 1)
    return F.struct((file_col != F.lit(FULL_RISK_FILE)).alias("is_batch"),
                    F.when(batch_date != "", batch_date).alias("file_date"),
                    file_col.alias("file"))


def risk_downgrades(risk_rows: DataFrame) -> DataFrame:
    """Accounts whose last delivered level is below their highest level."""
    order = F.struct(delivery_order(F.col("delivery_file")).alias("f"), F.col("line_no").alias("l"))
    level = flag_level("risk_flag")
    per = risk_rows.groupBy("account_id").agg(F.max(level).alias("highest"),
                                              F.max_by(level, order).alias("latest"))
    return per.where(F.col("latest") < F.col("highest"))


def risk_state_history(risk_rows: DataFrame) -> DataFrame:
    """Per delivery and account on it: the file's level and the running
    highest level after that delivery."""
    per_file = (risk_rows.groupBy("delivery_file", "account_id")
                .agg(F.max(flag_level("risk_flag")).alias("file_level")))
    w = (Window.partitionBy("account_id").orderBy(delivery_order(F.col("delivery_file")))
         .rowsBetween(Window.unboundedPreceding, 0))
    return per_file.withColumn("state_after", F.max("file_level").over(w))


def label_revisions(reports: DataFrame) -> DataFrame:
    """Per payment and arrival time at which its label changes: the label
    before and after.  Reports that arrive together are first reduced to the
    latest, so the window runs over one row per payment and arrival time."""
    arrivals = (reports.groupBy("payment_id", "received_at").agg(F.min(latest_report_key()).alias("_best")))
    in_order = Window.partitionBy("payment_id").orderBy("received_at")
    label = F.min("_best").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    labels = arrivals.withColumn("_new", label).withColumn("_old", F.lag("_new").over(in_order))
    return (labels.where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select("payment_id", F.row_number().over(in_order).alias("revision"), "received_at",
                    F.col("_old.fraud_type").alias("old_fraud_type"),
                    F.col("_old.fraud_reported_date").alias("old_fraud_reported_date"),
                    F.col("_new.fraud_type").alias("new_fraud_type"),
                    F.col("_new.fraud_reported_date").alias("new_fraud_reported_date")))


def snapshot_coverage_gaps(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accounts with payments before their first snapshot (``before_first``) or
    while the snapshot in force lacked them (``after_leaving``), with the number
    and time span of those payments.

    Payments are added up by account and day before they meet the snapshots, so
    a busy account brings one row a day.  An account's snapshots are few."""
    dates = snapshots.select(F.array_distinct(F.collect_set("snapshot_date"))).scalar()
    parties = F.array_compact(F.array_distinct(F.array("src_account_id", "dest_account_id")))
    daily = (payments.where(F.col("timestamp").isNotNull()).select(F.explode(parties).alias("account_id"), "timestamp")
             .groupBy("account_id", F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("payments"), F.min("timestamp").alias("first_payment"), F.max("timestamp").alias("last_payment")))
    held = snapshots.where(F.col("snapshot_date").isNotNull()).groupBy("account_id").agg(
        F.min("snapshot_date").alias("first_snapshot"), F.max("snapshot_date").alias("last_snapshot"), F.collect_set("snapshot_date").alias("held"))
    in_force = F.array_max(F.filter("dates", lambda d: d <= F.col("day")))
    gap = (F.when(F.col("day") < F.col("first_snapshot"), "before_first")
           .when(~F.array_contains("held", in_force), "after_leaving"))
    return (daily.join(held, "account_id").withColumn("dates", dates).withColumn("gap", gap).where("gap is not null")
            .groupBy("account_id", "gap", "first_snapshot", "last_snapshot")
            .agg(F.sum("payments").alias("payments"), F.min("first_payment").alias("first_payment"), F.max("last_payment").alias("last_payment")))
