"""Payment ingestion in 15-minute micro-batches by arrival time.

Each trigger (every 15 minutes in production) appends the arrived
payments to an ingest log tagged with their 15-minute arrival interval,
and writes a provisional enrichment of the same rows, marked ``provisional``,
against the account and risk state known when each payment arrived.  A late or
repeated trigger therefore gives a payment no state from after its arrival.  Interval
metrics (rows, distinct ids, amount, late rows) are computed from the log,
so they are exact however the rows of one interval were split over
triggers.  Both writes go to the trigger's own batch folder with
overwrite, so a replayed trigger rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift import schemas
from paysift.plans.timeaware import provisional_unified
from paysift.session import COMPRESSION
from paysift.streaming import feeds as fs

INTERVAL_MINUTES = 15


def interval_start(ts: Column, minutes: int = INTERVAL_MINUTES) -> Column:
    """Start of the ``minutes``-long interval holding ``ts``, aligned to the hour."""
    hour = F.date_trunc("hour", ts).cast("timestamp_ntz")
    offset = (F.floor(F.minute(ts) / F.lit(minutes)) * F.lit(minutes)).cast("int")
    return F.timestamp_add("MINUTE", offset, hour)


def ingest_payments(stream: DataFrame, out_dir: str, checkpoint: str, accounts_dir: str | None = None,
                    risk_log_dir: str | None = None, processing_time: str | None = "15 minutes",
                    available_now: bool = False) -> StreamingQuery:
    """Start the ingest query; ``available_now`` drains what has landed and stops.

    ``accounts_dir`` holds the stored snapshot versions and ``risk_log_dir`` the
    log of risk rows; without them the enrichment takes its defaults."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("interval_start", interval_start(F.col("received_at")))
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{out_dir}/log/batch_id={batch_id}")
        snapshots = (fs.read_log(spark, accounts_dir, schemas.ACCOUNT_SNAPSHOTS) if accounts_dir
                     else spark.createDataFrame([], schemas.ACCOUNT_SNAPSHOTS))
        risk = (fs.read_log(spark, risk_log_dir, schemas.RISK_FLAGS) if risk_log_dir
                else spark.createDataFrame([], schemas.RISK_FLAGS))
        provisional = (provisional_unified(batch, snapshots, risk, keep=["received_at"])
                       .withColumn("provisional", F.lit(True)))
        provisional.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{out_dir}/provisional/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time).start()


def interval_metrics(log: DataFrame, minutes: int = INTERVAL_MINUTES) -> DataFrame:
    """Per arrival interval with rows: payments, distinct ids, amount sum and
    rows whose payment time precedes the interval (late rows)."""
    start = F.col("interval_start")
    return (log.groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("payment_id").alias("distinct_ids"),
                 F.sum("amount").alias("amount_sum"),
                 F.count_if(F.col("timestamp") < start).alias("late_rows"))
            .select("window_start", F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start"))
                    .alias("window_end"), "payments", "distinct_ids", "amount_sum", "late_rows"))


def read_ingest_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/log")
