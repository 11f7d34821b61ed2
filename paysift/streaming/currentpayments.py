"""One current record for each payment, merged from all its deliveries.

Payments are sent again and corrected.  The table holds each payment id once,
spread over key buckets, and a batch rewrites only the buckets of its own ids::

    merged/bucket=K/slot=0|1/   a bucket's records, in two versions
    unnamed/batch_id=N/         payments without an id, which can't be merged

A batch reads a bucket's newest version of any earlier batch and writes the
other slot.  So a repeated batch starts from the same records as the first
time, and counts no delivery twice, even if it was stopped half-way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.session import materialize
from paysift.streaming import feeds as fs

#: Columns in the order in which they decide between deliveries; nulls are lowest.
_RANKED = ["received_at", "amount", "payment_reference", "timestamp", "src_account_id", "dest_account_id"]
_RECORD = ("received_at TIMESTAMP_NTZ, amount DOUBLE, payment_reference STRING, timestamp TIMESTAMP_NTZ, "
           "src_account_id STRING, dest_account_id STRING")
_MERGED = (f"payment_id STRING, latest STRUCT<{_RECORD}>, "
           "first_received_at TIMESTAMP_NTZ, deliveries BIGINT, batch BIGINT, bucket INT, slot INT")

#: Parts of a bucket that tasks merge apart from each other.
SLICES = 16

CURRENT_COLUMNS = ["payment_id", "src_account_id", "dest_account_id", "payment_reference", "amount", "timestamp",
                   "received_at", "first_received_at", "deliveries"]


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per payment from partly merged rows; merging in any order and in
    any number of steps gives the same."""
    return rows.groupBy("payment_id", *keys).agg(
        F.max("latest").alias("latest"), F.min("first_received_at").alias("first_received_at"),
        F.sum("deliveries").alias("deliveries"))


def _single(payments: DataFrame) -> DataFrame:
    return payments.select("payment_id", F.struct(*_RANKED).alias("latest"),
                           F.col("received_at").alias("first_received_at"), F.lit(1).cast("long").alias("deliveries"))


def _versions(spark: SparkSession, table: str, before: Column | None = None) -> DataFrame:
    """The slot that holds each bucket's newest version, and its batch."""
    rows = spark.read.schema(_MERGED).parquet(f"{table}/merged")
    held = (rows if before is None else rows.where(before)).groupBy("bucket", "slot").agg(F.max("batch").alias("batch"))
    return held.groupBy("bucket").agg(F.max(F.struct("batch", "slot")).alias("newest")).select(
        "bucket", "newest.batch", "newest.slot")


def merge_payments(stream: DataFrame, table: str, checkpoint: str, buckets: int = 64,
                   available_now: bool = True) -> StreamingQuery:
    """Merge every delivery of ``stream`` into the current records at ``table``.

    The greatest ``received_at`` wins; on a tie the greatest amount, then
    reference, time, source and destination.  ``buckets`` must stay the same for
    a table; choose it so that one bucket's records fit a few tasks."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.where("payment_id is null").write.mode("overwrite").parquet(f"{table}/unnamed/batch_id={batch_id}"))
        bucket = F.pmod(F.xxhash64("payment_id"), F.lit(buckets)).cast("int")
        named = batch.where("payment_id is not null")
        new = materialize(_merged(_single(named).withColumn("bucket", bucket), "bucket"), "payment_deliveries")
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        slots, rows = F.lit(0), new
        if fs.folder_exists(spark, f"{table}/merged"):
            own = F.col("bucket").isin(touched)
            base = {r["bucket"]: r for r in _versions(spark, table, own & (F.col("batch") < batch_id)).collect()}
            if base:
                used = F.create_map(*[F.lit(x) for b, r in base.items() for x in (b, r["slot"])])
                slot = F.try_element_at(used, F.col("bucket"))
                slots = F.coalesce(1 - slot, F.lit(0))
                held = spark.read.schema(_MERGED).parquet(f"{table}/merged").where(own & (F.col("slot") == slot))
                rows = new.unionByName(held.select(*new.columns))
        # Records meet in slices of their bucket and are written from there, so they are shuffled once.
        rows = rows.withColumn("_slice", F.pmod(F.hash("payment_id"), F.lit(SLICES))).repartition("bucket", "_slice")
        (_merged(rows, "bucket", "_slice").drop("_slice")
         .withColumn("batch", F.lit(batch_id).cast("long")).withColumn("slot", slots.cast("int")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "slot").parquet(f"{table}/merged"))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_payments(spark: SparkSession, table: str) -> DataFrame:
    """The current record of each payment, when it first arrived and how often it
    was delivered.  Payments without an id each stay a row of their own."""
    merged = spark.createDataFrame([], _MERGED)
    if fs.folder_exists(spark, f"{table}/merged"):
        newest = F.broadcast(_versions(spark, table))  # one row for each bucket
        merged = spark.read.schema(_MERGED).parquet(f"{table}/merged").join(newest, ["bucket", "slot", "batch"], "left_semi")
    unnamed = fs.read_log(spark, f"{table}/unnamed", f"payment_id STRING, {_RECORD}")
    return (merged.unionByName(_single(unnamed), allowMissingColumns=True)
            .select("payment_id", "latest.*", "first_received_at", "deliveries").select(*CURRENT_COLUMNS))
