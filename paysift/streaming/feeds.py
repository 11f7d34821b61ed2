"""Per-feed streaming queries and the durable tables they maintain.

Replay safety: every log and state is written through ``foreachBatch`` to a
folder per batch id with overwrite, so a replayed batch rewrites the same
files.  Readers of a state reduce all its batch folders with the same
idempotent reduction (last row, maximum, latest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions import flag_level, latest_report_key
from paysift.operators import reduce
from paysift.session import COMPRESSION


def feed_stream(spark: SparkSession, landing: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def append_log(stream: DataFrame, log_dir: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Append every record of ``stream`` to a Parquet log, exactly once.

    The log is never deduplicated: a record delivered twice by the source is
    kept twice, while a restart or replay adds nothing."""
    writer = stream.writeStream.foreachBatch(_batch_writer(log_dir)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """The content of a log written by ``append_log``; an empty typed table
    before the first batch."""
    if not folder_exists(spark, log_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(log_dir).drop("batch_id")


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{target}/batch_id={batch_id}")
    return write


def snapshot_versions(stream: DataFrame, versions_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Store each arriving snapshot, reduced to its last row per account, as a
    version: one folder per snapshot date, with a part for every batch that
    brought rows of it.  A snapshot may thus arrive over several batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduced = (batch.groupBy("snapshot_date", "account_id")
                   .agg(F.max_by("opening_date", "line_no").alias("opening_date"), F.max("line_no").alias("line_no")))
        (reduced.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id").parquet(versions_dir))
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, None)


def newest_version(spark: SparkSession, versions_dir: str, seen: str | None = None) -> DataFrame | None:
    """The newest stored snapshot: account_id, opening_date; None before the
    first snapshot.  ``seen`` (date/batch) asks for that date's snapshot as it
    was after that batch."""
    dates = partition_values(spark, versions_dir, "snapshot_date")
    if not dates:
        return None
    # Partition pruning reads only the newest version's folder.
    date, _, batch = (seen or max(dates)).partition("/")
    newest = spark.read.parquet(versions_dir).where(F.col("snapshot_date") == F.lit(date).cast("date"))
    if batch:
        newest = newest.where(F.col("batch_id") <= F.lit(int(batch)))
    return reduce.accounts_keep_last(newest).select("account_id", "opening_date")


def risk_state(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running highest repaired level per account.

    A streaming aggregate keeps the maximum in the checkpointed state store;
    each trigger writes the accounts it changed to its batch folder."""
    levels = stream.groupBy("account_id").agg(F.max(flag_level("risk_flag")).alias("risk_flag"))
    writer = (levels.writeStream.outputMode("update").foreachBatch(_batch_writer(state_dir))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, None)


def read_risk_state(spark: SparkSession, state_dir: str, last_batch: int | None = None) -> DataFrame | None:
    """Current risk state: the maximum over every written update, or over those
    up to ``last_batch``."""
    if not folder_exists(spark, state_dir):
        return None
    updates = spark.read.parquet(state_dir)
    if last_batch is not None:
        updates = updates.where(F.col("batch_id") <= F.lit(last_batch))
    return updates.groupBy("account_id").agg(F.max("risk_flag").cast("int").alias("risk_flag"))


def label_state(stream: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest report per payment, kept in the state store; each trigger writes
    the payments whose label changed to its batch folder.  An empty delivery
    changes nothing."""
    latest = (stream.groupBy("payment_id").agg(F.min(latest_report_key()).alias("_l"))
              .select("payment_id", F.col("_l.fraud_type").alias("fraud_type"),
                      F.col("_l.fraud_reported_date").alias("fraud_reported_date")))
    writer = (latest.writeStream.outputMode("update").foreachBatch(_batch_writer(state_dir))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, None)


def read_label_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    if not folder_exists(spark, state_dir):
        return None
    updates = spark.read.parquet(state_dir)
    return reduce.labels_latest(updates.select("payment_id", "fraud_type", "fraud_reported_date"))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``.  Only a missing folder counts
    as no data; an unreadable one fails where it is read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` on the job's file system if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)


def progress(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rows per batch that a log or state holds, counted from its files."""
    if not folder_exists(spark, log_dir):
        return spark.createDataFrame([], "batch_id INT, rows BIGINT")
    return spark.read.parquet(log_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a ``column=value`` partition folder level under ``path``,
    from the folder listing alone (no data is read); empty when absent.
    The folder of null values is left out."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix) and n != f"{prefix}__HIVE_DEFAULT_PARTITION__"]
