"""The incremental consolidation job over delivered CSV files.

Senders put drops, folders with one CSV file for each feed, under a landing
folder.  A stream of text lines picks up each file once.  A trigger appends what
its files bring to logs, and the unified table is then made anew from all
drops so far, since any drop can revise earlier payments.  Under a job folder::

    landing/<drop>/<file>.csv   written by senders; a folder with one part file counts as the file
    files/batch_id=N/           each file's drop, feed, header and missing required columns
    payments/batch_id=N/        every payment line, typed, with its status and reasons
    accounts/ risk/ labels/     each file's rows, reduced to one per account or payment
    unified/                    the unified table
    _checkpoint/                what the stream has seen

A repeated trigger rewrites its own batch folders.  A file that is delivered
again replaces its earlier delivery: readers only take rows of the newest one.
So neither restarts and repeated drops nor the number of drops taken at a time
change the result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import flag_level, latest_report_key, pick_latest_report, strict_date
from paysift.operators import enrich
from paysift.plans import drops
from paysift.session import materialize
from paysift.sources import feedfiles as ff
from paysift.sources.tables import PAYMENT_COLUMNS
from paysift.streaming import feeds as fs

_FILES = ("file_path STRING, drop STRING, file_name STRING, feed STRING, header ARRAY<STRING>, missing ARRAY<STRING>, "
          "modified TIMESTAMP, batch_id BIGINT")
_LINE = "file_path STRING, line_no INT, status STRING, reasons ARRAY<STRING>, line STRING"
#: A path's drop and file name, without "name=" of partition folders.
_PLACE = r"/(?:[^/=]+=)?([^/]+)/(?:[^/=]+=)?([^/]+?)(?:/part-[^/]*)?$"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1, to lines with their file, stretch and row id.

    Ids go up by one within a stretch, so a stretch's first id and the number of
    lines before it say the rest; no file is sorted or sent to one task."""
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stretches = lines.groupBy("file_path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    stretches = stretches.select("file_path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(stretches, ["file_path", "block"]).withColumn("line_no", (F.col("row") + F.col("shift")).cast("int"))


class CsvDeliveries:
    """``contract`` lists each feed's file names and columns (the ``feed_columns``
    table); a file whose name fits no feed is recorded without one."""

    def __init__(self, spark: SparkSession, state: str, contract: DataFrame, max_files: int | None = None):
        self.spark = spark
        self.state = state.rstrip("/")
        self.contract = contract
        self.max_files = max_files

    @property
    def landing(self) -> str:
        return f"{self.state}/landing"

    # Taking deliveries in ----------------------------------------------

    def _feeds(self) -> DataFrame:
        """A regular expression for each feed's file names."""
        pattern = F.explode(F.split("file_pattern", r"\|"))
        return (self.contract.select("feed", pattern.alias("name")).distinct()
                .select("feed", F.replace(F.replace("name", F.lit("."), F.lit("[.]")), F.lit("*"), F.lit(".*")).alias("name"))
                .groupBy("feed").agg(F.concat(F.lit("^("), F.array_join(F.collect_list("name"), "|"), F.lit(")$")).alias("pattern")))

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(materialize(batch.withColumn("row", F.monotonically_increasing_id()), "delivered_lines"))
        place = F.struct(F.regexp_extract("file_path", _PLACE, 1).alias("drop"), F.regexp_extract("file_path", _PLACE, 2).alias("file_name"))
        named = lines.where("line_no = 1").select("file_path", "line", "modified", place.alias("place"))
        first = (named.join(self._feeds(), F.expr("place.file_name rlike pattern"), "left")
                 .select("file_path", "place.*", "feed", F.lit(1).alias("line_no"), "line", "modified"))
        checked = ff.checked_headers(first, self.contract).select("file_path", "header", "missing", "schema_bad")
        files = materialize(first.drop("line_no", "line").join(checked, "file_path"), "delivered_files")

        def save(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{self.state}/{name}/batch_id={batch_id}")

        def of(feed: str, good: bool = True) -> DataFrame:
            wanted = files.where(F.col("feed") == feed)
            return ff.join_headers(lines.drop("modified"), wanted.where("not schema_bad") if good else wanted)

        accounts, risk, labels = of("accounts"), of("risk"), of("labels")
        logs = {
            "payments": drops.quarantine_payment_lines(drops.payment_checks(of("payments", good=False))).drop("drop"),
            "accounts": accounts.select("file_path", "line_no", *ff.bind(accounts, ["account_id", "opening_date"]))
            .groupBy("file_path", "account_id").agg(F.max_by(strict_date("opening_date"), "line_no").alias("opening_date")),
            "risk": risk.select("file_path", *ff.bind(risk, ["account_id", "risk_flag"]))
            .groupBy("file_path", "account_id").agg(F.max(flag_level("risk_flag")).alias("risk_flag")),
            "labels": labels.select("file_path", *ff.bind(labels, ["payment_id", "fraud_type", "fraud_reported_date"]))
            .withColumn("fraud_reported_date", strict_date("fraud_reported_date"))
            .groupBy("file_path", "payment_id").agg(pick_latest_report().alias("report"))}
        with ThreadPoolExecutor(len(logs)) as pool:
            list(pool.map(save, logs.values(), logs))
        # Last: only files listed here count as delivered.
        save(files.select("file_path", "drop", "file_name", "feed", "header", "missing", "modified"), "files")

    def drain(self) -> None:
        """Take in what has landed since the last run."""
        fs.ensure_dir(self.spark, self.landing)
        reader = self.spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        lines = reader.text(self.landing).select(
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("block"),
            F.regexp_replace("value", "\r$", "").alias("line"))
        (lines.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.state}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    # What has been delivered so far ------------------------------------

    def files(self) -> DataFrame:
        """The newest delivery of each file, with the required columns it lacks."""
        if not fs.folder_exists(self.spark, f"{self.state}/files"):
            return self.spark.createDataFrame([], _FILES)
        age = F.struct("batch_id", "modified", "file_path")
        newest = self.spark.read.schema(_FILES).parquet(f"{self.state}/files").groupBy("drop", "file_name").agg(
            F.max_by(F.struct("file_path", "feed", "header", "missing"), age).alias("file"))
        return newest.select("drop", "file_name", "file.*")

    def _rows(self, name: str, schema: str, files: DataFrame) -> DataFrame:
        return fs.read_log(self.spark, f"{self.state}/{name}", schema).join(files.select("file_path"), "file_path", "left_semi")

    def _lines(self) -> DataFrame:
        return self._rows("payments", f"{_LINE}, {drops.PAYMENT_FIELDS}", self.files())

    def rejected(self) -> DataFrame:
        """Payment lines that weren't loaded, with their reasons."""
        return self._lines().where("status = 'rejected'").select("file_path", "line_no", "reasons", "line")

    def payments(self) -> DataFrame:
        return self._lines().where("status = 'good'").select(*PAYMENT_COLUMNS)

    def accounts(self) -> DataFrame:
        """The accounts of the last drop whose account file has its columns."""
        good = self.files().where((F.col("feed") == "accounts") & (F.size("missing") == 0))
        last = good.agg(F.max(F.struct("drop", "file_path")).alias("last")).select("last.file_path")
        return self._rows("accounts", "file_path STRING, account_id STRING, opening_date TIMESTAMP_NTZ", last).drop("file_path")

    def risk(self) -> DataFrame:
        """The highest level of each account over each drop's weekly files, or
        its full file if it has none."""
        files = self.files().where(F.col("feed") == "risk").withColumn("full", F.col("file_name") == drops.RISK_FILE)
        used = files.withColumn("weekly", F.max(~F.col("full")).over(Window.partitionBy("drop"))).where("full != weekly")
        rows = self._rows("risk", "file_path STRING, account_id STRING, risk_flag INT", used)
        return rows.groupBy("account_id").agg(F.max("risk_flag").alias("risk_flag"))

    def labels(self) -> DataFrame:
        rows = self._rows("labels", "file_path STRING, payment_id STRING, report STRUCT<fraud_type: STRING, fraud_reported_date: TIMESTAMP_NTZ>",
                          self.files().where(F.col("feed") == "labels")).select("payment_id", "report.*")
        return (rows.groupBy("payment_id").agg(F.min(latest_report_key()).alias("report"))
                .select("payment_id", "report.fraud_type", "report.fraud_reported_date", F.lit(True).alias("fraud_flag")))

    # The unified table --------------------------------------------------

    def refresh(self) -> bool:
        """Write the unified table of all drops so far; False, and nothing is
        written, while no payment has arrived."""
        payments = self.payments()
        if not payments.head(1):
            return False
        unified = enrich.unify(payments, self.accounts(), self.risk(), self.labels())
        unified.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.state}/unified")
        return True

    def run_once(self) -> bool:
        self.drain()
        return self.refresh()

    def result(self) -> DataFrame:
        return fs.read_log(self.spark, f"{self.state}/unified", enrich.UNIFIED_SCHEMA)
