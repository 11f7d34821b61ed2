"""Label decisions, taken while payments and fraud reports stream in.

A payment is decided twice at most: ``fraud`` once it is reported, and
``presumed_clean`` once a number of days pass without a report.  Decisions are
appended to a log, one folder for each step::

    landing/<feed>/          new Parquet files of payments and fraud_reports
    payments_log, reports_log/batch_id=N/
    decisions/step=N/        decisions that became due in step N
    revised/step=N/          payment ids decided anew in step N
    finished/step=N/         what the step had seen; written last

A step takes the decisions that fell due since the last one, and all due ones
of payments that arrived since then.  If a report arrives after its own date was
passed, its payment's earlier decisions may be wrong: the step decides that id
anew, and readers leave out what earlier steps said of it.  So neither the order
of arrival nor the number of steps changes the result.  A step that was stopped
isn't finished, is never read, and is written again by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import schemas
from paysift.functions import ntz_literal
from paysift.session import materialize
from paysift.streaming import feeds as fs

_SEEN = "payments BIGINT, reports BIGINT, until TIMESTAMP_NTZ"
_DECISION = "payment_id STRING, timestamp TIMESTAMP_NTZ, status STRING, decided_at TIMESTAMP_NTZ, corrects BOOLEAN"
_LOGS = {"payments": "payments_log", "fraud_reports": "reports_log"}


class LabelDecisions:
    """Decides payments under the folder ``state``; ``maturity_days`` without a
    report make a payment presumed clean."""

    def __init__(self, spark: SparkSession, state: str, maturity_days: int = 60):
        self.spark, self.state, self.maturity_days = spark, state.rstrip("/"), maturity_days

    def landing(self, feed: str) -> str:
        return f"{self.state}/landing/{feed}"

    def run_once(self, until: dt.datetime) -> None:
        """Take in what has landed, then every decision due by ``until``."""
        queries = []
        for feed, log in _LOGS.items():
            fs.ensure_dir(self.spark, self.landing(feed))
            stream = fs.feed_stream(self.spark, self.landing(feed), schemas.FEED_SCHEMAS[feed])
            queries.append(fs.append_log(stream, f"{self.state}/{log}", f"{self.state}/_checkpoints/{feed}"))
        for query in queries:
            query.awaitTermination()
        self._decide(until)

    def _steps(self) -> list[int]:
        return sorted(int(v) for v in fs.partition_values(self.spark, f"{self.state}/finished", "step"))

    def _received(self, feed: str) -> tuple[DataFrame, int]:
        """All rows of a feed so far, with their batch, and the last batch."""
        path = f"{self.state}/{_LOGS[feed]}"
        batches = [int(v) for v in fs.partition_values(self.spark, path, "batch_id")]
        if not batches:
            return self.spark.createDataFrame([], f"{schemas.FEED_SCHEMAS[feed]}, batch_id INT"), -1
        return self.spark.read.parquet(path), max(batches)

    def _decide(self, until: dt.datetime) -> None:
        steps = self._steps()
        number, before = len(steps), {"payments": -1, "reports": -1, "until": dt.datetime.min}
        if steps:
            before = self.spark.read.schema(_SEEN).parquet(f"{self.state}/finished/step={steps[-1]}").first().asDict()
            until = max(until, before["until"])
        payments, last_payments = self._received("payments")
        reports, last_reports = self._received("fraud_reports")
        now, last = ntz_literal(until), ntz_literal(before["until"])

        # The first report of each payment id, and whether it came after its date had been passed.
        date = F.col("fraud_reported_date")
        known = F.min(F.when((F.col("batch_id") <= before["reports"]) & (date <= last), date))
        firsts = materialize(
            reports.where(date <= now).groupBy("payment_id").agg(F.min(date).alias("reported"), known.alias("known"))
            .select(F.col("payment_id").alias("_id"), "reported",
                    ((F.col("reported") <= last) & ~F.col("reported").eqNullSafe(F.col("known"))).alias("revised")), "first_reports")
        revised = firsts.where("revised")
        revised.select(F.col("_id").alias("payment_id")).write.mode("overwrite").parquet(f"{self.state}/revised/step={number}")

        # Rows that arrived or matured since the last step meet all reports; the
        # many others meet only reports that are new to them.
        mature = F.col("timestamp") + F.make_dt_interval(days=F.lit(self.maturity_days))
        rows = payments.select("payment_id", "timestamp", mature.alias("mature"), (F.col("batch_id") > before["payments"]).alias("new"))
        due = F.col("new") | F.coalesce((F.col("mature") > last) & (F.col("mature") <= now), F.lit(False))
        same = F.col("payment_id").eqNullSafe(F.col("_id"))
        joined = (rows.where(due).join(firsts, same, "left")
                  .unionByName(rows.where(~due).join(firsts.where(F.col("revised") | (F.col("reported") > last)), same)))
        (self._decisions(joined, now).where(F.col("new") | F.coalesce("revised", F.lit(False)) | (F.col("decided_at") > last))
         .select("payment_id", "timestamp", "status", "decided_at", "corrects")
         .write.mode("overwrite").parquet(f"{self.state}/decisions/step={number}"))
        (self.spark.createDataFrame([(last_payments, last_reports, until)], _SEEN).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.state}/finished/step={number}"))

    @staticmethod
    def _decisions(joined: DataFrame, now: Column) -> DataFrame:
        """The decisions due by ``now``: none, one or two for each row."""
        reported, mature = F.col("reported"), F.col("mature")
        late = F.coalesce(reported > mature, F.lit(False))
        fraud = F.when(reported.isNotNull(), F.struct(F.lit("fraud").alias("status"), reported.alias("decided_at"), late.alias("corrects")))
        clean = F.when((mature <= now) & (reported.isNull() | late),
                       F.struct(F.lit("presumed_clean").alias("status"), mature.alias("decided_at"), F.lit(False).alias("corrects")))
        return joined.select("*", F.inline(F.array_compact(F.array(clean, fraud))))

    def decisions(self) -> DataFrame:
        """All decisions so far, one row each."""
        steps = self._steps()
        if not steps:
            return self.spark.createDataFrame([], _DECISION)
        finished = F.col("step") <= steps[-1]
        log = self.spark.read.schema(f"{_DECISION}, step INT").parquet(f"{self.state}/decisions").where(finished)
        revised = (self.spark.read.schema("payment_id STRING, step INT").parquet(f"{self.state}/revised").where(finished)
                   .groupBy(F.col("payment_id").alias("_id")).agg(F.max("step").alias("since")))
        return (log.join(revised, F.col("payment_id").eqNullSafe(F.col("_id")), "left")
                .where("since is null or step >= since").drop("step", "_id", "since"))
