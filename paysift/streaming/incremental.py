"""The incremental consolidation job.

Layout under a job folder ``state``::

    landing/<feed>/           new Parquet files of each feed (written by the source)
    payments_log/batch_id=N/  payments received by trigger N
    reports_log/batch_id=N/   fraud reports received by trigger N
    account_versions/         one reduced snapshot per snapshot date, in parts by trigger
    risk_state/batch_id=N/    accounts whose running highest level changed in trigger N
    account_dates/refresh=N/  payment dates of each account, to find what an account change revises
    account_changes/refresh=N/ rows of each payment date that account changes revised
    unified/                  the unified table, partitioned by payment_date
    _refresh/                 what the last completed refresh had seen
    _started/refresh=N/       refreshes that began to write the unified table
    _checkpoints/<feed>/      one checkpoint per streaming query

``run_once`` drains what has landed with one ``availableNow`` trigger per
feed, then rewrites the payment dates of the unified table that the trigger
revises: those of new payments, of payments named by new reports, and of
payments by or to accounts whose opening date or risk level changed.  Earlier rows
of these dates take over only the changed values; new payments alone are joined
with the whole state.  So a trigger costs in proportion to what it changes.
Late reports, flags and snapshots therefore revise earlier payments with no time
limit.  Batch folders are written with overwrite, so a replayed trigger rewrites
the same files; a failed refresh leaves the marker unchanged, and the next one
builds the dates changed since then anew from the logs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce as fold

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators import enrich, reduce
from paysift.session import materialize
from paysift.streaming import accountdates
from paysift.streaming import feeds as fs


_MARKER = "payments BIGINT, reports BIGINT, risk BIGINT, snapshot STRING, refresh INT"
_CHANGES = "payment_date DATE, changed_rows BIGINT, total_rows BIGINT, refresh INT"

#: Changed accounts or labels up to this number are sent to every task that revises rows.
BROADCAST_ROWS = 2_000_000


@dataclass
class TriggerReport:
    """What one ``run_once`` did: the rows it added to each feed's log or
    state, and whether the unified table was written."""

    rows: dict[str, int]
    refreshed: bool


#: The folder that holds each feed's log or state.
_TABLES = {"payments": "payments_log", "account_snapshots": "account_versions", "risk_flags": "risk_state",
           "fraud_reports": "reports_log"}


class IncrementalConsolidation:
    """One checkpointed stream per feed plus a partition-level refresh of
    the unified table."""

    def __init__(self, spark: SparkSession, state: str, as_of: dt.datetime | None = None):
        self.spark = spark
        self.state = state.rstrip("/")
        self.as_of = as_of

    def landing(self, feed: str) -> str:
        return f"{self.state}/landing/{feed}"

    def _path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.state}/_checkpoints/{name}"

    def _stream(self, feed: str) -> DataFrame:
        fs.ensure_dir(self.spark, self.landing(feed))
        return fs.feed_stream(self.spark, self.landing(feed), schemas.FEED_SCHEMAS[feed])

    def drain(self, feeds: tuple[str, ...] = tuple(_TABLES)) -> dict[str, int]:
        """Run the queries of ``feeds`` until what has landed is consumed."""
        before = self._rows_held()
        jobs = {"payments": fs.append_log, "account_snapshots": fs.snapshot_versions,
                "risk_flags": fs.risk_state, "fraud_reports": fs.append_log}
        queries = {feed: jobs[feed](self._stream(feed), self._path(_TABLES[feed]), self._checkpoint(feed)) for feed in feeds}
        for query in queries.values():
            query.awaitTermination()
        held = self._rows_held()
        return {feed: held[feed] - before[feed] for feed in queries}

    def _rows_held(self) -> dict[str, int]:
        """Rows in each feed's log or state; Parquet footers have the counts."""
        return {feed: self.spark.read.parquet(self._path(name)).count() if fs.folder_exists(self.spark, self._path(name))
                else 0 for feed, name in _TABLES.items()}

    # Current state -----------------------------------------------------

    def _batches(self, name: str, schema: str) -> DataFrame:
        if not fs.folder_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], f"{schema}, batch_id INT")
        return self.spark.read.parquet(self._path(name))

    def payments(self) -> DataFrame:
        return self._batches("payments_log", schemas.PAYMENTS)

    def reports(self) -> DataFrame:
        return self._batches("reports_log", schemas.FRAUD_REPORTS)

    def accounts(self, seen: str | None = None) -> DataFrame | None:
        """The newest snapshot, or the one that a refresh had ``seen``."""
        return fs.newest_version(self.spark, self._path("account_versions"), seen)

    def risk(self, last_batch: int | None = None) -> DataFrame | None:
        return fs.read_risk_state(self.spark, self._path("risk_state"), last_batch)

    def labels(self) -> DataFrame | None:
        if not fs.partition_values(self.spark, self._path("reports_log"), "batch_id"):
            return None
        return reduce.labels_latest(self.reports(), as_of=self.as_of)

    def current(self, payments: DataFrame | None = None) -> DataFrame:
        """Unified rows (lazy) over ``payments`` (default: all received)
        against the current state, with ``payment_date``."""
        payments = self.payments() if payments is None else payments
        return (enrich.unify(payments, self.accounts(), self.risk(), self.labels())
                .withColumn("payment_date", F.to_date("timestamp")))

    # Refresh -----------------------------------------------------------

    def _marker(self) -> dict | None:
        if not fs.folder_exists(self.spark, self._path("_refresh")):
            return None
        row = self.spark.read.schema(_MARKER).json(self._path("_refresh")).first()
        # A table without an index of account dates is built anew.
        return row.asDict() if row and row["refresh"] is not None else None

    def _seen(self) -> dict:
        """Newest batch of each log, and the newest snapshot with the last
        batch that brought rows of it, read from the folder names alone."""
        def last(name: str) -> int | None:
            ids = [int(v) for v in fs.partition_values(self.spark, self._path(name), "batch_id")]
            return max(ids) if ids else None
        dates = fs.partition_values(self.spark, self._path("account_versions"), "snapshot_date")
        newest = max(dates, default=None)
        return {"payments": last("payments_log"), "reports": last("reports_log"), "risk": last("risk_state"),
                "snapshot": newest and f"{newest}/{last(f'account_versions/snapshot_date={newest}')}"}

    def _changed_accounts(self, marker: dict, seen: dict) -> DataFrame | None:
        """Accounts that new risk levels and snapshots changed; None if neither arrived."""
        if seen["risk"] == marker["risk"] and seen["snapshot"] == marker["snapshot"]:
            return None
        before = (self.accounts(marker["snapshot"]) if marker["snapshot"] else None,
                  self.risk(marker["risk"]) if marker["risk"] is not None else None)
        return materialize(accountdates.changed_accounts(before, (self.accounts(), self.risk())), "changed_accounts")

    def _dates_of_changed_accounts(self, payments: DataFrame, changed: DataFrame, marker: dict, seen: dict) -> DataFrame:
        """Payment dates that ``changed`` accounts revise, also kept as a table
        with their number of rows."""
        dates = materialize(accountdates.dates_of(self.spark, self._path("account_dates"), changed, seen["refresh"]), "changed_dates")
        earlier = payments.where(F.col("batch_id") <= F.lit(marker["payments"]))
        (accountdates.revised_rows(earlier, changed, dates).coalesce(1)
         .write.mode("overwrite").parquet(f"{self._path('account_changes')}/refresh={seen['refresh']}"))
        return dates

    def account_changes(self) -> DataFrame:
        """What each refresh revised because of changed accounts: ``refresh``,
        ``payment_date``, its ``changed_rows`` and its ``total_rows``."""
        if not fs.folder_exists(self.spark, self._path("account_changes")):
            return self.spark.createDataFrame([], _CHANGES)
        return self.spark.read.schema(_CHANGES).parquet(self._path("account_changes"))

    def _changed_labels(self, marker: dict, seen: dict) -> DataFrame | None:
        """Current labels of the payments that new reports name; None without new reports."""
        if seen["reports"] == marker["reports"]:
            return None
        new = (self.reports().where(F.col("batch_id") > F.lit(-1 if marker["reports"] is None else marker["reports"]))
               .select(F.col("payment_id").alias("_id")).distinct())
        labels = self.labels()
        return materialize(labels.join(new, labels["payment_id"].eqNullSafe(new["_id"]), "left_semi"), "changed_labels")

    def _write_dates(self, dates: DataFrame, payments: DataFrame, new: DataFrame | None, accounts: DataFrame | None,
                     labels: DataFrame | None, marker: dict, started: str) -> None:
        """Rewrite ``dates`` of the unified table.  Dates without new payments
        keep their split into files, so their rows need no shuffle."""
        from paysift.plans.layers import by_date, write_by_date
        target = self._path("unified")
        if self._last_started() != marker["refresh"]:
            # A refresh stopped while it wrote: the table may lack rows or hold new ones.
            day = dates.select(F.col("payment_date").alias("_pd"))
            dated = payments.withColumn("payment_date", F.to_date("timestamp"))
            rows = by_date(self.current(dated.join(day, F.col("payment_date").eqNullSafe(F.col("_pd")), "left_semi")))
        else:
            small = [df is None or df.count() <= BROADCAST_ROWS for df in (accounts, labels)]
            changes = [df if df is None or not fits else F.broadcast(df) for df, fits in zip((accounts, labels), small)]
            held = self.spark.read.schema(f"{enrich.UNIFIED_SCHEMA}, payment_date DATE").parquet(target)
            # One value for each day of the calendar, which lets the scan leave out all other dates.
            found = {r[0]: r[1] for r in dates.groupBy("payment_date").agg(F.max("new")).collect()}
            grown = enrich.revise(held.where(accountdates.on_dates([d for d, has_new in found.items() if has_new])), *changes)
            rows = enrich.revise(held.where(accountdates.on_dates([d for d, has_new in found.items() if not has_new])), *changes)
            if not all(small):
                rows = by_date(rows)
            if new is not None:
                rows = rows.unionByName(by_date(grown.unionByName(self.current(new))))
        fs.ensure_dir(self.spark, started)
        write_by_date(rows, target, spread=False)

    def _last_started(self) -> int | None:
        return max((int(n) for n in fs.partition_values(self.spark, self._path("_started"), "refresh")), default=None)

    def refresh(self) -> bool:
        """Rewrite the payment dates of the unified table that changed since the
        last refresh (all of them the first time); skipped while no payment has
        arrived."""
        from paysift.plans.layers import write_by_date
        seen = self._seen()
        if seen["payments"] is None:
            return False
        payments = self.payments()
        marker = self._marker()
        seen["refresh"] = marker["refresh"] + 1 if marker else 0
        started = f"{self._path('_started')}/refresh={seen['refresh']}"
        new = payments
        if marker is None:
            fs.ensure_dir(self.spark, started)
            write_by_date(self.current(payments), self._path("unified"), mode="overwrite", dynamic=False)
        else:
            arrived = seen["payments"] != marker["payments"]
            new = payments.where(F.col("batch_id") > F.lit(marker["payments"])) if arrived else None
            accounts, labels = self._changed_accounts(marker, seen), self._changed_labels(marker, seen)
            dates = []
            if arrived:
                dates.append(new.select(F.to_date("timestamp").alias("payment_date"), F.lit(True).alias("new")))
            if labels is not None:
                named = payments.join(labels.select(F.col("payment_id").alias("_id")), F.col("payment_id").eqNullSafe(F.col("_id")), "left_semi")
                dates.append(named.select(F.to_date("timestamp").alias("payment_date"), F.lit(False).alias("new")))
            if accounts is not None:
                dates.append(self._dates_of_changed_accounts(payments, accounts, marker, seen).withColumn("new", F.lit(False)))
            if dates:
                changed = materialize(fold(DataFrame.unionByName, dates).distinct(), "refresh_dates")
                if not changed.isEmpty():
                    self._write_dates(changed, payments, new, accounts, labels, marker, started)
            fs.ensure_dir(self.spark, started)
        if new is not None:
            accountdates.add_dates(new, self._path("account_dates"), seen["refresh"])
        self.spark.createDataFrame([seen], _MARKER) \
            .write.mode("overwrite").json(self._path("_refresh"))
        return True

    def run_once(self, feeds: tuple[str, ...] = tuple(_TABLES)) -> TriggerReport:
        """Take in what has landed for ``feeds``, then refresh the unified table."""
        rows = self.drain(feeds)
        return TriggerReport(rows, self.refresh())

    def result(self) -> DataFrame:
        """The unified table as last refreshed (empty and typed before the first)."""
        if not fs.folder_exists(self.spark, self._path("unified")):
            return self.spark.createDataFrame([], enrich.UNIFIED_SCHEMA)
        return self.spark.read.parquet(self._path("unified")).select(*enrich.UNIFIED_COLUMNS)
