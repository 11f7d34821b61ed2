"""Bronze / silver / gold layers on Parquet and the daily gold refresh.

* bronze: every feed row unchanged, with its source table and load time;
* silver: current accounts, highest risk per account, latest label per
  payment;
* gold: the unified table plus ``payment_date``, partitioned by that date.

Each layer is validated before the next is written, and gold is written
only when its rules pass.  The daily refresh finds the payment dates whose
rows changed and overwrites only those partitions (dynamic partition
overwrite); other partitions keep their files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce as fold

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import ntz_literal
from paysift.operators import enrich, quality, reduce
from paysift.operators.history import BATCH_RISK_FILE, FULL_RISK_FILE
from paysift.plans import sqlparts as sp
from paysift.session import COMPRESSION, checkpoint_dir, materialize, new_run_dir, settings
from paysift.sources.tables import FEEDS, PAYMENT_COLUMNS, Feeds, read_feeds
from paysift.streaming.accountdates import changed_accounts, on_dates

GOLD_COLUMNS = enrich.UNIFIED_COLUMNS + ["payment_date"]
#: Files that a task writes at a time; with more dates, it sorts the rest of its rows.
OPEN_FILES = 64


def by_date(df: DataFrame) -> DataFrame:
    """Gold rows gathered by ``payment_date``.  Adaptive execution splits busy
    dates over as many tasks as their size asks for."""
    return df.hint("rebalance", "payment_date")


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = True, spread: bool = True) -> None:
    """Write gold rows partitioned by ``payment_date``, gathered by date first
    unless ``spread`` is false.  With ``dynamic`` only the dates present in
    ``df`` are replaced; otherwise the whole table is.  A task has few dates, so
    it keeps a file open for each instead of sorting its rows."""
    with settings(df.sparkSession, spark__sql__maxConcurrentOutputFileWriters=OPEN_FILES):
        ((by_date(df) if spread else df)
         .write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
         .option("compression", COMPRESSION).partitionBy("payment_date").parquet(path))


class LayerCheckFailed(RuntimeError):
    """A validation rule that guards a layer's write failed."""


def gold_rows(feeds: Feeds) -> DataFrame:
    """Gold rows (lazy): the unified table plus ``payment_date``."""
    accounts = reduce.current_accounts(feeds.account_snapshots)
    risk = reduce.risk_highest(feeds.risk_flags)
    labels = reduce.labels_latest(feeds.fraud_reports)
    return (enrich.unify(feeds.payments, accounts, risk, labels)
            .withColumn("payment_date", F.to_date("timestamp")))


def require_rules(rules: DataFrame, path: str) -> None:
    """Write the outcome of ``rules`` to ``path`` and raise if any row failed."""
    rules.write.mode("overwrite").parquet(path)
    failed = rules.sparkSession.read.parquet(path).where(F.col("failed") > 0).collect()
    if failed:
        raise LayerCheckFailed("layer rules failed: " + ", ".join(f"{r['rule']}={r['failed']}" for r in failed))


def build_layers(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write bronze, silver and gold under ``output``; returns gold."""
    checkpoint_dir(spark)
    feeds = read_feeds(spark, root)
    load_time = ntz_literal(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    for name in FEEDS:
        df = getattr(feeds, name)
        (df.withColumn("source_table", F.lit(name)).withColumn("load_time", load_time)
         .write.mode("overwrite").parquet(f"{output}/bronze/{name}"))
    bronze = Feeds(*[spark.read.parquet(f"{output}/bronze/{name}").drop("source_table", "load_time")
                     for name in FEEDS])

    current = reduce.current_accounts(bronze.account_snapshots)
    pre_gold = quality.layer_validation(bronze.payments, bronze.account_snapshots, bronze.risk_flags,
                                        bronze.fraud_reports, current.select("account_id"), None)
    pre_gold.write.mode("overwrite").parquet(f"{output}/validation/bronze_silver")

    current.write.mode("overwrite").parquet(f"{output}/silver/accounts")
    reduce.risk_highest(bronze.risk_flags).write.mode("overwrite").parquet(f"{output}/silver/risk")
    reduce.labels_latest(bronze.fraud_reports).write.mode("overwrite").parquet(f"{output}/silver/labels")
    accounts = spark.read.parquet(f"{output}/silver/accounts")
    risk = spark.read.parquet(f"{output}/silver/risk")
    labels = spark.read.parquet(f"{output}/silver/labels")
    require_rules(quality.silver_rules(accounts, risk, labels), f"{output}/validation/silver")

    gold = materialize(enrich.unify(bronze.payments, accounts, risk, labels)
                       .withColumn("payment_date", F.to_date("timestamp")), "checked_gold")
    require_rules(quality.gold_rules(bronze.payments, gold), f"{output}/validation/gold")
    write_by_date(gold, f"{output}/gold")
    return spark.read.parquet(f"{output}/gold").select(*GOLD_COLUMNS)


def medallion_layers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the three layers in a fresh folder and return the gold rows."""
    return build_layers(spark, root, output or new_run_dir(spark, "medallion_layers"))


def feeds_before(feeds: Feeds, cutoff) -> Feeds:
    """The feeds as they stood at ``cutoff``: payments and reports received
    before it, snapshots dated before it, the full risk file and the batch
    risk files dated before it."""
    c = ntz_literal(cutoff)
    name_date = F.when(F.col("delivery_file").rlike(BATCH_RISK_FILE),
                       F.to_date(F.regexp_extract("delivery_file", BATCH_RISK_FILE, 1), "yyyyMMdd"))
    risk_known = (F.col("delivery_file") == FULL_RISK_FILE) | (name_date.cast("timestamp_ntz") < c)
    return Feeds(payments=feeds.payments.where(F.col("received_at") < c),
                 account_snapshots=feeds.account_snapshots.where(F.col("snapshot_date").cast("timestamp_ntz") < c),
                 risk_flags=feeds.risk_flags.where(F.coalesce(risk_known, F.lit(False))),
                 fraud_reports=feeds.fraud_reports.where(F.col("received_at") < c))


def compared_by_date(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Payment dates on which the multisets of rows of two tables differ
    (null-safe on ``columns``), with ``rows_before`` and ``rows_after``.  Rows are
    added up by date as fingerprints, so none is shuffled."""
    parts = quality.fingerprint_parts(columns)
    sides = [df.withColumn("_sign", F.lit(sign)) for df, sign in ((old, -1), (new, 1))]
    return (sides[0].unionByName(sides[1]).groupBy("payment_date")
            .agg(F.count_if(F.col("_sign") < 0).alias("rows_before"), F.count_if(F.col("_sign") > 0).alias("rows_after"),
                 *[F.sum(part * F.col("_sign")).alias(name) for name, part in parts.items()])
            .where(" OR ".join(f"{name} <> 0" for name in parts)).drop(*parts))


def changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Labels that differ between two states, as they are in the second; a
    withdrawn one is no fraud."""
    values = F.struct("fraud_flag", "fraud_type", "fraud_reported_date")
    rows = before.select("payment_id", values.alias("old")).unionByName(after.select("payment_id", values.alias("new")), allowMissingColumns=True)
    return (rows.groupBy("payment_id").agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
            .select("payment_id", F.coalesce("new.fraud_flag", F.lit(False)).alias("fraud_flag"), "new.fraud_type", "new.fraud_reported_date"))


def refresh_gold(spark: SparkSession, gold_dir: str, before: Feeds | None, after: Feeds) -> DataFrame:
    """Bring the gold table at ``gold_dir`` from state ``before`` (None: no
    table yet) to state ``after``, rewriting only changed payment dates.
    Returns the rewritten dates.

    A row changes exactly if its payment is new or if one of its accounts or its
    label changed.  Dates with other payments than before are built anew; rows of
    other dates take over only the changed values and stay where they are."""
    if before is None:
        write_by_date(gold_rows(after), gold_dir)
        return spark.read.parquet(gold_dir).select("payment_date").distinct()
    states = [(reduce.current_accounts(feeds.account_snapshots), reduce.risk_highest(feeds.risk_flags)) for feeds in (before, after)]
    accounts = materialize(changed_accounts(*states), "changed_accounts")
    labels = materialize(changed_labels(*[reduce.labels_latest(feeds.fraud_reports) for feeds in (before, after)]), "changed_labels")
    dated = [feeds.payments.select(*PAYMENT_COLUMNS, F.to_date("timestamp").alias("payment_date")) for feeds in (before, after)]
    # One value for each day of the calendar.
    rebuilt = [r[0] for r in compared_by_date(*dated, PAYMENT_COLUMNS).collect()]

    held = spark.read.schema(f"{enrich.UNIFIED_SCHEMA}, payment_date DATE").parquet(gold_dir)
    named = [held.join(ids, F.col(key).eqNullSafe(F.col("_id")), "left_semi").select("payment_date") for key, ids in (
        ("src_account_id", accounts.select(F.col("account_id").alias("_id"))), ("dest_account_id", accounts.select(F.col("account_id").alias("_id"))),
        ("payment_id", labels.select(F.col("payment_id").alias("_id"))))]
    revised = [r[0] for r in named[0].unionByName(named[1]).unionByName(named[2]).distinct().collect() if r[0] not in rebuilt]
    rows = [enrich.revise(held.where(on_dates(revised)), accounts, labels)] if revised else []
    if rebuilt:
        payments = after.payments.where(on_dates(rebuilt, F.to_date("timestamp")))
        rows.append(by_date(gold_rows(replace(after, payments=payments))))
    if rows:
        write_by_date(fold(DataFrame.unionByName, rows), gold_dir, spread=False)
    return spark.createDataFrame([(day,) for day in rebuilt + revised], "payment_date DATE")


REFRESH_CUTOFF = dt.datetime(2024, 12, 1)


def gold_daily_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = REFRESH_CUTOFF,
                       output: str | None = None) -> DataFrame:
    """Two daily refreshes: the state at ``cutoff``, then all input.
    Returns the gold table after the second."""
    checkpoint_dir(spark)
    gold_dir = output or new_run_dir(spark, "gold_daily_refresh")
    feeds = read_feeds(spark, root)
    first = feeds_before(feeds, cutoff)
    refresh_gold(spark, gold_dir, None, first)
    refresh_gold(spark, gold_dir, first, feeds)
    return spark.read.parquet(gold_dir).select(*GOLD_COLUMNS)


def gold_refresh_dates(spark: SparkSession, root: str, cutoff: dt.datetime = REFRESH_CUTOFF) -> DataFrame:
    """Payment dates whose gold rows differ between the state at ``cutoff``
    and all input, with the row counts of each state."""
    feeds = read_feeds(spark, root)
    return compared_by_date(gold_rows(feeds_before(feeds, cutoff)), gold_rows(feeds), GOLD_COLUMNS)


MEDALLION_LAYERS_SQL = f"WITH {sp.UNIFIED} SELECT *, CAST(\"timestamp\" AS DATE) AS payment_date FROM unified"

_BEFORE_CUTOFF = "TIMESTAMP '2024-12-01 00:00:00'"
_GOLD_BEFORE_CTES = f"""
p0 AS (SELECT * FROM payments WHERE received_at < {_BEFORE_CUTOFF}),
s0 AS (SELECT * FROM account_snapshots WHERE CAST(snapshot_date AS TIMESTAMP) < {_BEFORE_CUTOFF}),
k0 AS (SELECT * FROM risk_flags WHERE delivery_file = 'external_risk_feed.csv'
       OR CAST(strptime(nullif(regexp_extract(delivery_file, '^risk_feed_batch_([0-9]{{8}})[.]csv$', 1), ''),
                        '%Y%m%d') AS TIMESTAMP) < {_BEFORE_CUTOFF}),
r0 AS (SELECT * FROM fraud_reports WHERE received_at < {_BEFORE_CUTOFF}),
ca0 AS (SELECT account_id, opening_date FROM (
          SELECT account_id, opening_date, row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) rn
          FROM s0 WHERE snapshot_date = (SELECT max(snapshot_date) FROM s0)) WHERE rn = 1),
rh0 AS (SELECT account_id, max({sp.flag_level('risk_flag')}) AS risk_flag FROM k0 GROUP BY 1),
{sp.latest_labels(name='l0', source='r0')},
g0 AS (SELECT p.payment_id, p.src_account_id, p.dest_account_id, p.payment_reference, p.amount, p."timestamp",
              sa.opening_date AS src_opening_date, da.opening_date AS dest_opening_date,
              coalesce(sr.risk_flag, 0) AS src_risk_flag, coalesce(dr.risk_flag, 0) AS dest_risk_flag,
              coalesce(l.fraud_flag, false) AS fraud_flag, l.fraud_type, l.fraud_reported_date,
              CAST(p."timestamp" AS DATE) AS payment_date
       FROM p0 p
       LEFT JOIN ca0 sa ON p.src_account_id IS NOT DISTINCT FROM sa.account_id
       LEFT JOIN ca0 da ON p.dest_account_id IS NOT DISTINCT FROM da.account_id
       LEFT JOIN rh0 sr ON p.src_account_id IS NOT DISTINCT FROM sr.account_id
       LEFT JOIN rh0 dr ON p.dest_account_id IS NOT DISTINCT FROM dr.account_id
       LEFT JOIN l0 l ON p.payment_id IS NOT DISTINCT FROM l.payment_id),
g1 AS (SELECT *, CAST("timestamp" AS DATE) AS payment_date FROM unified)"""

GOLD_DAILY_REFRESH_SQL = MEDALLION_LAYERS_SQL

GOLD_REFRESH_DATES_SQL = f"""
WITH {sp.UNIFIED}, {_GOLD_BEFORE_CTES},
m AS (SELECT *, 1 AS b, 0 AS a FROM g0 UNION ALL SELECT *, 0, 1 FROM g1),
d AS (SELECT payment_id, src_account_id, dest_account_id, payment_reference, amount, "timestamp",
             src_opening_date, dest_opening_date, src_risk_flag, dest_risk_flag, fraud_flag, fraud_type,
             fraud_reported_date, payment_date
      FROM m GROUP BY ALL HAVING sum(b) <> sum(a)),
c AS (SELECT payment_date, sum(b) AS rows_before, sum(a) AS rows_after FROM m GROUP BY 1)
SELECT c.payment_date, CAST(c.rows_before AS BIGINT) AS rows_before, CAST(c.rows_after AS BIGINT) AS rows_after
FROM c WHERE c.payment_date IN (SELECT payment_date FROM d)
   OR (c.payment_date IS NULL AND EXISTS (SELECT 1 FROM d WHERE d.payment_date IS NULL))"""
