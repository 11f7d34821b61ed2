"""Quality, history and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import history, quality, reduce
from paysift.plans import sqlparts as sp
from paysift.plans.core import build_unified
from paysift.session import new_run_dir
from paysift.sources.tables import read_feeds, read_table


def duplicate_payment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids delivered more than once, and whether the copies agree."""
    return quality.duplicate_payment_ids(read_table(spark, root, "payments"))


DUPLICATE_PAYMENT_IDS_SQL = """
SELECT payment_id, count(*) AS rows,
       count(DISTINCT struct_pack(src_account_id, dest_account_id, payment_reference, amount, "timestamp")) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def unknown_account_references(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that payments name but the current snapshot lacks, by role, with payment counts and amounts."""
    payments = read_table(spark, root, "payments")
    current = reduce.newest_snapshot(read_table(spark, root, "account_snapshots")).select("account_id")
    return quality.unknown_account_references(payments, current)


UNKNOWN_ACCOUNT_REFERENCES_SQL = """
WITH cur AS (SELECT DISTINCT account_id FROM account_snapshots
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots) AND account_id IS NOT NULL),
r AS (SELECT 'src' AS role, src_account_id AS account_id, amount FROM payments WHERE src_account_id IS NOT NULL
      UNION ALL SELECT 'dest', dest_account_id, amount FROM payments WHERE dest_account_id IS NOT NULL)
SELECT role, account_id, count(*) AS payments, sum(amount) AS amount_sum
FROM r WHERE account_id NOT IN (SELECT account_id FROM cur) GROUP BY 1, 2"""


def orphan_fraud_reports(spark: SparkSession, root: str) -> DataFrame:
    """Fraud reports naming a payment that is not in the payment feed."""
    return quality.orphan_fraud_reports(read_table(spark, root, "fraud_reports"),
                                        read_table(spark, root, "payments"))


ORPHAN_FRAUD_REPORTS_SQL = """
SELECT r.payment_id, r.fraud_type, r.fraud_reported_date, r.received_at FROM fraud_reports r
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_id IS NOT DISTINCT FROM r.payment_id)"""


def validate_layers(spark: SparkSession, root: str) -> DataFrame:
    """The validation rules over the feeds under ``root`` (lazy)."""
    feeds = read_feeds(spark, root)
    current = reduce.newest_snapshot(feeds.account_snapshots).select("account_id")
    return quality.layer_validation(feeds.payments, feeds.account_snapshots, feeds.risk_flags,
                                    feeds.fraud_reports, current, build_unified(feeds))


def layer_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the validation rules and store the results as this run's table."""
    output = output or new_run_dir(spark, "layer_validation")
    validate_layers(spark, root).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


LAYER_VALIDATION_SQL = f"""
WITH {sp.UNIFIED},
cur AS (SELECT DISTINCT account_id FROM current_accounts WHERE account_id IS NOT NULL),
rep AS (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
acc AS (SELECT snapshot_date, account_id FROM account_snapshots WHERE account_id IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1),
n AS (SELECT count(*) AS n FROM payments)
SELECT 'bronze' AS layer, 'ts_null' AS rule, (SELECT n FROM n) AS checked,
       (SELECT count(*) FROM payments WHERE "timestamp" IS NULL) AS failed
UNION ALL SELECT 'bronze', 'ts_after_arrival', (SELECT n FROM n),
       (SELECT count(*) FROM payments WHERE "timestamp" > received_at)
UNION ALL SELECT 'silver', 'payment_id_repeated', (SELECT n FROM n),
       (SELECT count(*) FROM payments WHERE payment_id IN (SELECT payment_id FROM rep))
UNION ALL SELECT 'silver', 'amount_not_positive', (SELECT n FROM n),
       (SELECT count(*) FROM payments WHERE amount IS NULL OR amount <= 0)
UNION ALL SELECT 'silver', 'self_payment', (SELECT n FROM n),
       (SELECT count(*) FROM payments WHERE src_account_id = dest_account_id)
UNION ALL SELECT 'silver', 'src_unknown', (SELECT n FROM n),
       (SELECT count(*) FROM payments WHERE src_account_id IS NOT NULL
          AND src_account_id NOT IN (SELECT account_id FROM cur))
UNION ALL SELECT 'silver', 'dest_unknown', (SELECT n FROM n),
       (SELECT count(*) FROM payments WHERE dest_account_id IS NOT NULL
          AND dest_account_id NOT IN (SELECT account_id FROM cur))
UNION ALL SELECT 'silver', 'risk_flag_invalid', (SELECT count(*) FROM risk_flags),
       (SELECT count(*) FROM risk_flags WHERE NOT {sp.flag_valid('risk_flag')})
UNION ALL SELECT 'silver', 'account_repeated', (SELECT count(*) FROM account_snapshots),
       (SELECT count(*) FROM account_snapshots s JOIN acc a
          ON s.snapshot_date = a.snapshot_date AND s.account_id = a.account_id)
UNION ALL SELECT 'silver', 'opening_date_null', (SELECT count(*) FROM account_snapshots),
       (SELECT count(*) FROM account_snapshots WHERE opening_date IS NULL)
UNION ALL SELECT 'silver', 'report_orphan', (SELECT count(*) FROM fraud_reports),
       (SELECT count(*) FROM fraud_reports r WHERE NOT EXISTS
          (SELECT 1 FROM payments p WHERE p.payment_id IS NOT DISTINCT FROM r.payment_id))
UNION ALL SELECT 'silver', 'report_date_null', (SELECT count(*) FROM fraud_reports),
       (SELECT count(*) FROM fraud_reports WHERE fraud_reported_date IS NULL)
UNION ALL SELECT 'gold', 'gold_row_count', (SELECT n FROM n), abs((SELECT count(*) FROM unified) - (SELECT n FROM n))
UNION ALL SELECT 'gold', 'gold_flag_null', (SELECT count(*) FROM unified),
       (SELECT count(*) FROM unified WHERE src_risk_flag IS NULL OR dest_risk_flag IS NULL OR fraud_flag IS NULL)"""


def account_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each new account snapshot changes: accounts added, removed or with another opening date."""
    return history.snapshot_changes(read_table(spark, root, "account_snapshots"))


_REDUCED_SNAPSHOTS = """
r AS (SELECT snapshot_date, account_id, opening_date FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, account_id ORDER BY line_no DESC) rn
        FROM account_snapshots) WHERE rn = 1),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
             lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
      FROM (SELECT DISTINCT snapshot_date FROM r))"""

ACCOUNT_SNAPSHOT_CHANGES_SQL = f"""
WITH {_REDUCED_SNAPSHOTS},
cur AS (SELECT r.*, d.previous_date FROM r JOIN d USING (snapshot_date) WHERE d.previous_date IS NOT NULL),
prev AS (SELECT r.*, d.next_date FROM r JOIN d USING (snapshot_date) WHERE d.next_date IS NOT NULL)
SELECT coalesce(c.snapshot_date, p.next_date) AS snapshot_date,
       coalesce(c.previous_date, p.snapshot_date) AS previous_date,
       CASE WHEN c.snapshot_date IS NOT NULL THEN c.account_id ELSE p.account_id END AS account_id,
       CASE WHEN p.snapshot_date IS NULL THEN 'added' WHEN c.snapshot_date IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       p.opening_date AS old_opening_date, c.opening_date AS new_opening_date
FROM cur c FULL OUTER JOIN prev p
  ON c.snapshot_date = p.next_date AND c.account_id IS NOT DISTINCT FROM p.account_id
WHERE p.snapshot_date IS NULL OR c.snapshot_date IS NULL
   OR c.opening_date IS DISTINCT FROM p.opening_date"""


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned account history: each opening date with the snapshot range in which it held."""
    return history.account_history(read_table(spark, root, "account_snapshots"))


ACCOUNT_HISTORY_SQL = f"""
WITH {_REDUCED_SNAPSHOTS},
x AS (SELECT r.*, d.previous_date, d.next_date FROM r JOIN d USING (snapshot_date)),
m AS (SELECT x.*, (p.account_id IS NULL AND p.snapshot_date IS NULL)
                  OR x.opening_date IS DISTINCT FROM p.opening_date AS starts
      FROM x LEFT JOIN r p ON p.snapshot_date = x.previous_date
                          AND p.account_id IS NOT DISTINCT FROM x.account_id),
v AS (SELECT *, max(CASE WHEN starts THEN snapshot_date END)
                 OVER (PARTITION BY account_id ORDER BY snapshot_date) AS valid_from FROM m)
SELECT account_id, valid_from, arg_max_null(next_date, snapshot_date) AS valid_to,
       arg_max_null(opening_date, snapshot_date) AS opening_date
FROM v GROUP BY account_id, valid_from"""


def risk_downgrades(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose most recent risk flag is below their highest: where keeping the maximum and the latest disagree."""
    return history.risk_downgrades(read_table(spark, root, "risk_flags"))


_RISK_ORDERED = f"""
o AS (SELECT account_id, delivery_file, line_no, {sp.flag_level('risk_flag')} AS lvl,
             delivery_file <> 'external_risk_feed.csv' AS is_batch,
             nullif(regexp_extract(delivery_file, '^risk_feed_batch_([0-9]{{8}})[.]csv$', 1), '') AS file_date
      FROM risk_flags)"""

RISK_DOWNGRADES_SQL = f"""
WITH {_RISK_ORDERED},
g AS (SELECT account_id, max(lvl) AS highest,
             arg_max(lvl, (is_batch, file_date, delivery_file, line_no)) AS latest FROM o GROUP BY 1)
SELECT * FROM g WHERE latest < highest"""


def risk_state_history(spark: SparkSession, root: str) -> DataFrame:
    """The running highest risk level after each delivery, for every account that delivery touched."""
    return history.risk_state_history(read_table(spark, root, "risk_flags"))


RISK_STATE_HISTORY_SQL = f"""
WITH {_RISK_ORDERED},
f AS (SELECT delivery_file, account_id, max(lvl) AS file_level, any_value(is_batch) AS is_batch,
             any_value(file_date) AS file_date FROM o GROUP BY 1, 2)
SELECT delivery_file, account_id, file_level,
       max(file_level) OVER (PARTITION BY account_id ORDER BY is_batch, file_date, delivery_file
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state_after
FROM f"""


def snapshot_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that pay or are paid before their first snapshot or after they left the snapshots."""
    return history.snapshot_coverage_gaps(read_table(spark, root, "payments"), read_table(spark, root, "account_snapshots"))


SNAPSHOT_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date, account_id FROM account_snapshots),
s AS (SELECT account_id, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot FROM d GROUP BY 1),
p AS (SELECT src_account_id AS account_id, "timestamp" AS t FROM payments
      UNION ALL SELECT dest_account_id, "timestamp" FROM payments WHERE dest_account_id IS DISTINCT FROM src_account_id),
f AS (SELECT p.*, s.first_snapshot, s.last_snapshot,
             (SELECT max(snapshot_date) FROM account_snapshots x WHERE x.snapshot_date <= CAST(p.t AS DATE)) AS in_force
      FROM p JOIN s ON p.account_id = s.account_id WHERE p.t IS NOT NULL),
g AS (SELECT f.*, CASE WHEN CAST(t AS DATE) < first_snapshot THEN 'before_first'
                       WHEN d.account_id IS NULL THEN 'after_leaving' END AS gap
      FROM f LEFT JOIN d ON d.account_id = f.account_id AND d.snapshot_date = f.in_force)
SELECT account_id, gap, first_snapshot, last_snapshot, count(*) AS payments, min(t) AS first_payment, max(t) AS last_payment
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""
