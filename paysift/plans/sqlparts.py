"""SQL fragments shared by the DuckDB reference queries in this package.

They restate each job's rule in plain SQL over the landed tables, for tests
that compare a job's output with an independent engine.
"""

# Flag level: trimmed text read as a plain number; 0, 1 or 2 is the level,
# anything else (null, empty, words, 1.5, 7) is 0.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def flag_number(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def flag_level(col: str) -> str:
    n = flag_number(col)
    return f"(CASE WHEN {n} IN (0, 1, 2) THEN CAST({n} AS INTEGER) ELSE 0 END)"


def flag_valid(col: str) -> str:
    return f"coalesce({flag_number(col)} IN (0, 1, 2), false)"


CURRENT_ACCOUNTS = """
current_accounts AS (
  SELECT account_id, opening_date FROM (
    SELECT account_id, opening_date,
           row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC) AS rn
    FROM account_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots)) t
  WHERE rn = 1)"""

RISK_HIGHEST = f"""
risk_highest AS (
  SELECT account_id, max({flag_level('risk_flag')}) AS risk_flag
  FROM risk_flags GROUP BY account_id)"""


def latest_labels(where: str = "TRUE", name: str = "labels_latest", source: str = "fraud_reports") -> str:
    return f"""
{name} AS (
  SELECT payment_id, fraud_type, fraud_reported_date, true AS fraud_flag FROM (
    SELECT payment_id, fraud_type, fraud_reported_date,
           row_number() OVER (PARTITION BY payment_id
                              ORDER BY fraud_reported_date DESC NULLS LAST,
                                       fraud_type ASC NULLS LAST) AS rn
    FROM {source} WHERE {where}) t
  WHERE rn = 1)"""


UNIFIED_SELECT = """
SELECT p.payment_id, p.src_account_id, p.dest_account_id, p.payment_reference, p.amount,
       p."timestamp",
       sa.opening_date AS src_opening_date, da.opening_date AS dest_opening_date,
       coalesce(sr.risk_flag, 0) AS src_risk_flag, coalesce(dr.risk_flag, 0) AS dest_risk_flag,
       coalesce(l.fraud_flag, false) AS fraud_flag, l.fraud_type, l.fraud_reported_date
       {extra}
FROM payments p
LEFT JOIN current_accounts sa ON p.src_account_id IS NOT DISTINCT FROM sa.account_id
LEFT JOIN current_accounts da ON p.dest_account_id IS NOT DISTINCT FROM da.account_id
LEFT JOIN risk_highest sr ON p.src_account_id IS NOT DISTINCT FROM sr.account_id
LEFT JOIN risk_highest dr ON p.dest_account_id IS NOT DISTINCT FROM dr.account_id
LEFT JOIN labels_latest l ON p.payment_id IS NOT DISTINCT FROM l.payment_id"""

UNIFIED_CTES = f"""{CURRENT_ACCOUNTS},{RISK_HIGHEST},{latest_labels()}"""

#: Common table expression ``unified`` over the four landed tables.
UNIFIED = f"""{UNIFIED_CTES},
unified AS ({UNIFIED_SELECT.format(extra="")})"""
