"""Enrichment of payments with the account, risk and label dimensions.

Each payment keeps its row (repeats included); the dimensions are joined
with left outer joins, so row count is preserved because every dimension is
first reduced to one row per key.  Ids match as exact text and a null id
matches a null id (null-safe equality), as the feeds' own tooling did.

Plan shape.  Accounts and risk share the key ``account_id``, so they are
merged into one *account profile* (a full outer join of two
dimension-sized tables) before touching the payments.  The payments are
then joined twice to the profile (source and destination role) and once to
the labels: three joins instead of five.  Adaptive execution broadcasts a
dimension when its measured size is small and otherwise shuffles, splitting
partitions of hot keys (such as a collector account that receives a large
share of all payments).  Accounts are never broadcast by hint, as they grow
with the data.  Labels are, up to a number: few payments have one, so shuffling
all payments to find these costs far more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import materialize, materialize_small
from paysift.sources.tables import PAYMENT_COLUMNS

#: The unified table's 13 columns, in order.
UNIFIED_COLUMNS = PAYMENT_COLUMNS + [
    "src_opening_date", "dest_opening_date", "src_risk_flag", "dest_risk_flag",
    "fraud_flag", "fraud_type", "fraud_reported_date",
]

UNIFIED_SCHEMA = (
    "payment_id STRING, src_account_id STRING, dest_account_id STRING, payment_reference STRING, "
    "amount DOUBLE, timestamp TIMESTAMP_NTZ, src_opening_date TIMESTAMP_NTZ, "
    "dest_opening_date TIMESTAMP_NTZ, src_risk_flag INT, dest_risk_flag INT, fraud_flag BOOLEAN, "
    "fraud_type STRING, fraud_reported_date TIMESTAMP_NTZ"
)

def _scoped(left: DataFrame, right: DataFrame, prefix: str, scope: list[str]):
    cond = None
    for s in scope:
        c = left[s] == right[f"{prefix}{s}"]
        cond = c if cond is None else cond & c
    return cond


def account_profile(accounts: DataFrame | None, risk: DataFrame | None,
                    scope: list[str] | None = None) -> DataFrame | None:
    """One row per account_id known to either dimension, with
    ``opening_date`` (null unless a current account) and ``risk_flag``
    (null unless flagged).  Returns None when both are absent.  ``scope``
    names extra key columns (for example a delivery) present on both."""
    scope = scope or []
    if accounts is None and risk is None:
        return None
    if risk is None:
        return accounts.select(*scope, "account_id", "opening_date", F.lit(None).cast("int").alias("risk_flag"))
    if accounts is None:
        return risk.select(*scope, "account_id", F.lit(None).cast("timestamp_ntz").alias("opening_date"),
                           "risk_flag")
    a = accounts.select(*[F.col(s).alias(f"_a_{s}") for s in scope], F.col("account_id").alias("_a_id"),
                        "opening_date")
    r = risk.select(*[F.col(s).alias(f"_r_{s}") for s in scope], F.col("account_id").alias("_r_id"),
                    "risk_flag")
    cond = a["_a_id"].eqNullSafe(r["_r_id"])
    for s in scope:
        cond = cond & (a[f"_a_{s}"] == r[f"_r_{s}"])
    matched_a = F.col("_a_id").isNotNull() | F.col("_r_id").isNull()
    return (a.join(r, cond, "full_outer")
            .select(*[F.coalesce(F.col(f"_a_{s}"), F.col(f"_r_{s}")).alias(s) for s in scope],
                    F.when(matched_a, F.col("_a_id")).otherwise(F.col("_r_id")).alias("account_id"),
                    "opening_date", "risk_flag"))


def join_account_roles(payments: DataFrame, profile: DataFrame, columns: list[str],
                       scope: list[str] | None = None) -> DataFrame:
    """Left-join ``profile`` to payments as source and as destination; adds
    ``src_<c>`` and ``dest_<c>`` for every ``c`` in ``columns``.

    Both joins use the very same profile plan and rename its columns only
    after joining, so Spark computes and exchanges the profile once and
    reuses it for the second role."""
    scope = scope or []
    out = payments
    for role, key in (("src", "src_account_id"), ("dest", "dest_account_id")):
        side = profile.alias(role)
        cond = out[key].eqNullSafe(F.col(f"{role}.account_id"))
        for s in scope:
            cond = cond & (out[s] == F.col(f"{role}.{s}"))
        out = out.join(side, cond, "left").select(
            *[out[c] for c in out.columns],
            *[F.col(f"{role}.{c}").alias(f"{role}_{c}") for c in columns])
    return out


def join_labels(payments: DataFrame, labels: DataFrame | None, scope: list[str] | None = None) -> DataFrame:
    """Left-join the per-payment labels; unreported payments get
    ``fraud_flag`` false and null type and date.  Labels naming no payment
    do not appear."""
    if labels is None:
        return (payments.withColumn("fraud_flag", F.lit(False))
                .withColumn("fraud_type", F.lit(None).cast("string"))
                .withColumn("fraud_reported_date", F.lit(None).cast("timestamp_ntz")))
    scope = scope or []
    lab = labels.select(*[F.col(s).alias(f"_label_scope_{s}") for s in scope],
                        F.col("payment_id").alias("_label_key"),
                        F.col("fraud_type"), F.col("fraud_reported_date"),
                        F.col("fraud_flag").alias("_label_flag"))
    cond = payments["payment_id"].eqNullSafe(lab["_label_key"])
    extra = _scoped(payments, lab, "_label_scope_", scope)
    if extra is not None:
        cond = cond & extra
    return (payments.join(lab, cond, "left")
            .withColumn("fraud_flag", F.coalesce(F.col("_label_flag"), F.lit(False)))
            .drop("_label_key", "_label_flag", *[f"_label_scope_{s}" for s in scope]))


def enrich_accounts(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments with ``src_opening_date`` and ``dest_opening_date``."""
    p = payments.select(*PAYMENT_COLUMNS)
    return join_account_roles(p, accounts.select("account_id", "opening_date"), ["opening_date"])


def enrich_risk(payments: DataFrame, risk: DataFrame) -> DataFrame:
    """Payments with ``src_risk_flag`` and ``dest_risk_flag``; 0 when unflagged."""
    p = payments.select(*PAYMENT_COLUMNS)
    out = join_account_roles(p, risk.select("account_id", "risk_flag"), ["risk_flag"])
    return (out.withColumn("src_risk_flag", F.coalesce("src_risk_flag", F.lit(0)))
            .withColumn("dest_risk_flag", F.coalesce("dest_risk_flag", F.lit(0))))


def enrich_labels(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Payments with ``fraud_flag``, ``fraud_type`` and ``fraud_reported_date``."""
    return (join_labels(payments.select(*PAYMENT_COLUMNS), labels)
            .select(*PAYMENT_COLUMNS, "fraud_flag", "fraud_type", "fraud_reported_date"))


def unify(payments: DataFrame, accounts: DataFrame | None = None, risk: DataFrame | None = None,
          labels: DataFrame | None = None, keep: list[str] | None = None,
          scope: list[str] | None = None, materialize_profile: bool = True) -> DataFrame:
    """The unified table: every payment with both parties' opening dates and
    risk levels and its fraud label, in the 13 unified columns.

    ``accounts``, ``risk`` and ``labels`` must already be reduced to one row
    per key.  A dimension that has not arrived (None) gives its defaults:
    null opening dates, risk 0, no fraud.  ``keep`` names extra payment
    columns to carry to the end (for example ``received_at``).  ``scope``
    names extra key columns shared by payments and every dimension (for
    example the CSV drop a row came from); it is kept after ``keep``.

    The account profile is written to the shared work area first (see
    ``paysift.session.materialize``): its measured size decides between a
    broadcast join and a shuffle join, and both roles read the same files."""
    keep = keep or []
    scope = scope or []
    if labels is not None and materialize_profile:
        labels = materialize_small(labels, "labels")
    # Labels come first: few payments have one, so the later joins shuffle little more.
    p = join_labels(payments.select(*PAYMENT_COLUMNS, *keep, *scope), labels, scope)
    profile = account_profile(accounts, risk, scope)
    if profile is not None and materialize_profile:
        profile = materialize(profile, "account_profile")
    if profile is None:
        out = (p.withColumn("src_opening_date", F.lit(None).cast("timestamp_ntz"))
               .withColumn("dest_opening_date", F.lit(None).cast("timestamp_ntz"))
               .withColumn("src_risk_flag", F.lit(None).cast("int"))
               .withColumn("dest_risk_flag", F.lit(None).cast("int")))
    else:
        out = join_account_roles(p, profile, ["opening_date", "risk_flag"], scope)
    out = (out.withColumn("src_risk_flag", F.coalesce("src_risk_flag", F.lit(0)))
           .withColumn("dest_risk_flag", F.coalesce("dest_risk_flag", F.lit(0))))
    return out.select(*UNIFIED_COLUMNS, *keep, *scope)


def revise(unified: DataFrame, accounts: DataFrame | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Unified rows brought up to date with the accounts and labels that changed,
    each given with its new values, one row per key.  All other values stay, so
    the whole dimensions are not joined again."""
    out = unified
    changes = [] if labels is None else [("payment_id", labels, {c: c for c in ("fraud_flag", "fraud_type", "fraud_reported_date")})]
    if accounts is not None:
        changes += [(f"{role}_account_id", accounts, {f"{role}_{c}": c for c in ("opening_date", "risk_flag")}) for role in ("src", "dest")]
    for key, changed, columns in changes:
        new = changed.select(F.col("account_id" if changed is accounts else key).alias("_key"), F.struct(*columns.values()).alias("_new"))
        out = (out.join(new, F.col(key).eqNullSafe(F.col("_key")), "left")
               .withColumns({c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{value}")).otherwise(F.col(c))
                             for c, value in columns.items()})
               .drop("_key", "_new"))
    return out
