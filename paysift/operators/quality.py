"""Data-quality rules and reconciliation.

Rules are counted with conditional aggregates (one pass per table), and
references to other tables are resolved with semi/anti joins against
pre-aggregated keys, so no rule sorts or collects raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions import flag_is_valid
from paysift.operators.enrich import UNIFIED_COLUMNS
from paysift.session import materialize


def duplicate_payment_ids(payments: DataFrame) -> DataFrame:
    """Payment ids on more than one row, with the number of distinct
    versions of the other five payment columns (received_at ignored)."""
    other = F.struct("src_account_id", "dest_account_id", "payment_reference", "amount", "timestamp")
    return (payments.where(F.col("payment_id").isNotNull())
            .groupBy("payment_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(other).alias("versions"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .where(F.col("rows") > 1))


def account_references(payments: DataFrame) -> DataFrame:
    """Per role and non-null account id: payments naming it and their amount."""
    roles = F.array(F.struct(F.lit("src").alias("role"), F.col("src_account_id").alias("account_id")),
                    F.struct(F.lit("dest").alias("role"), F.col("dest_account_id").alias("account_id")))
    return (payments.select("amount", F.explode(roles).alias("r")).select("r.*", "amount")
            .where(F.col("account_id").isNotNull())
            .groupBy("role", "account_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_sum")))


def unknown_account_references(payments: DataFrame, current_ids: DataFrame) -> DataFrame:
    """Referenced accounts absent from the current snapshot (aggregated
    before the anti join, so each account id crosses the network once)."""
    refs = account_references(payments)
    known = current_ids.select(F.col("account_id").alias("_known")).where(F.col("_known").isNotNull())
    return refs.join(known, refs["account_id"] == known["_known"], "left_anti")


def orphan_fraud_reports(reports: DataFrame, payments: DataFrame) -> DataFrame:
    """Reports whose payment_id equals no payment's id (null matches null)."""
    ids = payments.select(F.col("payment_id").alias("_pid"))
    return reports.join(ids, reports["payment_id"].eqNullSafe(ids["_pid"]), "left_anti") \
        .select("payment_id", "fraud_type", "fraud_reported_date", "received_at")


#: Groups in which the rows of two tables are compared.
COMPARED_GROUPS = 4096


def fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a row; a null counts as a value of its own column."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def fingerprint_parts(columns: list[str]) -> dict[str, Column]:
    """What to add up over rows, so that equal sums mean equal multisets of
    rows: their number and both halves of the hash, which can't overflow."""
    h = fingerprint(columns)
    return {"_rows": F.lit(1).cast("long"), "_high": F.shiftright(h, 32), "_low": h.bitwiseAND(F.lit(0xFFFFFFFF))}


def reconcile(left: DataFrame, right: DataFrame, columns: list[str] | None = None,
              names: tuple[str, str] = ("batch_only", "stream_only"), hashed: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between two tables, null-safe on all
    columns: ``side`` names the table holding the extra copies, ``surplus``
    how many.

    Rows are first added up as fingerprints, in groups; only the rows of groups
    whose sums differ are compared value by value, by a grouped sum of +1/-1
    marks.  So equal tables are read once and not shuffled.

    ``hashed`` names columns that both tables carry besides, each the fingerprint
    of some of the ``columns``.  It stands for these in the sums, so a table that
    is still being joined shuffles one number instead of them."""
    columns, hashed = columns or UNIFIED_COLUMNS, hashed or {}
    marked = (left.select(*columns, *hashed, F.lit(1).alias("_m"))
              .unionByName(right.select(*columns, *hashed, F.lit(-1).alias("_m"))))
    compared = [*hashed, *[c for c in columns if not any(c in covered for covered in hashed.values())]]
    group = F.pmod(fingerprint(compared), F.lit(COMPARED_GROUPS)).alias("_group")
    parts = fingerprint_parts(compared)
    sums = marked.groupBy(group).agg(*[F.sum(c * F.col("_m")).alias(name) for name, c in parts.items()])
    differing = materialize(sums.where(" OR ".join(f"{name} <> 0" for name in parts)).select("_group"), "differing_groups")
    if differing.isEmpty():
        marked = marked.limit(0)
    else:
        marked = marked.withColumn("_of", group).join(F.broadcast(differing), F.col("_of") == F.col("_group"), "left_semi")
    diff = marked.groupBy(*columns).agg(F.sum("_m").alias("_d")).where(F.col("_d") != 0)
    return diff.select(*columns, F.when(F.col("_d") > 0, F.lit(names[0])).otherwise(F.lit(names[1])).alias("side"),
                       F.abs("_d").cast("long").alias("surplus"))


def _rules(agg: DataFrame, rules: list[tuple[str, str, str, object]]) -> DataFrame:
    """Unpivot a one-row aggregate into (layer, rule, checked, failed) rows."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.lit(rule).alias("rule"),
                 col(checked).cast("long").alias("checked"), col(failed).cast("long").alias("failed"))
        for layer, rule, checked, failed in rules])).alias("r")).select("r.*")


def layer_validation(payments: DataFrame, snapshots: DataFrame, risk_rows: DataFrame, reports: DataFrame,
                     current_ids: DataFrame, unified: DataFrame | None) -> DataFrame:
    """The bronze, silver and gold rules with checked and failed counts
    (the gold rules only when ``unified`` is given)."""
    n = F.count(F.lit(1))
    ts = F.col("timestamp")
    known = current_ids.select(F.col("account_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    # Payments are counted by id and by account before anything is joined, so that no payment row is shuffled.
    ids_sent = payments.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(n.alias("_c"))
    repeated = ids_sent.select(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0))).scalar()
    roles = F.array(*[F.struct(F.col(f"{role}_account_id").alias("_id"), F.lit(role).alias("_role")) for role in ("src", "dest")])
    unknown = (payments.select(F.inline(roles)).where(F.col("_id").isNotNull())
               .groupBy("_id").agg(*[F.count_if(F.col("_role") == role).alias(role) for role in ("src", "dest")])
               .join(known, F.col("_id") == F.col("_k"), "left_anti")
               .agg(*[F.coalesce(F.sum(role), F.lit(0)).alias(f"{role}_unknown") for role in ("src", "dest")]))
    pay = payments.agg(n.alias("n"),
                       F.count_if(ts.isNull()).alias("ts_null"),
                       F.count_if(ts > F.col("received_at")).alias("ts_after"),
                       F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0)).alias("amount_bad"),
                       F.count_if(F.col("src_account_id") == F.col("dest_account_id")).alias("self")) \
        .withColumn("repeated", repeated).crossJoin(F.broadcast(unknown))
    risk = risk_rows.agg(n.alias("n"), F.count_if(~flag_is_valid("risk_flag")).alias("invalid"))
    acc_groups = (snapshots.where(F.col("account_id").isNotNull())
                  .groupBy("snapshot_date", "account_id").agg(F.count(F.lit(1)).alias("_c")))
    acc = snapshots.agg(n.alias("n"), F.count_if(F.col("opening_date").isNull()).alias("od_null")) \
        .withColumn("repeated", acc_groups.select(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))),
                                                             F.lit(0))).scalar())
    ids = payments.select(F.col("payment_id").alias("_pid")).distinct()
    orphans = reports.join(ids, reports["payment_id"].eqNullSafe(ids["_pid"]), "left_anti")
    rep = reports.agg(n.alias("n"), F.count_if(F.col("fraud_reported_date").isNull()).alias("date_null")) \
        .withColumn("orphan", orphans.select(F.count(F.lit(1))).scalar())
    parts = [
        _rules(pay, [("bronze", "ts_null", "n", "ts_null"),
                     ("bronze", "ts_after_arrival", "n", "ts_after"),
                     ("silver", "payment_id_repeated", "n", "repeated"),
                     ("silver", "amount_not_positive", "n", "amount_bad"),
                     ("silver", "self_payment", "n", "self"),
                     ("silver", "src_unknown", "n", "src_unknown"),
                     ("silver", "dest_unknown", "n", "dest_unknown")]),
        _rules(risk, [("silver", "risk_flag_invalid", "n", "invalid")]),
        _rules(acc, [("silver", "account_repeated", "n", "repeated"),
                     ("silver", "opening_date_null", "n", "od_null")]),
        _rules(rep, [("silver", "report_orphan", "n", "orphan"),
                     ("silver", "report_date_null", "n", "date_null")]),
    ]
    if unified is not None:
        parts.append(gold_rules(payments, unified))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_rules(accounts: DataFrame, risk: DataFrame, labels: DataFrame) -> DataFrame:
    """The silver tables have one row per key, and levels from 0 to 2."""
    def keys(table: DataFrame, key: str) -> DataFrame:
        groups = table.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        return groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n"),
                          F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("repeated"))

    level_bad = F.coalesce(~F.col("risk_flag").between(0, 2), F.lit(True))
    levels = risk.agg(F.count(F.lit(1)).alias("n"), F.count_if(level_bad).alias("bad"))
    return (_rules(keys(accounts, "account_id"), [("silver", "account_key_repeated", "n", "repeated")])
            .unionByName(_rules(keys(risk, "account_id"), [("silver", "risk_key_repeated", "n", "repeated")]))
            .unionByName(_rules(levels, [("silver", "risk_level_out_of_range", "n", "bad")]))
            .unionByName(_rules(keys(labels, "payment_id"), [("silver", "label_key_repeated", "n", "repeated")])))


def gold_rules(payments: DataFrame, unified: DataFrame) -> DataFrame:
    """gold_row_count (unified rows equal payment rows) and gold_flag_null."""
    n = F.count(F.lit(1))
    flags_null = F.col("src_risk_flag").isNull() | F.col("dest_risk_flag").isNull() | F.col("fraud_flag").isNull()
    gold = (unified.agg(n.alias("n"), F.count_if(flags_null).alias("flag_null"))
            .withColumn("payments", payments.select(F.count(F.lit(1))).scalar()))
    return _rules(gold, [("gold", "gold_row_count", "payments", F.abs(F.col("n") - F.col("payments"))),
                         ("gold", "gold_flag_null", "n", "flag_null")])
