"""Approximate reports within their stated error, the classifier's quality,
the CSV export round trip and the plan shape of the unified table."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from paysift.operators import metrics
from paysift.plans import core, export, reports
from paysift.sources.tables import read_table
from tests import edge_data as ed


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_accounts_within_five_percent(spark, root):
    payments = read_table(spark, root, "payments")
    approx = {r["payment_date"]: r for r in metrics.daily_distinct_accounts_approx(payments).collect()}
    exact = (payments.groupBy(F.to_date("timestamp").alias("d"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("src_account_id").alias("s"),
                  F.count_distinct("dest_account_id").alias("r")).collect())
    for e in exact:
        a = approx[e["d"]]
        assert a["rows"] == e["rows"]
        assert abs(a["senders"] - e["s"]) <= 0.05 * e["s"]
        assert abs(a["receivers"] - e["r"]) <= 0.05 * e["r"]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * n
    return got in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_quantiles_within_one_percent_rank(spark, root):
    unified = core.unified_frame(spark, root)
    rows = unified.select("fraud_flag", "amount").collect()
    for r in reports.amount_quantiles_by_fraud(spark, root).collect():
        values = [x["amount"] for x in rows if x["fraud_flag"] == r["fraud_flag"] and x["amount"] is not None]
        assert r["n"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[name])
    lags = metrics.label_lag_days(unified).select("fraud_type", "lag_days").collect()
    for r in reports.label_lag_quantiles(spark, root).collect():
        values = [x["lag_days"] for x in lags if x["fraud_type"] == r["fraud_type"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, 0.5, r["p50"]) and _rank_ok(values, 0.9, r["p90"])


def test_export_reads_back_to_the_unified_rows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else \
        os.path.join(data_dir, "sf0.001")
    records = export.unified_csv_export(spark, root, output=str(tmp_path / "export"))
    lines = [r["line"] for r in records.collect()]
    header = [ln for ln in lines if ln.startswith("payment_id,")]
    assert len(header) == 1
    body = list(lines)
    body.remove(header[0])
    parsed = [next(csv.reader(io.StringIO(ln))) for ln in body]
    unified = core.unified_frame(spark, root).collect()
    assert len(parsed) == len(unified)

    def text(row):
        out = []
        for c in export.UNIFIED_COLUMNS:
            v = row[c]
            if v is None:
                out.append("")
            elif c in export.DATE_COLUMNS and v.time() == dt.time():
                out.append(v.strftime("%Y-%m-%d"))
            elif isinstance(v, bool):
                out.append("True" if v else "False")
            elif c == "amount":
                out.append(v)
            elif c == "timestamp" or c in export.DATE_COLUMNS:
                s = v.strftime("%Y-%m-%d %H:%M:%S")
                out.append(s + (f".{v.microsecond:06d}".rstrip("0") if v.microsecond else ""))
            else:
                out.append(str(v))
        return out

    expected = sorted((tuple(str(x) for x in text(r)) for r in unified))
    got = sorted(tuple(str(float(x)) if i == 4 and x != "" else x for i, x in enumerate(p)) for p in parsed)
    assert got == expected
    written = [f for f in os.listdir(tmp_path / "export") if f.startswith("part-")]
    assert written, "the export folder holds the written part files"


def test_unified_plan_shape(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = core.unified_frame(spark, root)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "payments" in line]
    assert scan and all("received_at" not in line for line in scan)


def test_ordered_export_reads_in_arrival_order(spark, data_dir, tmp_path):
    from paysift.plans.core import unified_frame
    root = os.path.join(data_dir, "sf0.001")
    unified = unified_frame(spark, root, keep=["received_at"])
    path = str(tmp_path / "ordered")
    assert export.write_export(unified, path, order_by=["received_at", "payment_id"])
    content = ""
    for name in sorted(f for f in os.listdir(path) if f.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8", newline="") as handle:
            content += handle.read()
    records = list(csv.reader(io.StringIO(content)))
    assert records[0][0] == "payment_id"
    expected = [r["payment_id"] or "" for r in unified.orderBy(
        F.col("received_at").asc_nulls_last(), F.col("payment_id").asc_nulls_last()).collect()]
    assert [r[0] for r in records[1:]] == expected


def test_preview_enriches_only_the_payments_it_shows(spark, tmp_path, monkeypatch):
    frames = {"payments": ed.payments(spark), "account_snapshots": ed.snapshots(spark), "risk_flags": ed.risk(spark),
              "fraud_reports": ed.reports(spark)}
    for name, df in frames.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    enriched, build = [], reports.build_unified
    monkeypatch.setattr(reports, "build_unified", lambda feeds, **options: enriched.append(feeds.payments.count()) or build(feeds, **options))
    rows = reports.unified_preview(spark, str(tmp_path)).collect()
    assert enriched == [5] and frames["payments"].count() == 6
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]


def test_validation_shuffles_no_payment_rows(spark):
    from paysift.operators.quality import layer_validation
    rules = layer_validation(ed.payments(spark), ed.snapshots(spark), ed.risk(spark), ed.reports(spark),
                             spark.createDataFrame([("A",)], "account_id STRING"), None)
    failed = {r["rule"]: r["failed"] for r in rules.collect()}
    paid = ed.payments(spark).collect()
    for role in ("src", "dest"):
        assert failed[f"{role}_unknown"] == sum(r[f"{role}_account_id"] not in (None, "A") for r in paid)
    shuffled = [line for line in rules._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert not shuffled
