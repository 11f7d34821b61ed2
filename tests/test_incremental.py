"""The incremental job over a scripted sequence of deliveries.

After every step the refreshed table must equal the batch result over
everything delivered so far; late labels, flags and snapshots revise
payments that arrived earlier, and a restart adds nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysift import schemas
from paysift.plans.core import build_unified
from paysift.sources.tables import Feeds
from paysift.streaming import feeds as fs
from paysift.streaming.incremental import IncrementalConsolidation
from tests import edge_data as ed
from tests.conftest import as_multiset


class Deliveries:
    def __init__(self, spark, job):
        self.spark, self.job = spark, job
        self.frames = {"payments": [], "account_snapshots": [], "risk_flags": [], "fraud_reports": []}

    def land(self, feed, df):
        df.write.mode("append").parquet(self.job.landing(feed))
        self.frames[feed].append(df)

    def batch(self):
        def union(name):
            dfs = self.frames[name]
            if not dfs:
                return None
            out = dfs[0]
            for d in dfs[1:]:
                out = out.unionByName(d)
            return out
        snaps = union("account_snapshots")
        return Feeds(union("payments"), snaps, union("risk_flags"), union("fraud_reports"))


def _rows(df):
    return {r["payment_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    state = str(tmp_path_factory.mktemp("incremental"))
    return spark, state


def test_stream_steps(run):
    spark, state = run
    job = IncrementalConsolidation(spark, state)
    d = Deliveries(spark, job)

    def step():
        job.run_once()
        got = job.result()
        expected = build_unified(d.batch())
        assert as_multiset(got.collect()) == as_multiset(expected.collect())
        return got

    # 1: payments only -> defaults.
    d.land("payments", ed.payments(spark))
    got = step()
    assert got.count() == 6 and got.where(F.col("fraud_flag") | (F.col("src_risk_flag") > 0)).count() == 0
    # 2: a snapshot -> opening dates appear on earlier payments.
    d.land("account_snapshots", ed.snapshots(spark))
    assert _rows(step())["E5"]["src_opening_date"] == dt.datetime(2023, 3, 3)
    # 3: duplicate keys in one delivery are reduced.
    d.land("risk_flags", ed.risk(spark, [("A", "1"), ("A", "2")], "risk_feed_batch_20240201.csv"))
    got = step()
    assert got.count() == 6 and _rows(got)["E1"]["src_risk_flag"] == 2
    # 4: a later lower flag never lowers the state.
    d.land("risk_flags", ed.risk(spark, [("A", "0"), ("D", "1")], "risk_feed_batch_20240208.csv"))
    rows = _rows(step())
    assert rows["E1"]["src_risk_flag"] == 2 and rows["E5"]["src_risk_flag"] == 1
    # 5: a late label revises both copies of E1.
    d.land("fraud_reports", ed.reports(spark, [("E1", "money_mule", "2024-03-01")]))
    got = step()
    assert got.where((F.col("payment_id") == "E1") & F.col("fraud_flag")).count() == 2
    # 6: an older report does not replace the latest.
    d.land("fraud_reports", ed.reports(spark, [("E1", "account_takeover", "2024-02-15")]))
    assert _rows(step())["E1"]["fraud_type"] == "money_mule"
    # 7: a label before its payment applies when the payment arrives.
    d.land("fraud_reports", ed.reports(spark, [("E9", "money_mule", "2024-02-01")]))
    step()
    d.land("payments", ed.payments(spark, [("E9", "A", "B", "r9", 3.0, "2024-01-20 10:00:00",
                                            "2024-03-06 10:00:00")]))
    assert _rows(step())["E9"]["fraud_flag"] is True
    # 8: a new snapshot replaces the old one whole; B disappears.
    d.frames["account_snapshots"].clear()
    d.land("account_snapshots", ed.snapshots(spark, [a for a in ed.ACCOUNTS if a[0] != "B"], "2024-02-29"))
    assert _rows(step())["E2"]["src_opening_date"] is None
    # 9: an empty label delivery changes nothing.
    before = as_multiset(job.result().collect())
    d.land("fraud_reports", ed.reports(spark, []))
    step()
    assert as_multiset(job.result().collect()) == before
    # 10: restart from the checkpoints: no extra rows, no changes.
    again = IncrementalConsolidation(spark, state)
    report = again.run_once()
    assert sum(report.rows.values()) == 0
    assert as_multiset(again.result().collect()) == before


def test_nothing_written_before_first_payment(spark, tmp_path):
    job = IncrementalConsolidation(spark, str(tmp_path))
    job.landing("fraud_reports")
    ed.reports(spark).write.parquet(job.landing("fraud_reports"))
    report = job.run_once()
    assert report.refreshed is False and job.result().count() == 0


def test_snapshot_over_two_triggers_keeps_all_accounts(spark, tmp_path):
    job = IncrementalConsolidation(spark, str(tmp_path))
    ed.payments(spark).write.parquet(job.landing("payments"))
    whole = ed.snapshots(spark)
    for part in ("line_no <= 3", "line_no > 3"):
        whole.where(part).write.mode("append").parquet(job.landing("account_snapshots"))
        job.run_once()
    expected = build_unified(Feeds(ed.payments(spark), whole, None, None))
    assert as_multiset(job.result().collect()) == as_multiset(expected.collect())


def test_unreadable_log_stops_the_refresh(spark, tmp_path):
    job = IncrementalConsolidation(spark, str(tmp_path))
    ed.payments(spark).write.parquet(job.landing("payments"))
    job.run_once()
    before = job.result().count()
    broken = tmp_path / "reports_log" / "batch_id=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("not a Parquet file, made up for the test")
    with pytest.raises(Exception):
        job.refresh()
    assert job.result().count() == before


def test_ingest_takes_no_state_from_after_a_payment_arrived(spark, tmp_path):
    from paysift import schemas
    from paysift.streaming import feeds, microbatch
    landed = {"payments": ed.payments(spark), "accounts": ed.snapshots(spark, snapshot_date="2024-01-11"),
              "risk": ed.risk(spark, delivery_file="risk_feed_batch_20240112.csv")}
    for name, df in landed.items():
        df.write.parquet(f"{tmp_path}/landing/{name}")

    def stream(name, schema):
        return feeds.feed_stream(spark, f"{tmp_path}/landing/{name}", schema)

    accounts, risk, out = (f"{tmp_path}/{name}" for name in ("accounts", "risk", "out"))
    feeds.snapshot_versions(stream("accounts", schemas.ACCOUNT_SNAPSHOTS), accounts, f"{tmp_path}/c1").awaitTermination()
    feeds.append_log(stream("risk", schemas.RISK_FLAGS), risk, f"{tmp_path}/c2").awaitTermination()
    microbatch.ingest_payments(stream("payments", schemas.PAYMENTS), out, f"{tmp_path}/c3", accounts, risk,
                               available_now=True).awaitTermination()
    rows = {(r["payment_id"], r["received_at"].day): r for r in spark.read.parquet(f"{out}/provisional").collect()}
    assert len(rows) == 6 and all(r["provisional"] for r in rows.values())
    assert rows["E1", 10]["src_opening_date"] is None and rows["E1", 10]["src_risk_flag"] == 0
    assert rows["E1", 14]["src_opening_date"] == dt.datetime(2020, 1, 1) and rows["E1", 14]["src_risk_flag"] == 2


def test_a_risk_delivery_rewrites_only_dates_of_its_accounts(spark, tmp_path):
    job = IncrementalConsolidation(spark, str(tmp_path))
    parts = {"payments": ed.payments(spark), "account_snapshots": ed.snapshots(spark),
             "risk_flags": ed.risk(spark, [("A", "0"), ("B", "1")], "risk_feed_batch_20240201.csv")}
    for feed, df in parts.items():
        df.write.parquet(job.landing(feed))
    job.run_once()

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "unified").glob("*/*.parquet")}

    before = files()
    # B's level doesn't rise, C's does; C takes part in one payment, of 12 January.
    late = ed.risk(spark, [("B", "0"), ("C", "2")], "risk_feed_batch_20240208.csv")
    late.write.mode("append").parquet(job.landing("risk_flags"))
    job.run_once(("risk_flags",))
    assert {p.parent.name for p, _ in before.items() ^ files().items()} == {"payment_date=2024-01-12"}
    assert [tuple(r) for r in job.account_changes().collect()] == [(dt.date(2024, 1, 12), 1, 1, 1)]
    # The next snapshot lacks D, which paid on 14 January.
    ed.snapshots(spark, ed.ACCOUNTS[:-1], "2024-02-29").write.mode("append").parquet(job.landing("account_snapshots"))
    before = files()
    job.run_once(("account_snapshots",))
    assert {p.parent.name for p, _ in before.items() ^ files().items()} == {"payment_date=2024-01-14"}
    expected = build_unified(Feeds(parts["payments"], ed.snapshots(spark, ed.ACCOUNTS[:-1], "2024-02-29"),
                                   parts["risk_flags"].unionByName(late), None))
    assert as_multiset(job.result().collect()) == as_multiset(expected.collect())


def test_a_stopped_refresh_is_built_anew_from_the_logs(spark, tmp_path):
    job = IncrementalConsolidation(spark, str(tmp_path))
    ed.payments(spark).write.parquet(job.landing("payments"))
    job.run_once()
    late = ed.payments(spark, [("E9", "A", "B", "r9", 3.0, "2024-01-12 10:00:00", "2024-03-06 10:00:00")])
    late.write.mode("append").parquet(job.landing("payments"))
    marker = {p: p.read_bytes() for p in (tmp_path / "_refresh").iterdir()}
    job.run_once()
    # The state of a refresh that wrote the table and stopped before it was recorded.
    for path in (tmp_path / "_refresh").iterdir():
        path.unlink()
    for path, content in marker.items():
        path.write_bytes(content)
    job.refresh()
    expected = build_unified(Feeds(ed.payments(spark).unionByName(late), None, None, None))
    assert as_multiset(job.result().collect()) == as_multiset(expected.collect())


def test_a_late_delivery_revises_rows_without_joining_the_whole_state(spark, tmp_path, monkeypatch):
    job = IncrementalConsolidation(spark, str(tmp_path))
    ed.payments(spark).write.parquet(job.landing("payments"))
    ed.snapshots(spark).write.parquet(job.landing("account_snapshots"))
    job.run_once()
    flags, reports = ed.risk(spark, [("C", "2")], "risk_feed_batch_20240208.csv"), ed.reports(spark, [("E1", "money_mule", "2024-03-01")])
    flags.write.mode("append").parquet(job.landing("risk_flags"))
    reports.write.mode("append").parquet(job.landing("fraud_reports"))
    monkeypatch.setattr(job, "current", lambda payments=None: pytest.fail("earlier payments were joined anew"))
    job.run_once()
    expected = build_unified(Feeds(ed.payments(spark), ed.snapshots(spark), flags, reports))
    assert as_multiset(job.result().collect()) == as_multiset(expected.collect())


def test_logs_are_stored_compactly(spark, tmp_path):
    landing, log = str(tmp_path / "landing"), tmp_path / "log"
    ed.payments(spark).write.parquet(landing)
    fs.append_log(fs.feed_stream(spark, landing, schemas.PAYMENTS), str(log), str(tmp_path / "checkpoint")).awaitTermination()
    files = list(log.rglob("*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files)
