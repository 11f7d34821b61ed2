"""The daily gold refresh rewrites only the payment dates that changed."""

from __future__ import annotations

import os

from paysift.plans.layers import GOLD_COLUMNS, gold_rows, refresh_gold
from paysift.sources.tables import Feeds
from tests import edge_data as ed
from tests.conftest import as_multiset


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        part = os.path.basename(folder)
        if part.startswith("payment_date="):
            out[part] = sorted(n for n in names if n.endswith(".parquet"))
    return out


def test_only_changed_dates_are_rewritten(spark, tmp_path):
    before = Feeds(ed.payments(spark), ed.snapshots(spark), ed.risk(spark),
                   ed.reports(spark, [r for r in ed.LABELS if r[0] != "E2"]))
    # A late report for E2 (paid 2024-01-11) is the only change.
    after = Feeds(before.payments, before.account_snapshots, before.risk_flags, ed.reports(spark))
    gold = str(tmp_path / "gold")
    refresh_gold(spark, gold, None, before)
    files_before = _files(gold)
    dates = [r["payment_date"].isoformat() for r in refresh_gold(spark, gold, before, after).collect()]
    assert dates == ["2024-01-11"]
    files_after = _files(gold)
    for part, names in files_before.items():
        if part != "payment_date=2024-01-11":
            assert files_after[part] == names
    assert files_after["payment_date=2024-01-11"] != files_before["payment_date=2024-01-11"]
    rebuilt = gold_rows(after).select(*GOLD_COLUMNS).collect()
    assert as_multiset(spark.read.parquet(gold).select(*GOLD_COLUMNS).collect()) == as_multiset(rebuilt)


def test_new_payments_accounts_and_labels_give_the_rebuilt_table(spark, tmp_path):
    before = Feeds(ed.payments(spark, ed.PAYMENTS[:4]), ed.snapshots(spark, ed.ACCOUNTS[:3]), ed.risk(spark, ed.RISK[:1]), ed.reports(spark, ed.LABELS[:3]))
    after = Feeds(ed.payments(spark), ed.snapshots(spark), ed.risk(spark), ed.reports(spark))
    gold = str(tmp_path / "gold")
    refresh_gold(spark, gold, None, before)
    refresh_gold(spark, gold, before, after)
    rebuilt = gold_rows(after).select(*GOLD_COLUMNS).collect()
    assert as_multiset(spark.read.parquet(gold).select(*GOLD_COLUMNS).collect()) == as_multiset(rebuilt)


def test_dates_without_new_payments_are_revised_in_place(spark, tmp_path, monkeypatch):
    from paysift.plans import layers
    state = Feeds(ed.payments(spark), ed.snapshots(spark), ed.risk(spark), ed.reports(spark, ed.LABELS[:2]))
    gold = str(tmp_path / "gold")
    refresh_gold(spark, gold, None, state)
    monkeypatch.setattr(layers, "gold_rows", None)  # joining all payments again would fail
    after = Feeds(state.payments, state.account_snapshots, state.risk_flags, ed.reports(spark))
    assert {str(r[0]) for r in refresh_gold(spark, gold, state, after).collect()} == {"2024-01-11", "2024-01-12", "2024-01-14"}


def test_no_change_rewrites_nothing(spark, tmp_path):
    state = Feeds(ed.payments(spark), ed.snapshots(spark), ed.risk(spark), ed.reports(spark))
    gold = str(tmp_path / "gold")
    refresh_gold(spark, gold, None, state)
    files_before = _files(gold)
    assert refresh_gold(spark, gold, state, state).count() == 0
    assert _files(gold) == files_before


def test_gold_rules_catch_lost_rows_and_null_flags(spark):
    from paysift.operators.quality import gold_rules
    from paysift.plans.core import build_unified
    feeds = Feeds(ed.payments(spark), ed.snapshots(spark), ed.risk(spark), ed.reports(spark))
    good = {r["rule"]: r["failed"] for r in gold_rules(feeds.payments, build_unified(feeds)).collect()}
    assert good == {"gold_row_count": 0, "gold_flag_null": 0}
    # Made-up damage: one row lost and one flag nulled.
    from pyspark.sql import functions as F
    damaged = (build_unified(feeds).where(F.col("payment_id") != "E4")
               .withColumn("fraud_flag", F.when(F.col("payment_id") == "E2", F.lit(None)).otherwise(F.col("fraud_flag"))))
    bad = {r["rule"]: r["failed"] for r in gold_rules(feeds.payments, damaged).collect()}
    assert bad == {"gold_row_count": 1, "gold_flag_null": 1}


def test_layers_refuse_to_write_gold_when_a_rule_fails(spark, tmp_path, monkeypatch):
    import pytest
    from paysift.operators import quality
    from paysift.plans import layers
    root = tmp_path / "feeds"
    ed.payments(spark).write.parquet(str(root / "payments.parquet"))
    ed.snapshots(spark).write.parquet(str(root / "account_snapshots.parquet"))
    ed.risk(spark).write.parquet(str(root / "risk_flags.parquet"))
    ed.reports(spark).write.parquet(str(root / "fraud_reports.parquet"))
    real = quality.gold_rules

    def failing(payments, unified):
        return real(payments.unionByName(payments), unified)  # made-up mismatch in row counts
    monkeypatch.setattr(quality, "gold_rules", failing)
    with pytest.raises(layers.LayerCheckFailed):
        layers.build_layers(spark, str(root), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "gold").exists()
