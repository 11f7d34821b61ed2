"""The unified table on hand-made feeds that trigger every cleaning rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysift.operators import enrich, quality, reduce
from paysift.plans.core import build_unified
from paysift.sources.tables import Feeds
from tests import edge_data as ed
from tests.conftest import as_multiset


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(ed.payments(spark), ed.snapshots(spark), ed.risk(spark), ed.reports(spark))


def test_unified_matches_expected_rows(feeds):
    got = build_unified(feeds)
    assert got.columns == enrich.UNIFIED_COLUMNS
    assert as_multiset(ed.tail(got)) == as_multiset(ed.expected_tail())


def test_row_count_and_flags_never_null(feeds):
    got = build_unified(feeds)
    assert got.count() == feeds.payments.count()
    assert got.where(F.col("src_risk_flag").isNull() | F.col("dest_risk_flag").isNull()
                     | F.col("fraud_flag").isNull()).count() == 0


def test_labels_as_of_is_inclusive_and_drops_null_dates(spark, feeds):
    labels = reduce.labels_latest(feeds.fraud_reports, as_of=dt.datetime(2024, 2, 20))
    got = {r["payment_id"]: (r["fraud_type"], r["fraud_reported_date"]) for r in labels.collect()}
    assert got == {"E1": ("account_takeover", dt.datetime(2024, 2, 15)), "E2": (None, dt.datetime(2024, 2, 20)),
                   "E9": ("money_mule", dt.datetime(2024, 2, 1))}


def test_missing_feeds_take_defaults(spark, feeds):
    got = build_unified(Feeds(feeds.payments))
    rows = got.collect()
    assert len(rows) == 6
    assert all(r["src_opening_date"] is None and r["src_risk_flag"] == 0 and r["fraud_flag"] is False
               for r in rows)
    empty = build_unified(Feeds(feeds.payments.limit(0)))
    assert empty.columns == enrich.UNIFIED_COLUMNS and empty.count() == 0


def test_result_independent_of_partitioning(spark, feeds):
    spread = Feeds(feeds.payments.repartition(5), feeds.account_snapshots.repartition(3),
                   feeds.risk_flags.repartition(4), feeds.fraud_reports.repartition(2))
    assert as_multiset(build_unified(spread).collect()) == as_multiset(build_unified(feeds).collect())


def test_refuses_to_run_without_all_feeds(spark, tmp_path):
    from paysift.sources.tables import read_feeds
    ed.payments(spark).write.parquet(str(tmp_path / "payments.parquet"))
    with pytest.raises(ValueError, match="account_snapshots"):
        read_feeds(spark, str(tmp_path))


def test_silver_rules_count_repeated_keys_and_unknown_levels(spark):
    accounts = spark.createDataFrame([("A",), ("A",), (None,)], "account_id string")
    risk = spark.createDataFrame([("A", 2), ("B", 3), ("C", None)], "account_id string, risk_flag int")
    labels = spark.createDataFrame([], "payment_id string")
    found = {r["rule"]: (r["checked"], r["failed"]) for r in quality.silver_rules(accounts, risk, labels).collect()}
    assert found == {"account_key_repeated": (3, 2), "risk_key_repeated": (3, 0), "risk_level_out_of_range": (3, 2),
                     "label_key_repeated": (0, 0)}
