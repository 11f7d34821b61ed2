"""The incremental job over CSV deliveries, on small files made up for the tests."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from paysift.streaming.csvdeliveries import CsvDeliveries, numbered_lines
from tests.conftest import as_multiset

CONTRACT = [("payments", "payment_transactions.csv", ["payment_id", "src_account_id", "dest_account_id", "payment_reference", "amount", "timestamp"]),
            ("accounts", "account_details.csv", ["account_id", "opening_date"]),
            ("risk", "external_risk_feed.csv|risk_feed_batch_*.csv", ["account_id", "risk_flag"]),
            ("labels", "historical_fraud_cases.csv", ["payment_id", "fraud_type", "fraud_reported_date"])]
PAYMENTS = "payment_id,src_account_id,dest_account_id,payment_reference,amount,timestamp\n"

DROPS = {
    "drop_1": {
        "payment_transactions.csv": PAYMENTS + 'P1,A,B,"a, ""b""",1.5,2024-01-01 10:00:00\nP2,A,C,,x,2024-01-01 10:00:00\n\nP3,B,C,r,2,2024-01-02 10:00:00\nP3,B\n',
        "account_details.csv": "account_id,opening_date\r\nA,2020-01-01\r\nB,2020-01-02\r\nA,2021-01-01\r\n",
        "external_risk_feed.csv": "account_id,risk_flag\nA,1\nB,2\n",
        "risk_feed_batch_20240101.csv": "risk_flag,account_id\n1.0,B\n",
        "historical_fraud_cases.csv": "payment_id,fraud_type,fraud_reported_date\nP1,takeover,2024-02-01\nP4,mule,2024-02-01\n",
        "readme.txt": "not a feed\n"},
    "drop_2": {
        "payment_transactions.csv": "timestamp,amount,payment_reference,dest_account_id,src_account_id,payment_id\n2024-01-03 10:00:00,3,NA,A,,P4\n",
        "account_details.csv": "account_id,open_date\nC,2022-01-01\n",
        "external_risk_feed.csv": "account_id,risk_flag\nC,2\nA,0\n",
        "historical_fraud_cases.csv": "payment_id,fraud_type,fraud_reported_date\nP1,mule,2024-03-01\n"},
    "drop_3": {
        "payment_transactions.csv": PAYMENTS.replace("amount", "sum") + "P5,A,B,,1,2024-01-01 10:00:00\n",
        "account_details.csv": "account_id,opening_date\nB,2023-01-01\n"},
}


def _day(text):
    return dt.datetime.fromisoformat(text)


EXPECTED = [
    ("P1", "A", "B", 'a, "b"', 1.5, _day("2024-01-01T10:00"), None, _day("2023-01-01"), 0, 1, True, "mule", _day("2024-03-01")),
    ("P3", "B", "C", "r", 2.0, _day("2024-01-02T10:00"), _day("2023-01-01"), None, 1, 2, False, None, None),
    ("P4", None, "A", None, 3.0, _day("2024-01-03T10:00"), None, None, 0, 0, True, "mule", _day("2024-02-01")),
]


@pytest.fixture()
def job(spark, tmp_path):
    rows = [(feed, pattern, c, i + 1, "string", True) for feed, pattern, columns in CONTRACT for i, c in enumerate(columns)]
    contract = spark.createDataFrame(rows, "feed string, file_pattern string, column_name string, ordinal int, data_type string, required boolean")
    return lambda **options: CsvDeliveries(spark, str(tmp_path), contract, **options)


def _deliver(job, drop, part=""):
    for name, text in DROPS[drop].items():
        path = f"{job.landing}/{drop}/{name}{part}"
        pathlib.Path(path).parent.mkdir(parents=True, exist_ok=True)
        pathlib.Path(path).write_bytes(text.encode())


def test_drops_one_by_one_with_restarts(job):
    assert not job().run_once()
    assert job().result().collect() == []
    for drop in ("drop_1", "drop_2", "drop_3"):
        _deliver(job(), drop)
        assert job().run_once()
        assert job().run_once()
    assert as_multiset(job().result().collect()) == as_multiset(EXPECTED)
    assert sorted((r["line_no"], *r["reasons"]) for r in job().rejected().collect()) == [
        (2, "schema"), (3, "bad_amount"), (6, "bad_timestamp", "field_count")]
    lacking = {(r["drop"], r["file_name"]): r["missing"] for r in job().files().where(F.size("missing") > 0).collect()}
    assert lacking == {("drop_2", "account_details.csv"): ["opening_date"], ("drop_3", "payment_transactions.csv"): ["amount"]}


def test_all_drops_at_once_in_small_triggers_and_again(job):
    """Files arrive as folders with a part file; the second delivery of a drop brings another part."""
    for drop in ("drop_3", "drop_1", "drop_2"):
        _deliver(job(), drop, part="/part-0.csv")
    assert job(max_files=4).run_once()
    assert as_multiset(job().result().collect()) == as_multiset(EXPECTED)
    _deliver(job(), "drop_1", part="/part-1.csv")
    assert job().run_once()
    assert as_multiset(job().result().collect()) == as_multiset(EXPECTED)


def test_line_numbers_of_a_file_in_many_stretches(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"{i + 1}\n" for i in range(3000)))
    (tmp_path / "b.txt").write_text("1\n2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = spark.read.text(str(tmp_path)).select(
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"), "value")
        found = numbered_lines(lines).select("value", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 3002 and all(int(r["value"]) == r["line_no"] for r in found)
