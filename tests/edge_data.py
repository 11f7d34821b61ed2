"""Small hand-made feeds exercising the cleaning rules: an unknown account,
a self-payment with a negative amount, a null key, a repeated payment, a
last-row-wins account, an out-of-range flag, a tie between reports and a
report naming no payment.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift import schemas


def ts(text: str | None):
    if text is None or text == "":
        return None
    return dt.datetime.fromisoformat(text)


PAYMENTS = [
    ("E1", "A", "B", "r1", 10.00, "2024-01-10 09:00:00", "2024-01-10 09:01:00"),
    ("E2", "B", "Z", "r2", 20.50, "2024-01-11 09:00:00", "2024-01-11 09:01:00"),
    ("E3", "C", "C", "r3", -5.00, "2024-01-12 09:00:00", "2024-01-12 09:01:00"),
    ("E4", None, "A", "r4", 1.00, "2024-01-13 09:00:00", "2024-01-13 09:01:00"),
    ("E1", "A", "B", "r1", 10.00, "2024-01-10 09:00:00", "2024-01-14 10:00:00"),
    ("E5", "D", "A", None, 7.25, "2024-01-14 09:00:00", "2024-01-14 09:01:00"),
]

ACCOUNTS = [("A", "2022-01-01"), ("B", "2021-06-01"), ("C", "2018-01-01"), ("A", "2020-01-01"),
            ("C", None), (None, "2019-01-01"), ("D", "2023-03-03")]

RISK = [("A", "1"), ("A", "2"), ("A", "0"), ("B", "1.5"), ("B", "7"), ("C", None), ("D", "1.0")]

LABELS = [("E1", "account_takeover", "2024-02-15"), ("E1", "money_mule", "2024-03-01"),
          ("E2", None, "2024-02-20"), ("E3", "money_mule", None), ("E5", "money_mule", "2024-02-25"),
          ("E5", "account_takeover", "2024-02-25"), ("E9", "money_mule", "2024-02-01")]

# Expected unified values after the five payment columns, per payment row.
EXPECTED = [
    ("E1", "2020-01-01", "2021-06-01", 2, 0, True, "money_mule", "2024-03-01"),
    ("E1", "2020-01-01", "2021-06-01", 2, 0, True, "money_mule", "2024-03-01"),
    ("E2", "2021-06-01", None, 0, 0, True, None, "2024-02-20"),
    ("E3", None, None, 0, 0, True, "money_mule", None),
    ("E4", "2019-01-01", "2020-01-01", 0, 2, False, None, None),
    ("E5", "2023-03-03", "2020-01-01", 1, 2, True, "account_takeover", "2024-02-25"),
]


def payments(spark: SparkSession, rows=PAYMENTS) -> DataFrame:
    data = [(p, s, d, r, a, ts(t), ts(rc)) for p, s, d, r, a, t, rc in rows]
    return spark.createDataFrame(data, schemas.PAYMENTS)


def snapshots(spark: SparkSession, rows=ACCOUNTS, snapshot_date: str = "2024-01-31") -> DataFrame:
    day = dt.date.fromisoformat(snapshot_date)
    data = [(a, ts(o), day, i + 1) for i, (a, o) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ACCOUNT_SNAPSHOTS)


def risk(spark: SparkSession, rows=RISK, delivery_file: str = "external_risk_feed.csv") -> DataFrame:
    data = [(a, f, None, delivery_file, i + 1) for i, (a, f) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RISK_FLAGS)


def reports(spark: SparkSession, rows=LABELS, received: str = "2024-03-05 00:00:00") -> DataFrame:
    data = [(p, t, ts(d), ts(received)) for p, t, d in rows]
    return spark.createDataFrame(data, schemas.FRAUD_REPORTS)


def expected_tail(rows=EXPECTED):
    return [(p, ts(so), ts(do), sr, dr, f, t, ts(d)) for p, so, do, sr, dr, f, t, d in rows]


TAIL = ["payment_id", "src_opening_date", "dest_opening_date", "src_risk_flag", "dest_risk_flag",
        "fraud_flag", "fraud_type", "fraud_reported_date"]


def tail(df: DataFrame) -> list:
    return df.select(*[F.col(c) for c in TAIL]).collect()
