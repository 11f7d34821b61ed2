"""Column expressions: flag repair, CSV fields, strict parsing, ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paysift.functions import (
    flag_is_valid, flag_level, ntz_micros, pick_latest_report, plain_decimal,
    strict_date, strict_timestamp,
)


def test_flag_repair_keeps_every_row(spark):
    raw = ["0", "1", "2", " 2", "1 ", "1.0", "2.0", "0.0", None, "", "7", "-1", "1.5", "high", "N/A",
           "1d", "0x1p0", "NaN", "+1", "1e0"]
    df = spark.createDataFrame([(r,) for r in raw], "f string")
    got = {r["f"]: (r["lvl"], r["ok"]) for r in df.select("f", flag_level("f").alias("lvl"),
                                                           flag_is_valid("f").alias("ok")).collect()}
    assert len(got) == len(raw)
    for text in ["0", "1", "2", " 2", "1 ", "1.0", "2.0", "0.0", "+1", "1e0"]:
        assert got[text][1] is True
        assert got[text][0] == int(float(text))
    for text in [None, "", "7", "-1", "1.5", "high", "N/A", "1d", "0x1p0", "NaN"]:
        assert got[text] == (0, False)


def test_strict_time_and_decimal_parsing(spark):
    texts = ["2024-11-30 10:00:00", "2024-11-31 10:00:00", "not-a-date", "2024-1-3 10:00:00",
             "2024-11-30T10:00:00", "15/11/2024 10:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 11, 30, 10), None, None, None, None, None, None]
    dates = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-02-29 00:00:00",)], "t string")
    assert [r[0] for r in dates.select(strict_date("t")).collect()] == [dt.datetime(2024, 2, 29), None, None]
    amounts = spark.createDataFrame([("-12.5",), ("12,50",), ("abc",), ("1e3",), ("7",)], "t string")
    assert [r[0] for r in amounts.select(plain_decimal("t")).collect()] == [-12.5, None, None, None, 7.0]


def test_ntz_micros_is_zone_free(spark):
    ts = [dt.datetime(1970, 1, 1), dt.datetime(2024, 3, 31, 2, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(t.isoformat(sep=" "),) for t in ts], "t string") \
        .select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(ntz_micros("t")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(t - epoch) // dt.timedelta(microseconds=1) for t in ts]


def test_latest_report_ordering(spark):
    rows = [("P", "b", "2024-02-01"), ("P", "a", "2024-02-01"), ("P", None, "2024-02-01"),
            ("P", "z", None), ("Q", None, "2024-01-01"), ("Q", "c", None), ("R", None, None)]
    df = (spark.createDataFrame(rows, "payment_id string, fraud_type string, d string")
          .withColumn("fraud_reported_date", F.col("d").cast("timestamp_ntz")))
    got = {r[0]: (r[1]["fraud_type"], r[1]["fraud_reported_date"])
           for r in df.groupBy("payment_id").agg(pick_latest_report()).collect()}
    assert got == {"P": ("a", dt.datetime(2024, 2, 1)), "Q": (None, dt.datetime(2024, 1, 1)), "R": (None, None)}
