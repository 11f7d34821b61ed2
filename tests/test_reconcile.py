"""Tables compared by fingerprints, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from paysift.operators.quality import fingerprint, reconcile
from paysift.plans.layers import compared_by_date

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), None]
SCHEMA = "payment_date date, a string, b string, x double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dates_are_compared_without_grouping_by_row(spark):
    old = [(DAYS[0], "a", None, 1.0), (DAYS[1], "a", "b", 0.0), (DAYS[2], "a", "b", 1.0), (DAYS[2], "a", "b", 1.0), (DAYS[3], "c", None, None)]
    new = [(DAYS[0], None, "a", 1.0), (DAYS[1], "a", "b", -0.0), (DAYS[2], "a", "b", 1.0), (DAYS[2], "c", "b", 1.0), (DAYS[3], "c", None, None), (DAYS[3], "c", None, None)]
    found = compared_by_date(_rows(spark, old), _rows(spark, new), ["payment_date", "a", "b", "x"])
    assert {tuple(r) for r in found.collect()} == {(DAYS[0], 1, 1), (DAYS[2], 2, 2), (DAYS[3], 1, 2)}
    assert _plan(found).count("Aggregate [payment_date") == 1


def test_reconcile_lists_surplus_rows_only(spark):
    same = [(DAYS[0], "a", None, math.nan), (DAYS[1], "a", "b", 0.0)] * 2
    found = reconcile(_rows(spark, same + [(None, "x", None, 1.0)] * 3), _rows(spark, same + [(None, None, "x", 1.0)]), ["payment_date", "a", "b", "x"])
    assert {(r["a"], r["b"], r["side"], r["surplus"]) for r in found.collect()} == {("x", None, "batch_only", 3), (None, "x", "stream_only", 1)}


def test_equal_tables_are_not_compared_row_by_row(spark):
    rows = _rows(spark, [(DAYS[0], "a", None, 1.0), (DAYS[1], "a", "b", 2.0)])
    found = reconcile(rows, rows, ["payment_date", "a", "b", "x"])
    assert found.count() == 0
    assert "Join" not in _plan(found)


def test_a_hash_stands_for_columns_but_rows_are_listed_whole(spark):
    columns = ["payment_date", "a", "b", "x"]
    old = [(DAYS[0], "a", None, 1.0), (DAYS[1], "c", "d", 2.0), (DAYS[1], "c", "d", 2.0)]
    new = [(DAYS[0], None, "a", 1.0), (DAYS[1], "c", "d", 2.0), (DAYS[1], "c", "d", 3.0)]
    sides = [_rows(spark, rows).withColumn("own", fingerprint(["a", "b"])) for rows in (old, new)]
    found = reconcile(*sides, columns, hashed={"own": ["a", "b"]})
    assert {tuple(r) for r in found.collect()} == {(*old[0], "batch_only", 1), (*new[0], "stream_only", 1),
                                                   (*old[1], "batch_only", 1), (*new[2], "stream_only", 1)}
    assert reconcile(sides[0], sides[0], columns, hashed={"own": ["a", "b"]}).count() == 0
