"""Records of large CSV files, found by many tasks, against Python's own CSV reader (all values made up)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest

from paysift.functions.times import delivered_time


@pytest.fixture()
def small_splits(spark):
    """Files are cut into stretches of a few hundred bytes."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "400")
    yield
    spark.conf.set(name, before)


def _text(rng):
    pieces = ["a", "b,", '"', "\n", "\n\n", "\r\n", " ", "é", "x" * 30, "y" * rng.choice([1, 900]), '",\n"']
    return "".join(rng.choices(pieces, [9, 3, 2, 2, 1, 1, 2, 2, 2, 0.3, 1], k=rng.randint(0, 8)))


HEADER = '"payment_id","src_account_id","dest_account_id","payment_reference","amount","timestamp"\n'


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = spark.createDataFrame([("31.03.2024 02:30",), ("31.02.2024 02:30",), ("x",), (None,)], "t string")
        assert [r[0] for r in texts.select(delivered_time("t", "dd.MM.yyyy HH:mm")).collect()] == [dt.datetime(2024, 3, 31, 2, 30), None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
