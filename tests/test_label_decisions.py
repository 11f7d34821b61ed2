"""Label decisions against a plain version, in any order of arrival (payments and reports made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paysift import schemas
from paysift.streaming.decisions import LabelDecisions
from tests.conftest import as_multiset

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)
AS_OF = START + 100 * DAY


def _made(rng, payments, reports):
    ids = [None, "", *"abcdefghijkl"]
    sent = [(rng.choice(ids), "x", "y", None, 1.0, rng.choice([None, *[START + rng.randint(0, 99) * DAY] * 5]), START) for _ in range(payments)]
    said = [(rng.choice(ids), None, rng.choice([None, *[START + rng.randint(-5, 130) * DAY] * 5]), START) for _ in range(reports)]
    return sent, said


def _plain(payments, reports):
    rows = []
    for p in payments:
        first = min((r[2] for r in reports if r[0] == p[0] and r[2]), default=None)
        mature = p[5] and p[5] + 60 * DAY
        if first and first <= AS_OF:
            rows.append((p[0], p[5], "fraud", first, bool(mature and first > mature)))
        if mature and mature <= AS_OF and (not first or first > mature):
            rows.append((p[0], p[5], "presumed_clean", mature, False))
    return rows


def _land(spark, job, feed, rows):
    spark.createDataFrame(rows, schemas.FEED_SCHEMAS[feed]).coalesce(1).write.mode("append").parquet(job.landing(feed))


def test_a_stopped_step_is_taken_again(spark, tmp_path):
    payments, reports = _made(random.Random(7), 40, 8)
    job = LabelDecisions(spark, str(tmp_path / "state"))
    _land(spark, job, "payments", payments[:30])
    job.run_once(START + 70 * DAY)
    first = as_multiset(job.decisions().collect())
    _land(spark, job, "payments", payments[30:])
    _land(spark, job, "fraud_reports", reports)
    job.run_once(AS_OF)
    whole = as_multiset(job.decisions().collect())
    assert whole == as_multiset(_plain(payments, reports))
    # Without its last file, the second step counts as stopped half-way.
    for file in (tmp_path / "state/finished/step=1").iterdir():
        file.unlink()
    (tmp_path / "state/finished/step=1").rmdir()
    assert as_multiset(job.decisions().collect()) == first
    job.run_once(AS_OF)
    job.run_once(AS_OF)
    assert as_multiset(job.decisions().collect()) == whole
