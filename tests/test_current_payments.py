"""Current payment records against a plain merge, with repeated and stopped batches (payments made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paysift import schemas
from paysift.streaming import currentpayments as cp
from paysift.streaming import feeds as fs
from tests.conftest import as_multiset


def _payments(rng, n):
    day = dt.datetime(2024, 1, 1)
    return [(rng.choice([None, "", *"abcdefgh", "A", "a "]), rng.choice("xy"), rng.choice([None, "z"]), rng.choice([None, "", "r", "é"]),
             rng.choice([None, 1.0, 2.5, float("nan")]), rng.choice([None, day]), day + dt.timedelta(hours=rng.randint(0, 5)))
            for _ in range(n)]


def _plain(rows):
    groups = {}
    for number, r in enumerate(rows):
        groups.setdefault(r[0] if r[0] is not None else number, []).append(r)

    def rank(r):
        amount = (r[4] is not None, (r[4] != r[4], r[4] if r[4] == r[4] else 0) if r[4] is not None else 0)
        return (r[6], amount, *((x is not None, x or dt.datetime.min if i == 1 else x or "") for i, x in enumerate((r[3], r[5], r[1], r[2]))))
    return [(*max(g, key=rank), min(r[6] for r in g), len(g)) for g in groups.values()]


@pytest.mark.parametrize("buckets", [1, 5])
def test_merged_payments(spark, tmp_path, buckets):
    rng, rows, table = random.Random(buckets), [], str(tmp_path / "table")
    fs.ensure_dir(spark, str(tmp_path / "in"))
    assert cp.current_payments(spark, table).collect() == []
    for size in (40, 3, 1, 0, 30):
        new = _payments(rng, size)
        rows += new
        spark.createDataFrame(new, schemas.PAYMENTS).write.mode("append").parquet(str(tmp_path / "in"))
        stream = fs.feed_stream(spark, str(tmp_path / "in"), schemas.PAYMENTS)
        cp.merge_payments(stream, table, str(tmp_path / "ck"), buckets).awaitTermination()
        assert as_multiset(cp.current_payments(spark, table).collect()) == as_multiset(_plain(rows))


def test_repeated_batches_change_nothing(spark, tmp_path):
    """A checkpoint that lost its last commits makes Spark run those batches again."""
    rng, rows, table = random.Random(9), [], str(tmp_path / "table")
    for _ in range(3):
        new = _payments(rng, 25)
        rows += new
        spark.createDataFrame(new, schemas.PAYMENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = fs.feed_stream(spark, str(tmp_path / "in"), schemas.PAYMENTS)
        cp.merge_payments(stream, table, str(tmp_path / "ck"), 3).awaitTermination()
        newest = max((tmp_path / "ck" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        newest.unlink()
        (newest.parent / f".{newest.name}.crc").unlink(missing_ok=True)
        cp.merge_payments(stream, table, str(tmp_path / "ck"), 3).awaitTermination()
        assert as_multiset(cp.current_payments(spark, table).collect()) == as_multiset(_plain(rows))


def test_a_batch_rewrites_only_its_own_buckets(spark, tmp_path):
    table, row = tmp_path / "table", _payments(random.Random(1), 1)[0][1:]
    for ids in ("abcdefghijklmnop", "a"):
        spark.createDataFrame([(i, *row) for i in ids], schemas.PAYMENTS).write.mode("append").parquet(str(tmp_path / "in"))
        before = {p: p.stat().st_mtime_ns for p in table.glob("merged/*/*/*.parquet")}
        cp.merge_payments(fs.feed_stream(spark, str(tmp_path / "in"), schemas.PAYMENTS), str(table), str(tmp_path / "ck"), 8).awaitTermination()
    after = {p: p.stat().st_mtime_ns for p in table.glob("merged/*/*/*.parquet")}
    assert before.items() <= after.items()
    assert len({p.parent.parent for p in after.keys() - before.keys()}) == 1
