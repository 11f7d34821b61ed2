"""Telling a scan of texts which rows are wanted, within a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets of a filter; so many rows of one number are broadcast at most.
BUCKETS = 1 << 20


def bucket(*columns) -> F.Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))


def only_buckets_of(df: DataFrame, column: str, wanted: DataFrame, wanted_column: str) -> DataFrame:
    """Rows of ``df`` whose value may occur in ``wanted``: all that do, and a
    few that share a bucket with one.  Nothing of ``df`` is shuffled; an exact
    join of what is left must follow."""
    buckets = wanted.select(bucket(wanted_column).alias("_bucket")).distinct()
    return df.join(F.broadcast(buckets), bucket(column) == F.col("_bucket"), "left_semi")


def without(df: DataFrame, column: str, unwanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose value of ``column`` isn't in ``unwanted``.  Only rows that
    share a bucket with an unwanted one may be shuffled; the others stay where they are."""
    buckets = F.broadcast(unwanted.select(bucket(column).alias("_bucket")).distinct())
    shared = bucket(column) == F.col("_bucket")
    return (df.join(buckets, shared, "left_anti")
            .unionByName(df.join(buckets, shared, "left_semi").join(unwanted, column, "left_anti")))
