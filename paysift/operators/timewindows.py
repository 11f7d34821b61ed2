"""Per-key time-window aggregates that stay balanced under hot keys.

A window function partitioned only by account would put every payment of
a very busy account (a collector, a payroll sender) into one task.  These
operators partition by (key, time bucket) instead, so a task holds at most
one key's rows of one or two buckets, whatever the key's share of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import ntz_micros

HOUR_MICROS = 3_600_000_000


def max_rows_within(df: DataFrame, key: str, ts: str, width_micros: int = HOUR_MICROS) -> DataFrame:
    """For each key: the greatest number of its rows with time in
    [t, t + width) over its row times t, and the earliest such t.

    Rows are bucketed by ``width``; each row is also copied once into the
    previous bucket, so the bucket of ``t`` holds every row of [t, t + width).
    A range window over (key, bucket) then counts the rows of each window.
    Columns: key, ``max_count``, ``window_start``.
    """
    micros = ntz_micros(ts)
    base = (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .select(F.col(key).alias("_k"), F.col(ts).alias("_t"), micros.alias("_m")))
    bucket = F.floor(F.col("_m") / F.lit(width_micros)).cast("long")
    copies = (base.withColumn("_b", bucket)
              .select("_k", "_t", "_m", F.explode(F.array(
                  F.struct(F.col("_b").alias("bucket"), F.lit(True).alias("origin")),
                  F.struct((F.col("_b") - 1).alias("bucket"), F.lit(False).alias("origin")))).alias("_c"))
              .select("_k", "_t", "_m", "_c.bucket", "_c.origin"))
    frame = (Window.partitionBy("_k", "bucket").orderBy("_m")
             .rangeBetween(0, width_micros - 1))
    counted = (copies.withColumn("_n", F.count(F.lit(1)).over(frame))
               .where(F.col("origin")))
    best = counted.groupBy("_k").agg(F.max(F.struct(F.col("_n"), -F.col("_m"), F.col("_t"))).alias("_best"))
    return best.select(F.col("_k").alias(key), F.col("_best._n").alias("max_count"),
                       F.col("_best._t").alias("window_start"))
