"""Running totals over a sorted table, without sorting any group in one task.

Rows are sorted by range over all tasks and written with the number of their
range.  The running total of a row is then the total of the earlier ranges of
its group, plus the earlier rows of its own range.  Only the table of ranges
is summed group by group; it has a row for each group and task, whatever the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.scratch import Scratch


def running_totals(df: DataFrame, scratch: Scratch, name: str, group: list[str], order: list[str],
                   amount: str) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the rows of the group that
    come earlier in ``order``, and ``total``, the group's whole sum.  Null
    group values form a group.  Rows that tie in ``order`` are taken in any
    order, which is then kept."""
    ranged = scratch.save(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), name)
    ranges = ranged.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*[F.col(c).alias(f"_g_{c}") for c in group], F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"),
                           F.sum("_sum").over(whole).alias("total"))
    within = (Window.partitionBy(*group, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    matching = F.col("_range") == F.col("_r")
    for c in group:
        matching &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return (ranged.withColumn("_own", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(ranges, matching)
            .withColumn("before", F.col("_earlier") + F.col("_own"))
            .drop("_own", "_range", "_r", "_earlier", *[f"_g_{c}" for c in group]))
