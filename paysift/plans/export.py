"""CSV export of the unified table.

Format: a header of the 13 column names, then one record per row; fields
comma separated and quoted with '"' (quotes doubled) when they hold a
comma, a quote, a line break or outer spaces; nulls are empty fields and
empty text is written as "" so that it reads back as text; ``fraud_flag``
is True/False; ``timestamp`` is yyyy-MM-dd HH:mm:ss with fractional seconds only
when non-zero; the three date columns are yyyy-MM-dd at midnight and like
``timestamp`` at any other time, so that none is lost; amounts are written in a form that reads back to the same double.

Records are formatted with built-in expressions and written with the text
writer.  The header is its own single-row input placed first in a union, so
it lands in the first part file; no stage funnels the data through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions import csv_quote
from paysift.operators.enrich import UNIFIED_COLUMNS
from paysift.plans.core import unified_frame
from paysift.session import materialize, new_run_dir

DATE_COLUMNS = ("src_opening_date", "dest_opening_date", "fraud_reported_date")


def _text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    kind = dict(df.dtypes)[name]
    if name in DATE_COLUMNS:
        return F.when(c == c.cast("date").cast("timestamp_ntz"), F.date_format(c, "yyyy-MM-dd")).otherwise(c.cast("string"))
    if kind == "boolean":
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def csv_fields(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Each column as export text (unquoted), named as the column."""
    return [_text(df, c).alias(c) for c in (columns or UNIFIED_COLUMNS)]


def _record(df: DataFrame, columns: list[str]) -> Column:
    quoted = []
    for c in columns:
        text = _text(df, c)
        quoted.append(F.when(text == "", F.lit('""')).otherwise(csv_quote(text)))
    return F.concat_ws(",", *quoted)


def export_records(df: DataFrame, columns: list[str] | None = None,
                   order_by: list[str] | None = None) -> DataFrame:
    """Header record plus one formatted record per row, as column ``line``;
    the header is the first partition.  With ``order_by`` (columns of
    ``df``, for example ``received_at`` for arrival order) the records are
    range-sorted across partitions, so the part files read in that order."""
    columns = columns or UNIFIED_COLUMNS
    spark = df.sparkSession
    header = spark.createDataFrame([(",".join(columns),)], "line STRING")
    body = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]) if order_by else df
    return header.unionByName(body.select(_record(df, columns).alias("line")))


def write_export(df: DataFrame, path: str, columns: list[str] | None = None,
                 order_by: list[str] | None = None) -> bool:
    """Write the export at ``path`` (overwriting); nothing is written when
    ``df`` is empty.  Returns whether a file was written."""
    if df.isEmpty():
        return False
    export_records(df, columns, order_by).write.mode("overwrite").text(path)
    return True


def unified_csv_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the unified table as the CSV export (overwriting ``output``;
    nothing when empty) and return its records.  The unified rows are
    written once before, so the export and the returned records share one
    computation."""
    output = output or new_run_dir(spark, "unified_csv_export")
    unified = materialize(unified_frame(spark, root), "export_rows")
    records = export_records(unified)
    if unified.isEmpty():
        return records.limit(0)
    records.write.mode("overwrite").text(output)
    return records


def write_csv_per_group(df: DataFrame, group: str, path: str, columns: list[str] | None = None) -> None:
    """One CSV file per value of ``group`` (a folder ``group=<value>``),
    each starting with the header, overwriting ``path``."""
    columns = columns or UNIFIED_COLUMNS
    groups = df.select(group).distinct()
    header = groups.select(group, F.lit(",".join(columns)).alias("line"), F.lit(0).alias("_order"))
    body = df.select(group, _record(df, columns).alias("line"), F.lit(1).alias("_order"))
    (header.unionByName(body).repartition(group).sortWithinPartitions(group, "_order")
     .select(group, "line").write.mode("overwrite").partitionBy(group).text(path))
