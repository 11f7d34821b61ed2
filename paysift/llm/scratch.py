"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paysift.session import new_run_dir


class Scratch:
    """Tables that one call writes and may delete again.

    Writing a table cuts the lineage: a task that is lost later rereads the
    written files, and values that depend on how rows were dealt to tasks
    (row numbers, partition numbers) stay as they were.  ``drop`` deletes
    tables of this object that nothing reads any more; the rest stay for the
    lazily computed result and go with the work folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def keyed(df: DataFrame, key: str, columns: str) -> StructType:
    """The schema of a result that has ``key`` of ``df`` and more columns."""
    return StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL(columns)])


def placed(df: DataFrame, *first: str) -> tuple[DataFrame, str]:
    """A table read from Parquet files with each row's place (a hash of its
    file's path, and its number in the file), and that column's name.
    Repeated rows and repeated or null ids can then be told apart without
    writing the table anew, and a task that is run again finds the same places.
    Columns named ``first`` come before the place, so that rows sort by them and
    the names of files only settle ties."""
    column = "row"
    while column.lower() in map(str.lower, df.columns):
        column += "_"
    source = df.metadataColumn("_metadata")
    place = F.struct(*first, F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("number"))
    return df.withColumn(column, place), column
