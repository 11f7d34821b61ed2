"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never loses a written table.  Only when the
session has no checkpoint folder at all (a laptop, a unit test) does the
library create a private one, and it then registers it on the session.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Settings that the jobs in this library are designed for.  AQE re-plans
#: joins at run time (broadcasts small sides by measured size, splits skewed
#: partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Ids are mostly digits, which this codec stores in half the space of the default.
COMPRESSION = "zstd"

#: A table with up to this number of rows can be sent to every task that joins it.
BROADCAST_ROWS = 2_500_000


def build_session(master: str = "local[*]", app_name: str = "paysift",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="paysift-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/paysift/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, **values):
    """Run a block with other session settings; dots are written as ``__``."""
    names = {name.replace("__", "."): str(value) for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df, job: str):
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    This cuts the lineage (a lost executor never forces a recomputation of
    the inputs) and gives the planner the table's real size, so a join with
    it is broadcast only when the written files are below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def materialize_small(df, job: str):
    """``materialize`` for one side of a join that matches few rows of the other,
    such as fraud labels: up to ``BROADCAST_ROWS`` rows are sent to every task,
    which costs far less than shuffling the other side."""
    written = materialize(df, job)
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written
