"""Shards that each hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; the rank divided by the source's size says how far
through its source a row lies.  Sorted by that fraction, every stretch of the
table has the sources in their overall proportions, so equal cuts give shards
of equal row counts and the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.prefixsums import running_totals
from paysift.llm.scratch import Scratch


def interleaved_shards(rows: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source",
                       shuffle: str = "text_hash", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to n_shards-1) and ``slot`` (0, 1, ... within it).

    Row counts of shards differ by one at most.  ``shuffle`` names the column
    whose seeded hash orders a source; with a hash of the text, copies of a
    text lie side by side and nearly always share a shard.  Null sources form
    a source; repeated rows each get a slot; an empty table gives no rows.
    Pass narrow rows and join the texts back by key."""
    scratch = Scratch(rows.sparkSession, "shards")
    rows = scratch.save(rows.withColumn("_one", F.lit(1)).withColumn("_draw", F.xxhash64(F.lit(seed), F.col(shuffle))), "rows")
    ranked = running_totals(rows, scratch, "by_source", [source], ["_draw", key], "_one")
    spread = (ranked.withColumn("_part", (F.col("before") + 0.5) / F.col("total")).drop("before", "total"))
    placed = running_totals(spread, scratch, "by_part", [], ["_part", source, "_draw", key], "_one")
    scratch.drop("by_source")
    return (placed.withColumn("_shard", F.expr(f"before * {n_shards} div total"))
            .withColumn("slot", F.expr(f"before - (_shard * total + {n_shards - 1}) div {n_shards}"))
            .withColumn("shard", F.col("_shard").cast("int"))
            .drop("_one", "_draw", "_part", "_shard", "before", "total"))
