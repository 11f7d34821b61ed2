"""From raw documents to shards for training a language model.

Stages run in order; each works on everything the one before kept, and all but
the last return the columns of ``documents``.  Every stage's result is written
and read again, so a lost executor costs the tasks it ran, not earlier stages.
Stages therefore take tables read from Parquet files, and tell rows apart by
their ids and places in them; which rows are kept depends on the ids, so a
second run agrees.  An empty table stays empty; null and empty texts pass
the filters; repeated rows count as near copies, of which one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import decontamination, language, mixing, neardedup, sharding
from paysift.llm.joins import without
from paysift.llm.queries import table
from paysift.llm.scratch import Scratch, placed

N_SHARDS = 16


def _only_kept(docs: DataFrame, job: str, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows of ``docs`` without those that ``judge`` doesn't keep.  Usually few
    go, so the texts of most rows that stay are never shuffled."""
    scratch = Scratch(docs.sparkSession, job)
    rows, row = placed(docs, "doc_id")
    dropped = scratch.save(judge(rows, row).where("not kept").select(row), "dropped")
    return without(rows, row, dropped).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled documents' languages."""
    model = language.train(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return language.identify(rows, model, key="row").where("not rejected").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return _only_kept(docs, "near-copies", lambda rows, row: neardedup.near_duplicates(rows, key=row))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = table(spark, sf_dir, "benchmark")
    return _only_kept(docs, "benchmarks", lambda rows, row: decontamination.decontaminate(rows, items, key=row))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source's words meet its weight; a source
    that is smaller than its share is repeated."""
    scratch = Scratch(spark, "mixed-sources")
    rows, row = placed(docs, "doc_id")
    sized = rows.select(row, "source", "doc_id", mixing.word_count("text").alias("size"))
    cuts = mixing.source_cuts(mixing.mix(sized, key=row, shuffle="doc_id"), row, shuffle="doc_id")
    cuts = scratch.save(cuts.withColumnRenamed("source", "of"), "cuts")
    copies = mixing.copies_by_cut(F.col("row"), F.col("doc.doc_id"), F.col("doc.text"))
    whole = rows.select(F.struct(*docs.columns).alias("doc"), F.col(row).alias("row"))
    taken = whole.join(cuts, F.col("doc.source").eqNullSafe(F.col("of"))).select("doc", copies.alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``; every shard has the same mix of sources."""
    scratch = Scratch(spark, "sharded")
    rows, row = placed(docs, "doc_id")
    narrow = rows.select(row, "source", F.xxhash64("text").alias("text_hash"))
    places = sharding.interleaved_shards(narrow, N_SHARDS, key=row).select(row, "shard", "slot")
    return rows.drop("shard", "slot").join(scratch.save(places, "places"), row).drop(row)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
