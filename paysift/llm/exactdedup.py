"""Exact duplicates by progressive refinement.

Texts can only be equal if they have the same length, then the same hash of
their beginning, then the same hash of everything.  Each step is a grouped
count over the survivors of the step before.  Survivors are told to the next
scan as a set of hash buckets of fixed size, which is safe to broadcast however
large the corpus is: a bucket shared by chance costs one more hash, never a
wrong group.  Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text) -> F.Column:
    """Text with A-Z (no other letters) lower-cased; null as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = (),
                     prefix_chars: int = 64, buckets: int = 1 << 20) -> DataFrame:
    """One row per document: its key, the ``keep`` columns, ``keep_id``,
    ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null equals empty.
    Of equal texts the row with the largest key stays.  Rows that repeat that
    key with the same text are all marked as kept; rows with a null key stay
    only if their whole group has none.  ``buckets`` bounds what is broadcast."""
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    body = F.coalesce(F.col(text), F.lit(""))

    def repeated(rows: DataFrame, *by: str) -> DataFrame:
        groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return F.broadcast(groups.select(F.pmod(F.xxhash64(*by), F.lit(buckets)).alias("_bucket")).distinct())

    sketch = scratch.save(docs.select(F.octet_length(body).alias("_bytes"),
                                      F.xxhash64(folded(F.substring(body, 1, prefix_chars))).alias("_start")), "sketch")
    lengths = repeated(sketch, "_bytes")
    same_length = sketch.join(lengths, F.pmod(F.xxhash64("_bytes"), F.lit(buckets)) == F.col("_bucket"), "left_semi")
    starts = scratch.save(repeated(same_length, "_bytes", "_start"), "starts")

    marked = docs.withColumn("_bytes", F.octet_length(body)) \
        .withColumn("_start", F.xxhash64(folded(F.substring(body, 1, prefix_chars)))) \
        .join(F.broadcast(starts.withColumn("_maybe", F.lit(True))),
              F.pmod(F.xxhash64("_bytes", "_start"), F.lit(buckets)) == F.col("_bucket"), "left")
    hashed = scratch.save(marked.select(F.col(key), *keep,
                                        F.when(F.col("_maybe"), F.sha2(folded(F.col(text)), 256)).alias("_hash")),
                          "hashed")
    scratch.drop("sketch", "starts")
    alone, maybe = hashed.where("_hash is null"), hashed.where("_hash is not null")
    groups = scratch.save(maybe.groupBy(F.col("_hash").alias("_group")).agg(F.max(key).alias("_keep"), F.count(F.lit(1)).alias("_size"))
                          .where("_size > 1"), "groups")
    return (maybe.join(groups, F.col("_hash") == F.col("_group"), "left")
            .unionByName(alone, allowMissingColumns=True)
            .select(key, *keep, F.coalesce("_keep", F.col(key)).alias("keep_id"),
                    F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col(key) == F.col("_keep"), F.col("_keep").isNull()).alias("kept")))
