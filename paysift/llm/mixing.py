"""Mixing sources to target weights, counted in words.

Targets come from weights by a closed form over the small table of sources.
Each source's documents get hash-random keys and are sorted by range; the
running total of their words says exactly where the source's budget ends.
A budget larger than the source repeats it in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.prefixsums import running_totals
from paysift.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str = "source", size: str = "source_size",
                   cycle: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table with one row for each source.

    Sources in code-point order, null last, weigh ``cycle`` in turn.  Their
    targets sum to the sum of all sizes.  None exceeds ``most_epochs`` times
    its source; what is cut off goes to the others by weight.

    A source is full once the share per unit of weight exceeds its limit per
    unit of weight.  Sorted by that limit, the share left after the sources
    before it is known from running sums, and its maximum is the final one."""
    one = Window.partitionBy(F.lit(0))
    by_name = one.orderBy(F.col(source).asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in cycle])
    table = (sizes.withColumn("_weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(cycle)))
             .withColumn("_limit", F.lit(most_epochs) * F.col(size)))
    up_to = one.orderBy(F.col("_limit") / F.col("_weight"), F.col(source).asc_nulls_last())
    before = up_to.rowsBetween(Window.unboundedPreceding, -1)
    from_here = up_to.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum(size).over(one) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    return (table.withColumn("_share", left / F.sum("_weight").over(from_here))
            .withColumn("target", F.least(F.col("_limit").cast("double"),
                                          F.max("_share").over(one) * F.col("_weight")))
            .drop("_weight", "_limit", "_share"))


def mix(rows: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 29,
        shuffle: str | None = None) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of documents.

    ``taken`` counts the words the mix takes from a document, repeats counted;
    ``copies`` is that in whole documents.  Every source's taken words equal
    its target rounded down: its last document may be cut short, and the
    others are taken whole, once for each epoch.  Null sources form a source.
    Repeated rows are documents of their own; sizes of 0 take nothing.
    ``shuffle`` names the column whose seeded hash orders a source, if not the key."""
    scratch = Scratch(rows.sparkSession, "mix")
    rows = scratch.save(rows, "rows")
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(shuffle or key)))
    summed = running_totals(drawn, scratch, "drawn", [source], ["_draw", key, size], size)
    targets = source_targets(rows.groupBy(source).agg(F.sum(size).alias("source_size")), source)
    targets = scratch.save(targets.withColumnRenamed(source, "_source"), "targets")
    whole = F.expr("if(total = 0, 0, floor(target + 1e-6) div total)")
    rest = F.floor(F.col("target") + 1e-6) - F.col("_epochs") * F.col("total") - F.col("before")
    part = F.greatest(F.lit(0), F.least(F.col(size), rest))
    return (summed.join(targets, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("_epochs", whole)
            .withColumn("taken", (F.col("_epochs") * F.col(size) + part).cast("long"))
            .withColumn("copies", (F.col("_epochs") + F.when(part * 2 > F.col(size), 1).otherwise(0)).cast("int"))
            .drop("_draw", "_source", "_epochs", "before", "total"))


def source_cuts(mixed: DataFrame, key: str, source: str = "source", size: str = "size", seed: int = 29,
                shuffle: str | None = None) -> DataFrame:
    """One row per source that says how often to take each of its documents:
    ``epochs`` times, and once more up to ``last``.

    ``mixed`` is the result of ``mix`` with the same arguments.  Within a source it
    takes documents in the order of (seeded hash, key), so this small table is
    enough to mix the texts themselves in one scan, without joining them to
    their rows."""
    epochs = F.expr("if(source_size = 0, 0, floor(target + 1e-6) div source_size)").cast("int")
    place = F.struct(F.xxhash64(F.lit(seed), F.col(shuffle or key)).alias("draw"), F.col(key).alias("key"))
    return mixed.groupBy(source).agg(F.max(epochs).alias("epochs"), F.max(F.when(F.col("copies") > epochs, place)).alias("last"))


def copies_by_cut(key: F.Column, shuffle: F.Column, text: F.Column, seed: int = 29) -> F.Column:
    """Copies to take of a document that is joined to its source's cut."""
    place = F.struct(F.xxhash64(F.lit(seed), shuffle).alias("draw"), key.alias("key"))
    again = F.coalesce(place <= F.col("last"), F.lit(False)) & F.coalesce(text.rlike(WORD), F.lit(False))
    return F.col("epochs") + again.cast("int")
