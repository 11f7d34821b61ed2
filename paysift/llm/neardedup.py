"""Near-duplicate documents by minhash with tensored banding.

Similar shingle sets agree on a minimum hash with the probability of their
Jaccard similarity.  Two collections of ``bands`` keys, each made of ``width``
minimum hashes, are computed per document; every pair of a key from the first
and one from the second is the key of a table.  That gives bands**2 tables
whose keys hold 2*width minimum hashes for the work of 2*bands*width, about a
square root of what independent tables need.

Documents that share a key are candidates.  Only links confirmed on the full
shingle sets count.  Groups are never expanded into all pairs: members are
first compared with the most central members of their tables' groups, those
that share the most keys with others, and linked ones merged.  Candidates that
are still in different components are then paired exactly: similar sets must
share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.joins import only_buckets_of
from paysift.llm.scratch import Scratch, keyed
from paysift.llm.words import Words, lists, mixed, slices
from paysift.operators.graph import connected_components


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's
    part of them.  Texts with fewer words have their whole sequence as one."""
    sizes = np.diff(words.cuts)
    runs = np.where(sizes == 0, 0, np.maximum(sizes - size + 1, 1))
    cuts = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.cuts[:-1] - cuts[:-1], runs) + np.arange(cuts[-1])
    left = np.repeat(words.cuts[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = left > k
        out[here] = mixed(out[here] + words.hashes[at[here] + k] + np.uint64(k + 1))
    return out, cuts


def distinct_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    found, cuts = shingles(Words(texts), size)
    return [np.unique(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _sketches(size: int, bands: int, width: int, seed: int):
    """For each text: number of distinct shingles, the two collections of band
    keys, and two bits of every minimum hash for a first estimate."""
    rng = np.random.default_rng(seed)
    n_hashes = 2 * bands * width
    turns = rng.integers(0, 1 << 63, n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    flips = rng.integers(0, 1 << 63, n_hashes, dtype=np.uint64)

    def sketch(texts: pa.Array) -> list[pa.Array]:
        found, cuts = shingles(Words(texts), size)
        full = np.flatnonzero(np.diff(cuts))
        least = np.zeros((n_hashes, len(texts)), np.uint64)
        if len(full):
            for k in range(n_hashes):
                least[k, full] = np.minimum.reduceat((found ^ flips[k]) * turns[k], cuts[full])
        n = np.array([len(np.unique(found[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], np.int64)
        keys = np.zeros((2 * bands, len(texts)), np.uint64)
        for k in range(n_hashes):
            keys[k // width] = mixed(keys[k // width] + least[k] + np.uint64(k))
        bits = [sum(((mixed(least[k]) >> np.uint64(part)) & np.uint64(1)) << np.uint64(k % 64) for k in range(min(n_hashes, 64)))
                for part in (3, 17)]
        ends = np.arange(len(texts) + 1) * bands
        halves = [lists(np.ascontiguousarray(half.T).reshape(-1).view(np.int64), ends) for half in (keys[:bands], keys[bands:])]
        return [pa.array(n), *halves, *[pa.array(b.view(np.int64)) for b in bits]]

    return sketch


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, at = [], 0
            for mine in slices(batch.column(2)):
                theirs = batch.column(3).slice(at, len(mine))
                for i, (x, y) in enumerate(zip(distinct_shingles(mine, size), distinct_shingles(theirs, size), strict=True)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * both >= percent * (len(x) + len(y) - both):
                        links.append(at + i)
                at += len(mine)
            yield batch.select(["a", "b"]).take(pa.array(links, pa.int64()))

    return (pairs.join(texts.select(F.col("unit").alias("a"), F.col("body").alias("mine")), "a")
            .join(texts.select(F.col("unit").alias("b"), F.col("body").alias("theirs")), "b")
            .select("a", "b", "mine", "theirs").mapInArrow(confirm, "a long, b long"))


def _rarest(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of each text's shingles, from the rarest on, as many as similar texts
    must meet in: ``unit``, ``n``, ``shingle`` and its ``place`` from 1.

    If the first shingle two sets share stands at some place in both, they can
    share only what follows it.  Texts with many shingles of their own thus
    meet no one, however much they have in common with a large group."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                found = distinct_shingles(part, size)
                cuts = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
                yield pa.record_batch([batch.column(0).slice(at, len(part)),
                                       lists(np.concatenate(found).view(np.int64), cuts)], ["unit", "shingles"])
                at += len(part)

    rows = (texts.select("unit", "body").mapInArrow(sets, "unit long, shingles array<long>")
            .select("unit", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle")))
    spread = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    by_rarity = Window.partitionBy("unit").orderBy("texts", "shingle")
    return (rows.join(spread, "shingle").withColumn("place", F.row_number().over(by_rarity))
            .where(f"texts > 1 and 100 * (n - place + 1) >= {percent} * n").select("unit", "n", "shingle", "place"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                    bands: int = 10, width: int = 3, seed: int = 11) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` or more.  ``component_id`` is the least
    key that links lead to, and that document is kept.  Texts that are null or
    have no word are linked with nothing.  Equal texts are one unit from the
    start, so copies cost no comparisons; repeated rows are all returned."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-dedup")
    sketch = _sketches(size, bands, width, seed)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2)):
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)),
                                       *sketch(texts)], [key, "unit", "n", "first", "second", "low", "high"])
                at += len(texts)

    bodies = docs.select(key, F.xxhash64(text).alias("unit"), F.col(text).cast("binary").alias("body"))
    members = scratch.save(bodies.mapInArrow(sketched, keyed(docs, key, "unit long, n long, first array<long>, "
                                                       "second array<long>, low long, high long")), "members")
    units = scratch.save(members.where("n > 0").drop(key).dropDuplicates(["unit"]), "units")
    traits = units.select("unit", "n", "low", "high")

    keys = (units.select("unit", "second", F.posexplode("first").alias("i", "x"))
            .select("unit", "i", "x", F.posexplode("second").alias("j", "y"))
            .select("unit", F.xxhash64("i", "j", "x", "y").alias("key")))
    shared = scratch.save(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared")
    grouped = scratch.save(keys.join(shared, "key"), "grouped")
    central = scratch.save(grouped.groupBy("unit").agg(F.sum("members").alias("ties")), "central")
    leaders = scratch.save(grouped.join(central, "unit").groupBy("key")
                           .agg(F.max(F.struct("ties", "unit")).alias("leader")).select("key", "leader.unit"), "leaders")
    led = grouped.join(leaders.withColumnRenamed("unit", "leader"), "key")

    n_hashes = min(2 * bands * width, 64)
    chance = (1 - percent / 100) * 0.75
    most_apart = int(n_hashes * chance + 5 * (n_hashes * chance * (1 - chance)) ** 0.5)

    def alike(x: str, y: str) -> str:
        """Sizes allow the similarity, and the bits differ no more than such
        sets' do by chance, with a margin of five standard deviations."""
        return (f"100 * least({x}.n, {y}.n) >= {percent} * greatest({x}.n, {y}.n) and "
                f"bit_count(({x}.low ^ {y}.low) | ({x}.high ^ {y}.high)) <= {most_apart}")

    near = (led.where("unit != leader").groupBy(F.col("unit").alias("a"), F.col("leader").alias("b"))
            .agg(F.count(F.lit(1)).alias("tables")).alias("p")
            .join(traits.alias("x"), F.expr("p.a = x.unit")).join(traits.alias("y"), F.expr("p.b = y.unit"))
            .where(alike("x", "y")).select("a", "b", "tables"))
    closest = F.slice(F.sort_array(F.collect_list(F.struct("tables", "b")), asc=False), 1, 3)
    pairs = scratch.save(near.groupBy("a").agg(closest.alias("closest"))
                         .select("a", F.posexplode("closest.b").alias("place", "b")), "pairs")
    one_text = bodies.select("unit", "body")

    def texts_of(wanted: DataFrame, name: str) -> DataFrame:
        texts = only_buckets_of(one_text, "unit", wanted, "unit").groupBy("unit").agg(F.first("body").alias("body"))
        return scratch.save(texts, name)

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("unit")).distinct(), f"texts-{name}")
        links = scratch.save(_linked(pairs, texts, size, percent), f"links-{name}")
        scratch.drop(f"texts-{name}")
        return links

    # Most texts are linked to their closest partner; only the others' texts are sent to more.
    links = confirmed(pairs.where("place = 0").select("a", "b"), "closest")
    left = pairs.where("place > 0").join(links.select("a").distinct(), "a", "left_anti").select("a", "b")
    links = links.unionByName(confirmed(scratch.save(left, "left"), "others"))
    merged = scratch.save(connected_components(links, "a", "b").select(F.col("vertex").alias("unit"), "component"), "merged")

    def across(rows: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
        """Rows whose ``by`` occurs in several components, and those of them
        outside its largest one.  Every pair across components has one there."""
        rows = rows.join(merged, "unit", "left").withColumn("component", F.coalesce("component", "unit"))
        largest = (rows.groupBy(by, "component").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy(by).agg(F.max_by("component", "_n").alias("main"), F.count(F.lit(1)).alias("_parts"))
                   .where("_parts > 1").drop("_parts"))
        rows = scratch.save(rows.join(largest, by), f"across-{by}")
        return rows, rows.where("component != main")

    met, odd = across(grouped.select("key", "unit").join(traits, "unit"), "key")
    apart = F.expr("x.key = y.key and x.component != y.component and " + alike("x", "y"))
    unsettled = (odd.alias("x").join(met.alias("y"), apart, "left_semi").select("unit")
                 .unionByName(met.alias("x").join(odd.alias("y"), apart, "left_semi").select("unit")).distinct())
    unsettled = scratch.save(unsettled, "unsettled")
    scratch.drop("grouped", "shared", "central", "leaders", "across-key")
    beginnings = _rarest(texts_of(unsettled, "texts-unsettled").join(unsettled, "unit", "left_semi"), size, percent)
    met, odd = across(scratch.save(beginnings, "beginnings"), "shingle")
    enough = F.expr(f"""x.shingle = y.shingle and x.component != y.component and (y.component = y.main or x.unit < y.unit)
                    and {100 + percent} * (1 + least(x.n - x.place, y.n - y.place)) >= {percent} * (x.n + y.n)""")
    rest = (odd.alias("x").join(met.alias("y"), enough)
            .select(F.least("x.unit", "y.unit").alias("a"), F.greatest("x.unit", "y.unit").alias("b")).distinct())
    rest = scratch.save(rest, "rest")
    scratch.drop("texts-unsettled", "beginnings", "across-shingle")
    more = confirmed(rest, "rest")
    if not more.isEmpty():
        merged = connected_components(links.unionByName(more), "a", "b").select(F.col("vertex").alias("unit"), "component")
        merged = scratch.save(merged, "merged-again")

    rooted = (members.select(key, "unit", "n").join(merged, "unit", "left")
              .select(key, F.col("n").alias("n_shingles"),
                      F.when(F.col("n") > 0, F.coalesce("component", "unit")).alias("root")))
    least = scratch.save(rooted.where("root is not null").groupBy("root").agg(F.min(key).alias("component_id")), "least")
    return (rooted.join(least, "root", "left")
            .select(key, "n_shingles", F.coalesce("component_id", F.col(key)).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull())))
