"""Clusters of vectors around centroids, in exact whole numbers.

Components are rounded down to whole steps.  In every round each task tabulates,
for each dimension, the squared difference between every whole number that
occurs there and every centroid; a vector's distances are then lookups in these
tables, added up.  Tasks only send sums by cluster and dimension, so a round
moves the same few numbers whatever the number of vectors, and the result does
not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.scratch import Scratch, keyed

#: Numbers beyond this, either way, are computed with unlimited precision.
NARROW = 1 << 26
#: Whole numbers are held within this bound.
WIDEST = 1 << 60
LONGEST = (1 << 63) - 1


def whole_steps(vectors: DataFrame, key: str, vector: str, dims: int, steps: int) -> DataFrame:
    """``key`` and ``cells``: floor(steps * x) for each component, for vectors
    with exactly ``dims`` components of which none is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = F.lit(WIDEST)
    cells = F.transform(vector, lambda x: F.greatest(-bound, F.least(bound, F.floor(x.cast("double") * steps))))
    return vectors.where((F.size(vector) == dims) & finite).select(key, cells.alias("cells"))


def _nearest(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (the first of equals) and its squared distance."""
    distances = np.zeros((len(cells), len(centroids)), cells.dtype)
    for column, centres in zip(cells.T, centroids.T, strict=True):
        codes, values = pd.factorize(column)
        gaps = values[:, None] - centres
        distances += (gaps * gaps)[codes]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(cells)), best]


def _cells(column: pa.Array, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and centroids as whole numbers wide enough for exact sums of squares."""
    cells = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    wide = len(cells) and max(abs(int(x)) for x in (cells.min(), cells.max(), centroids.min(), centroids.max())) > NARROW
    return (cells.astype(object), centroids.astype(object)) if wide else (cells, centroids)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the means, rounded down, of the vectors nearest to each."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for batch in batches:
            cells, centres = _cells(batch.column(0), centroids)
            best, _ = _nearest(cells, centres)
            for k in np.unique(best):
                own = cells[best == k]
                sizes[k] += len(own)
                totals[k] += own.sum(axis=0).astype(object)
        cluster, dim = np.divmod(np.arange(totals.size), totals.shape[1])
        yield pa.record_batch([pa.array(cluster), pa.array(dim), pa.array(sizes[cluster]),
                               pa.array([Decimal(x) for x in totals.ravel()], pa.decimal128(38, 0))],
                              ["cluster", "dim", "size", "total"])

    added = (rows.select("cells").mapInArrow(sums, "cluster long, dim long, size long, total decimal(38,0)")
             .groupBy("cluster", "dim").agg(F.sum("size").alias("size"), F.sum("total").alias("total")))
    moved = centroids.copy()
    for r in added.where("size > 0").collect():
        moved[r["cluster"], r["dim"]] = int(r["total"]) // r["size"]
    return moved


def centroid_clusters(vectors: DataFrame, k: int, dims: int, key: str = "vec_id", vector: str = "embedding",
                      steps: int = 1024, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Vectors with their clusters, and the table of clusters.

    The first table has ``key``, ``cluster`` (from 0) and ``distance`` (squared,
    in steps); the second has a row for each cluster that has vectors: ``cluster``, ``size``,
    ``inertia`` (its distances added up) and ``centroid``.  Centroids start as the
    ``k`` vectors whose seeded keys have the smallest SHA-256; each round moves
    them to their vectors' mean, rounded down, and one without vectors stays.

    Left out are null vectors, those of another length and those with a null or
    non-finite component.  Null keys hash like empty text; repeated rows count
    each time.  With fewer than ``k`` vectors there are fewer clusters; with
    none, both tables are empty.  Components are held within 2**60 steps, and
    distances beyond a long are given as the largest long.  Other columns of
    ``vectors`` aren't read."""
    scratch = Scratch(vectors.sparkSession, "clusters")
    rows = scratch.save(whole_steps(vectors, key, vector, dims, steps), "cells")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = rows.select(drawn.alias("draw"), "cells").orderBy("draw", "cells").limit(k).collect()
    centroids = np.array([r["cells"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(rows, centroids)
        if (before == centroids).all():
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = _nearest(*_cells(batch.column(1), centroids))
            yield pa.record_batch([batch.column(0), pa.array(best.astype(np.int32)),
                                   pa.array(np.minimum(distance, LONGEST).astype(np.int64))], [key, "cluster", "distance"])

    members = scratch.save(rows.mapInArrow(assign, keyed(rows, key, "cluster int, distance long")), "members")
    places = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in c]) for c in centroids])
    inertia = F.least(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(Decimal(LONGEST))).cast("long")
    clusters = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), inertia.alias("inertia"))
    return members, clusters.withColumn("centroid", F.get(places, "cluster") if first else F.array().cast("array<long>"))
