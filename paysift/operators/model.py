"""A fraud classifier trained with Spark ML on point-in-time training rows.

Features are the payment amount and the paying account's point-in-time
features.  Missing values get a neutral fill plus a missing-indicator, and
heavy-tailed counts and amounts are log-scaled.  Gradient-boosted trees
handle the non-linear effects (very new accounts, bursts of activity)
without hand-made interactions; training and scoring run distributed.

Trees split a feature only between a few dozen bins of its values.  So examples
that share all bins and the label are counted once, and the many passes of the
learner read these weighted groups instead of every example.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import materialize

#: Bins of a feature between which trees may split.
BINS = 32


def _prepared(df: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    cols = []
    out = df
    for c in features:
        value = F.col(c).cast("double")
        signed_log = F.signum(value) * F.log1p(F.abs(value))
        out = out.withColumn(f"_f_{c}", F.coalesce(signed_log, F.lit(0.0)))
        out = out.withColumn(f"_m_{c}", F.col(c).isNull().cast("double"))
        cols += [f"_f_{c}", f"_m_{c}"]
    return out, cols


def fit_bins(rows: DataFrame, columns: list[str]) -> Bucketizer | None:
    """Bins with about equally many rows, for the ``columns`` that have more than
    ``BINS`` values; None if there are none.  The others keep their values."""
    values = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    many = [c for c in columns if values[c] > BINS]
    if not many:
        return None
    edges = rows.approxQuantile(many, [i / BINS for i in range(1, BINS)], 0.1 / BINS)
    splits = [[-math.inf, *(sorted({e for e in found if math.isfinite(e)}) or [0.0]), math.inf] for found in edges]
    return Bucketizer(inputCols=many, outputCols=[f"{c}_bin" for c in many], splitsArray=splits, handleInvalid="keep")


def weighted_examples(rows: DataFrame, columns: list[str], bins: Bucketizer | None) -> tuple[DataFrame, list[str]]:
    """Examples with the same bins and ``_label`` as one row with their number as
    ``_weight``, and the names of its features."""
    binned = dict(zip(bins.getInputCols(), bins.getOutputCols())) if bins else {}
    # Bins have an order; the cast keeps the learner from taking them for categories.
    keys = [F.col(binned[c]).cast("int").alias(binned[c]) if c in binned else F.col(c) for c in columns]
    groups = (bins.transform(rows) if bins else rows).groupBy(*keys, "_label").agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    return groups, [binned.get(c, c) for c in columns]


def train_classifier(train: DataFrame, features: list[str], label: str, seed: int = 7) -> PipelineModel:
    prepared, cols = _prepared(train.withColumn("_label", F.col(label).cast("double")), features)
    bins = fit_bins(prepared, cols)
    examples, inputs = weighted_examples(prepared, cols, bins)
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", maxIter=40, maxDepth=4, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(materialize(examples, "weighted_examples"))
    return PipelineModel([bins, *model.stages] if bins else model.stages)


def score_with(model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    prepared, _ = _prepared(rows, features)
    scored = model.transform(prepared)
    return scored.withColumn("score", vector_to_array("probability")[1])
