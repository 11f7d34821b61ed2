"""Training on groups of equal examples, with rows made up for the tests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from paysift.operators.model import BINS, fit_bins, score_with, train_classifier, weighted_examples


def test_examples_are_grouped_by_bins_and_keep_their_number(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1) if i % 50 else math.nan, float(i % 1000 == 0), float(i % 7 == 0)) for i in range(4000)]
    table = spark.createDataFrame(rows, "amount double, level double, _label double")
    bins = fit_bins(table, ["amount", "level"])
    examples, names = weighted_examples(table, ["amount", "level"], bins)
    found = examples.collect()
    assert bins.getInputCols() == ["amount"] and names == ["amount_bin", "level"]
    assert len(found) <= (BINS + 1) * 2 * 2
    for label in (0.0, 1.0):
        assert sum(r["_weight"] for r in found if r["_label"] == label) == sum(r[2] == label for r in rows)
    # A rare level stays apart from the common one.
    assert sum(r["_weight"] for r in found if r["level"] == 1.0) == 4


def test_weighted_groups_teach_what_the_examples_show(spark):
    rng = random.Random(4)
    rows = [(a := rng.uniform(-50, 50), rng.choice([None, 1, 2]), a > 20) for _ in range(3000)]
    table = spark.createDataFrame(rows, "amount double, level int, fraud boolean")
    scored = score_with(train_classifier(table, ["amount", "level"], "fraud"), table, ["amount", "level"])
    low, high = [scored.where(F.col("amount").between(*span)).agg(F.avg("score")).first()[0] for span in ((-50, 15), (25, 50))]
    assert low < 0.1 and high > 0.9
