"""Augmentation and the approximate index obey their laws."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.plans import scoring


def test_augmented_books_share_one_norm(spark, sf001):
    aug = scoring.augmented_factors(spark, sf001)
    norms = aug.where("side = 'book'").select(
        "model_id", F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)).alias("n"))
    spread = norms.groupBy("model_id").agg((F.max("n") - F.min("n")) / F.max("n")).collect()
    assert all(r[1] < 1e-9 for r in spread)
