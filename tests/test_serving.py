"""Shelf lists, similar books, exports, list freshness and saved-model scores against plain computations."""

import datetime

import numpy as np
import pytest
from shelfwise.sources.tables import read_interactions


def vectors(duck, side, zeros):
    """Sound vectors of version 2 by id: 20 finite elements, one row per id."""
    column = "user_id" if side == "reader" else "book_id"
    rows = duck.execute(f"SELECT {column}, features FROM {side}_factors WHERE model_id = 2").fetchall()
    ids = [i for i, _ in rows]
    sound = {i: np.array(v, float) for i, v in rows if v and len(v) == 20 and None not in v and ids.count(i) == 1}
    return {i: v for i, v in sound.items() if np.isfinite(v).all() and (zeros or v.any())}


def test_empty_log_is_valid(spark, sf0001, tmp_path):
    from shelfwise.plans.quality import validate_interactions

    read_interactions(spark, sf0001).limit(0).write.parquet(f"{tmp_path}/interactions.parquet")
    assert validate_interactions(spark, str(tmp_path)).count() == 0
