"""Vectors follow the change feed, also when it is empty."""

import os

import numpy as np
import pytest

from shelfwise.plans import feed
from shelfwise.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("events", [0, None])
def test_vectors_after_the_feed(spark, sf0001, tmp_path, events):
    for name in SCHEMAS:
        if name != "shelf_events":
            os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = read_table(spark, sf0001, "shelf_events")
    (rows if events is None else rows.limit(events)).write.parquet(str(tmp_path / "shelf_events.parquet"))
    found = feed.online_factor_updates(spark, str(tmp_path)).collect()
    if events == 0:
        assert found == []
        return
    assert {r.side for r in found} == {"reader", "book"}
    assert len({(r.side, r.id) for r in found}) == len(found)
    assert all(len(r.features) == 20 and np.isfinite(r.features).all() and r.batch >= 0 for r in found)
