"""Jobs that judge readers' lists do so where the lists are made: no list is sent to another task."""

import pytest

from shelfwise.plans import feed


@pytest.mark.parametrize("job", [
    
    feed.forward_holdout_metrics])
def test_lists_are_not_shuffled(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    above = plan.split("FlatMapGroupsInArrow")[0]
    assert above != plan and "InMemoryRelation" not in above
    assert "user_id" not in "".join(line for line in above.splitlines() if "Exchange hashpartitioning" in line)
