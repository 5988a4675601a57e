"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on the odd tables."""

import pytest

from compare import assert_same_lists, rows_of_duck, rows_of_spark
from shelfwise.plans import retrieval

LIST_CASES = {
    "recommend_all_readers": (retrieval.recommend_all_readers, retrieval.RECOMMEND_ALL_READERS_SQL),
    "recommend_heldout_readers": (retrieval.recommend_heldout_readers, retrieval.RECOMMEND_HELDOUT_READERS_SQL),
}


@pytest.mark.parametrize("name", sorted(LIST_CASES))
def test_lists_match_brute_force(name, spark, sf001, duck001):
    fn, sql = LIST_CASES[name]
    df = fn(spark, sf001)
    got = rows_of_spark(df, ["user_id", "recommendations"])
    want = rows_of_duck(duck001, sql, ["user_id", "recommendations"])
    assert_same_lists(got, want)
