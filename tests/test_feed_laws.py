"""Tables kept current by the stream equal the batch computation over the merged state."""

from shelfwise.plans import feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_as_of_after_last_event_equals_merge(spark, sf0001):
    import datetime

    late = datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc)
    assert _rows(feed.interactions_as_of(spark, sf0001, late)) == _rows(feed.upsert_interactions(spark, sf0001))
