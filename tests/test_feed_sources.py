"""The feed jobs see every event, however the feed is stored and wherever the session's clock is."""

import os

import pytest

from shelfwise.plans import feed
from shelfwise.sources.tables import read_interactions, read_shelf_events


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_feed_of_many_files_gives_the_same_events(spark, sf0001, tmp_path):
    read_shelf_events(spark, sf0001).repartition(5).write.parquet(f"{tmp_path}/shelf_events.parquet")
    read_interactions(spark, sf0001).write.parquet(f"{tmp_path}/interactions.parquet")
    assert len([f for f in os.listdir(f"{tmp_path}/shelf_events.parquet") if f.endswith(".parquet")]) == 5
    for job in (feed.ingest_shelf_events, feed.upsert_interactions):
        want = _rows(job(spark, sf0001))
        assert want and _rows(job(spark, str(tmp_path))) == want


def test_jobs_share_a_lasting_ingest_and_read_only_what_is_new(spark, sf0001, tmp_path):
    events = read_shelf_events(spark, sf0001)
    source, early = f"{tmp_path}/shelf_events.parquet", events.event_id % 3 == 0
    read_interactions(spark, sf0001).write.parquet(f"{tmp_path}/interactions.parquet")
    want = [_rows(job(spark, sf0001)) for job in (feed.ingest_shelf_events, feed.upsert_interactions)]
    spark.conf.set(feed.FEED_STATE_CONF, f"{tmp_path}/state")

    def batches():
        return {p.name for p in tmp_path.glob("state/*/events/clean/batch=*")}

    try:
        events.where(early).write.parquet(source)
        assert 0 < feed.ingest_shelf_events(spark, str(tmp_path)).count() < len(want[0])
        assert batches() == {"batch=0"}
        events.where(~early).write.mode("append").parquet(source)
        assert _rows(feed.upsert_interactions(spark, str(tmp_path))) == want[1]
        assert _rows(feed.ingest_shelf_events(spark, str(tmp_path))) == want[0]
        assert batches() == {"batch=0", "batch=1"}
    finally:
        spark.conf.unset(feed.FEED_STATE_CONF)


def test_a_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feed.ingest_shelf_events(spark, str(tmp_path))


def test_days_and_hours_are_utc(spark, sf0001):
    def moments():
        hours = feed.hourly_shelf_activity(spark, sf0001).selectExpr("unix_seconds(hour)", "action", "events", "readers", "books")
        return _rows(feed.late_event_counts(spark, sf0001)), _rows(hours)

    want = moments()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert moments() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
