"""The ingest stream: exact dedupe, full coverage, and restart without loss or repeats."""

import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.sources.tables import read_shelf_events
from shelfwise.streaming import ingest
from shelfwise.streaming.events import clean_events, quarantined_events


def _landing(spark, folder, parts):
    """Writes the feed as several files (cut by logged_at order) into a new landing folder."""
    land = tempfile.mkdtemp(prefix="landing-")
    ev = read_shelf_events(spark, folder).orderBy("logged_at", "event_id")
    rows = ev.collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, ev.schema).coalesce(1).write.parquet(f"{land}/part{i:03d}")
        for f in os.listdir(f"{land}/part{i:03d}"):
            if f.endswith(".parquet"):
                os.rename(f"{land}/part{i:03d}/{f}", f"{land}/feed-{i:03d}.parquet")
    return land


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_equals_static_rules_and_survives_restart(spark, odd):
    land = _landing(spark, odd, 4)
    out = tempfile.mkdtemp(prefix="ingest-")
    # First run sees two files per batch and is stopped after the first two files' worth.
    first = sorted(f for f in os.listdir(land) if f.startswith("feed-"))
    hidden = tempfile.mkdtemp(prefix="hidden-")
    for f in first[2:]:
        os.rename(f"{land}/{f}", f"{hidden}/{f}")
    ingest.run_ingest(spark, land, out, "feed-*.parquet", max_files_per_trigger=1)
    for f in first[2:]:
        os.rename(f"{hidden}/{f}", f"{land}/{f}")
    ingest.run_ingest(spark, land, out, "feed-*.parquet", max_files_per_trigger=1)

    clean = ingest.clean_table(spark, out)
    quarantine = ingest.quarantine_table(spark, out)
    raw = read_shelf_events(spark, odd)
    want_clean = clean_events(raw)
    want_bad = quarantined_events(raw)
    assert clean.count() == clean.select("event_id").distinct().count()
    assert _rows(clean) == _rows(want_clean.select(*clean.columns))
    assert _rows(quarantine) == _rows(want_bad.select(*quarantine.columns))
    every = raw.select("event_id").distinct().count()
    assert clean.count() + quarantine.count() == every
    assert clean.join(quarantine, "event_id").count() == 0


def test_quarantine_reasons_in_order(spark):
    # Made-up feed rows, one per rule.
    rows = [
        (1, 7, 1, "like", 1, 3), (2, 7, None, "rate", 1, 3), (3, 7, 1, " RATE\t", None, 3),
        (4, 7, 1, "rate", 1, 9), (5, 7, 1, "unshelve", None, None), (6, 7, 1, "shelve", 2, 3),
    ]
    df = spark.createDataFrame(
        [(i, u, b, a, r, rt, None, None, None, None, None) for i, u, b, a, r, rt in rows],
        "event_id bigint, user_id bigint, book_id bigint, action string, is_read int, rating int, shelf string, "
        "note string, client string, event_time timestamp, logged_at timestamp")
    got = {r.event_id: r.reason for r in quarantined_events(df).collect()}
    assert got == {1: "bad_action", 2: "null_book", 3: "bad_is_read", 4: "bad_rating", 6: "bad_is_read"}
    assert [r.event_id for r in clean_events(df).collect()] == [5]
