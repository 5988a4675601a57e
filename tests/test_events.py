"""The closed-form event merge against a direct sequential replay of the merge rule."""

import datetime

from shelfwise.sources.tables import INTERACTIONS_SCHEMA
from shelfwise.streaming.events import clean_events, merge_events

T0 = datetime.datetime(2024, 6, 1)


def t(h):
    return T0 + datetime.timedelta(hours=h)


def replay(snapshot_rows, events):
    """Applies events one by one in (event_time, event_id) order, as the merge rule states."""
    state = {}
    for u, b, r, rt, rev, upd in sorted(snapshot_rows, key=lambda x: (x[0], x[1], x[5] is not None, x[5] or T0,
                                                                        x[3] if x[3] is not None else -99,
                                                                        x[2] if x[2] is not None else -99)):
        state[(u, b)] = dict(is_read=r, rating=rt, is_reviewed=rev, updated_at=upd)
    for e in sorted(events, key=lambda e: (e["event_time"], e["event_id"])):
        key = (e["user_id"], e["book_id"])
        cur = state.get(key)
        if cur is not None and cur["updated_at"] is not None and not e["event_time"] > cur["updated_at"]:
            continue
        if e["action"] == "unshelve":
            state.pop(key, None)
            continue
        reviewed = 1 if e["action"] == "review" else (cur["is_reviewed"] if cur else 0)
        state[key] = dict(is_read=e["is_read"], rating=e["rating"], is_reviewed=reviewed, updated_at=e["event_time"])
    return {k: (v["is_read"], v["rating"], v["is_reviewed"], v["updated_at"]) for k, v in state.items()}


def test_merge_matches_replay_on_tricky_cases(spark):
    # Made-up shelf rows and events covering ties, unshelve chains, stale and late events.
    snapshot = [
        (1, 10, 1, 4, 1, t(0)),   # reviewed snapshot pair, later unshelved and re-shelved
        (1, 11, 1, 2, 0, t(5)),   # events older than the snapshot row never apply
        (2, 10, 0, 0, 1, None),   # null updated_at counts oldest
        (2, 12, 1, 3, 0, t(1)),
        (2, 12, 1, 5, 0, t(1)),   # re-rated copy at the same time: higher rating wins
        (3, 13, 1, 1, 1, t(2)),
    ]
    ev = [
        (100, 1, 10, "unshelve", None, None, t(1)),
        (101, 1, 10, "rate", 1, 5, t(2)),
        (102, 1, 11, "rate", 1, 1, t(4)),
        (103, 2, 10, "rate", 1, 3, t(3)),
        (104, 2, 12, "shelve", 1, 4, t(6)),
        (105, 2, 12, "unshelve", None, None, t(6)),   # same time after a shelve: skipped
        (106, 3, 13, "unshelve", None, None, t(7)),
        (107, 3, 13, "unshelve", None, None, t(8)),
        (108, 3, 13, "review", 1, 4, t(8)),           # after an unshelve at the same time: applies
        (109, 3, 13, "rate", 1, 2, t(8)),             # after that: skipped
        (110, 4, 14, "review", 1, 5, t(9)),           # a new pair
        (111, 4, 15, "shelve", 0, 0, t(9)),
        (112, 4, 15, "unshelve", None, None, t(10)),
        (113, 1, 16, "Review ", 1, 5, t(3)),          # made-up messy action text
    ]
    events = [dict(event_id=i, user_id=u, book_id=b, action=a.strip().lower(), is_read=r, rating=rt, event_time=tm)
              for i, u, b, a, r, rt, tm in ev]
    snap_df = spark.createDataFrame(snapshot, INTERACTIONS_SCHEMA)
    ev_df = spark.createDataFrame(
        [(e["event_id"], e["user_id"], e["book_id"], a, e["is_read"], e["rating"], None, None, None,
          e["event_time"], e["event_time"]) for e, (_, _, _, a, *_rest) in zip(events, ev)],
        "event_id bigint, user_id bigint, book_id bigint, action string, is_read int, rating int, shelf string, "
        "note string, client string, event_time timestamp, logged_at timestamp")
    got = {(r.user_id, r.book_id): (r.is_read, r.rating, r.is_reviewed, r.updated_at)
           for r in merge_events(snap_df, clean_events(ev_df)).collect()}
    assert got == replay(snapshot, events)


def test_merge_matches_replay_on_odd_tables(spark, odd):
    from shelfwise.sources.tables import read_interactions, read_shelf_events

    snap = read_interactions(spark, odd)
    ev = clean_events(read_shelf_events(spark, odd))
    got = {(r.user_id, r.book_id): (r.is_read, r.rating, r.is_reviewed, r.updated_at)
           for r in merge_events(snap, ev).collect()}
    snap_rows = [tuple(r) for r in snap.where("user_id is not null and book_id is not null").collect()]
    events = [r.asDict() for r in ev.collect()]
    assert got == replay(snap_rows, events)
