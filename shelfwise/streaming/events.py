"""Rules of the shelf change feed: validation and merging into the shelf state.

Merge semantics. Per (reader, book) pair, events apply in event_time order,
ties by event_id. An event applies only when its event_time is later than the
pair's current updated_at (null counts oldest) or the pair is absent. shelve,
rate and review set is_read, rating and updated_at (review also sets
is_reviewed to 1; a new pair starts with 0); unshelve removes the pair.

The sequential rule has a closed form that makes the merge a few keyed
aggregates instead of a per-pair loop, and makes the result independent of
arrival order and batching:

* events at or before the snapshot row's updated_at never apply;
* among events sharing one event_time, the unshelves before the first
  non-unshelve apply, then that first non-unshelve, and nothing after it;
* the final state is given by the last applied event; is_reviewed is 1 when a
  review applied after the last applied unshelve, else the snapshot value if
  no unshelve applied, else 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.quality import latest_per_pair

ACTIONS = ("shelve", "rate", "review", "unshelve")


def normalized_action(col: str = "action") -> Column:
    """The action with surrounding white space (tabs included) removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def event_reason(action: Column | None = None) -> Column:
    """The first reason an event cannot be applied, or null for a valid event."""
    a = action if action is not None else normalized_action()
    not_unshelve = a != F.lit("unshelve")
    return (
        F.when(a.isNull() | ~a.isin(*ACTIONS), F.lit("bad_action"))
        .when(F.col("book_id").isNull(), F.lit("null_book"))
        .when(not_unshelve & (F.col("is_read").isNull() | ~F.col("is_read").isin(0, 1)), F.lit("bad_is_read"))
        .when(not_unshelve & (F.col("rating").isNull() | (F.col("rating") < 0) | (F.col("rating") > 5)),
              F.lit("bad_rating"))
    )


def judge_events(events: DataFrame) -> DataFrame:
    """Adds the normalised action as ``action_norm`` and the failure ``reason``."""
    return events.withColumn("action_norm", normalized_action()).withColumn(
        "reason", event_reason(F.col("action_norm"))
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Valid events, one per event_id, with the action normalised (a static table)."""
    judged = judge_events(events.dropDuplicates(["event_id"]))
    return judged.where(F.col("reason").isNull()).withColumn("action", F.col("action_norm")).drop(
        "action_norm", "reason"
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Events that cannot be applied, one per event_id, with the reason and the raw action."""
    judged = judge_events(events.dropDuplicates(["event_id"]))
    return judged.where(F.col("reason").isNotNull()).select(
        "event_id", "user_id", "reason", F.col("action").alias("raw_action"), "logged_at"
    )


def start_state(snapshot: DataFrame) -> DataFrame:
    """The snapshot as one row per pair (latest updated_at, then higher rating and flags)."""
    cols = ["user_id", "book_id", "is_read", "rating", "is_reviewed", "updated_at"]
    return latest_per_pair(snapshot.select(*cols)).select(*cols)


def applied_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """Events that apply to the start state, with the pair's snapshot columns attached.

    ``events`` are valid, distinct, normalised events. Adds ``in_snap`` and
    ``snap_reviewed``, ``snap_read`` from the start state.
    """
    snap = state.select(
        "user_id", "book_id", F.col("updated_at").alias("_t0"), F.col("is_reviewed").alias("snap_reviewed"),
        F.col("is_read").alias("snap_read"), F.lit(True).alias("in_snap"),
    )
    ev = events.select("event_id", "user_id", "book_id", "action", "is_read", "rating", "event_time")
    e = ev.join(snap, ["user_id", "book_id"], "left").where(
        F.col("in_snap").isNull() | F.col("_t0").isNull() | (F.col("event_time") > F.col("_t0"))
    )
    tie = Window.partitionBy("user_id", "book_id", "event_time")
    first_set = F.min(F.when(F.col("action") != "unshelve", F.col("event_id"))).over(tie)
    e = e.withColumn("_fn", first_set)
    applies = ((F.col("action") == "unshelve") & (F.col("_fn").isNull() | (F.col("event_id") < F.col("_fn")))) | (
        F.col("event_id") == F.col("_fn")
    )
    return e.where(applies).drop("_fn", "_t0").withColumn("in_snap", F.coalesce("in_snap", F.lit(False)))


def _order_key(*cols: str) -> Column:
    """(event_time, event_id, ...) as a struct: max() picks the last event in apply order."""
    return F.struct(F.col("event_time"), F.col("event_id"), *[F.col(c) for c in cols])


def merge_events(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """The shelf state after applying ``events`` (valid, distinct) to the snapshot."""
    state = start_state(snapshot)
    applied = applied_events(state, events)
    per_pair = applied.groupBy("user_id", "book_id").agg(
        F.max(_order_key("action", "is_read", "rating")).alias("_last"),
        F.max(F.when(F.col("action") == "unshelve", _order_key())).alias("_unshelve"),
        F.max(F.when(F.col("action") == "review", _order_key())).alias("_review"),
        F.first("in_snap").alias("in_snap"),
        F.first("snap_reviewed").alias("snap_reviewed"),
    )
    reviewed = F.when(
        F.col("_review").isNotNull() & (F.col("_unshelve").isNull() | (F.col("_review") > F.col("_unshelve"))),
        F.lit(1),
    ).when(F.col("_unshelve").isNull() & F.col("in_snap"), F.col("snap_reviewed")).otherwise(F.lit(0))
    changed = per_pair.where(F.col("_last.action") != "unshelve").select(
        "user_id", "book_id",
        F.col("_last.is_read").alias("is_read"),
        F.col("_last.rating").alias("rating"),
        reviewed.cast("int").alias("is_reviewed"),
        F.col("_last.event_time").alias("updated_at"),
    )
    untouched = state.join(per_pair.select("user_id", "book_id"), ["user_id", "book_id"], "left_anti")
    return untouched.unionByName(changed)
