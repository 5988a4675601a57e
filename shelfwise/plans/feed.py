"""Jobs fed by the shelf change feed: ingest, merge, live tables and refreshed lists."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.hashing import cohort
from shelfwise.operators import factors, relevance, topk
from shelfwise.operators.factorize import AlsParams, fit_factors, training_rows
from shelfwise.operators.foldin import solve_vectors
from shelfwise.operators.ordering import number_by
from shelfwise.operators.prepare import DEFAULT_SEED, SPLIT_SALT
from shelfwise.plans.retrieval import exact_lists
from shelfwise.plans.scoring import DEFAULT_MODEL, load_version
from shelfwise.session import run_folder
from shelfwise.sources.model_store import FactorModel, as_sides, load_model, params_frame, save_model
from shelfwise.sources.tables import read_interactions, read_model_runs, read_shelf_events
from shelfwise.streaming import ingest, state
from shelfwise.streaming.events import applied_events, merge_events, start_state

# A pattern, since the stream reader takes a plain path for a folder.
FEED_GLOB = "shelf_events[.]parquet"
# Session setting: a lasting folder in which all jobs share one ingest of each feed.
FEED_STATE_CONF = "spark.shelfwise.feed.dir"
SNAPSHOT_CUT = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def _ingested(spark: SparkSession, data_dir: str, job: str, with_tables: bool = False) -> str:
    """Ingests what is new in the folder's feed; returns the folder of the ingested tables.

    With the setting ``spark.shelfwise.feed.dir`` the tables last: a job goes on
    after the last finished batch, whichever job wrote it. Jobs that share them
    take turns. Without it each call ingests the whole feed into a new folder.
    """
    lasting = spark.conf.get(FEED_STATE_CONF, None)
    if lasting:
        feed = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()
        out = f"{lasting.rstrip('/')}/{feed}/{'live' if with_tables else 'events'}"
    else:
        out = run_folder(spark, job)
    if with_tables:
        snapshot = read_interactions(spark, data_dir)
        state.write_base(spark, snapshot, out)

        def after(batch_id, fresh):
            state.update_tables(spark, snapshot, out, batch_id, fresh)

        ingest.run_ingest(spark, data_dir, out, FEED_GLOB, on_batch=after)
    else:
        ingest.run_ingest(spark, data_dir, out, FEED_GLOB)
    return out


def valid_events(spark: SparkSession, data_dir: str, job: str = "feed") -> DataFrame:
    """Valid, distinct, normalised events of the folder's feed, through the ingest stream."""
    return ingest.clean_table(spark, _ingested(spark, data_dir, job))


def ingest_shelf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean events table produced by streaming the feed."""
    return valid_events(spark, data_dir, "ingest_shelf_events")


def quarantine_shelf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that cannot be applied, with the first failing reason."""
    return ingest.quarantine_table(spark, _ingested(spark, data_dir, "quarantine_shelf_events"))


def merged_state(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    events = events if events is not None else valid_events(spark, data_dir, "merge")
    return merge_events(read_interactions(spark, data_dir), events)


def upsert_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shelf state after merging the clean feed; written as the new snapshot table."""
    out = run_folder(spark, "upsert_interactions")
    merged_state(spark, data_dir).write.mode("overwrite").parquet(f"{out}/interactions")
    return spark.read.parquet(f"{out}/interactions")


def interactions_as_of(spark: SparkSession, data_dir: str,
                       as_of: datetime.datetime = datetime.datetime(2025, 2, 1, tzinfo=datetime.timezone.utc)
                       ) -> DataFrame:
    """The shelf state as it stood at ``as_of`` (events counted by event_time)."""
    events = valid_events(spark, data_dir, "interactions_as_of").where(F.col("event_time") <= F.lit(as_of))
    return merge_events(read_interactions(spark, data_dir), events)


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival: events and how many arrived late or ahead of time."""
    ev = read_shelf_events(spark, data_dir).dropDuplicates(["event_id"])
    delay = (F.unix_micros("logged_at") - F.unix_micros("event_time")) / F.lit(1e6)
    return ev.withColumn("_d", delay).groupBy(ingest.utc_day("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_d") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("_d") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("_d") < 0, 1)).alias("ahead"),
        F.max("_d").cast("double").alias("max_delay_seconds"),
    )


def hourly_shelf_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, readers and books per event-time hour and action, late rows in their own hour."""
    ev = valid_events(spark, data_dir, "hourly_shelf_activity")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    return ev.groupBy(hour.alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("readers"),
        F.countDistinct("book_id").alias("books"),
    )


def streaming_reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct read books per reader, kept current batch by batch as the feed streams in."""
    out = _ingested(spark, data_dir, "streaming_reader_activity", with_tables=True)
    return state.current(spark, f"{out}/activity", "user_id", "num_interaction")


def streaming_book_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books ranked by distinct readers, kept current batch by batch as the feed streams in."""
    out = _ingested(spark, data_dir, "streaming_book_popularity", with_tables=True)
    counts = state.current(spark, f"{out}/popularity", "book_id", "readers")
    return number_by(counts, [F.col("readers").desc(), F.col("book_id").asc()], "rank")


def streaming_active_readers(spark: SparkSession, data_dir: str, more_than: int = 30) -> DataFrame:
    """Readers above the activity cut after the feed, with the moment they first crossed it."""
    out = _ingested(spark, data_dir, "streaming_active_readers", with_tables=True)
    activity = state.current(spark, f"{out}/activity", "user_id", "num_interaction").where(
        F.col("num_interaction") > more_than)
    start = start_state(read_interactions(spark, data_dir))
    applied = applied_events(start, ingest.clean_table(spark, out))
    counts = state.running_counts(start, applied)
    crossed = counts.where((F.col("_start") <= more_than) & (F.col("count_after") > more_than)).groupBy(
        "user_id").agg(F.min_by("event_time", F.struct("event_time", "event_id")).alias("became_active"))
    return activity.join(crossed, "user_id", "left").select("user_id", "num_interaction", "became_active")


def incremental_cohorts(spark: SparkSession, data_dir: str, weights=(0.6, 0.2, 0.2),
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """A fixed train/val/test cohort for readers first seen in the feed."""
    ev = valid_events(spark, data_dir, "incremental_cohorts")
    known = read_interactions(spark, data_dir).select("user_id").where(F.col("user_id").isNotNull()).distinct()
    new = ev.join(known, "user_id", "left_anti").groupBy("user_id").agg(F.min("logged_at").alias("first_seen"))
    return new.select("user_id", cohort(seed, SPLIT_SALT, "user_id", weights).alias("cohort"), "first_seen")


def forward_holdout_metrics(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                            k: int = 500, threshold: int = 3) -> DataFrame:
    """Ranking metrics of a version's lists against books readers rated highly after the snapshot."""
    ev = valid_events(spark, data_dir, "forward_holdout_metrics")
    rows = ev.where(F.col("action").isin("rate", "review") & (F.col("rating") >= threshold)
                    & (F.col("event_time") >= F.lit(SNAPSHOT_CUT)))
    truth = relevance.truth_sets(rows).select("user_id", "books")
    readers, books, _ = load_version(spark, data_dir, model_id)
    lists = exact_lists(readers.join(truth, "user_id"), books, model_id, k, carry=["books"])
    scored = relevance.score_own_truth(lists, k)
    return scored.agg(
        F.avg("ap").alias("map"), F.avg("ndcg_at_k").alias("ndcg_at_k"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("hit_rate"),
        F.count(F.lit(1)).alias("readers_scored"),
    )


def _version_params(spark: SparkSession, data_dir: str, model_id: int):
    row = read_model_runs(spark, data_dir).where(F.col("model_id") == model_id).first()
    return int(row["rank"]), float(row["reg_param"])


def folded_vectors(spark: SparkSession, data_dir: str, merged: DataFrame, model_id: int) -> DataFrame:
    """Vectors for readers without a saved one, from their read, rated rows of the merged state."""
    rank, reg = _version_params(spark, data_dir, model_id)
    readers, books, _ = load_version(spark, data_dir, model_id)
    rows = merged.where((F.col("is_read") == 1) & F.col("rating").isNotNull()).join(
        readers.select("user_id"), "user_id", "left_anti")
    b = factors.maybe_broadcast(books.select("book_id", "features"), 16 + 4 * rank)
    feats = rows.join(b, "book_id").select(F.col("user_id").alias("id"), "features", "rating")
    return solve_vectors(feats, rank, reg).select(F.col("id").alias("user_id"), "features", "n_rows")


def fold_in_readers(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Least-squares vectors for readers lacking a saved one, book vectors held fixed."""
    return folded_vectors(spark, data_dir, merged_state(spark, data_dir), model_id)


def refresh_recommendations(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                            k: int = 10) -> DataFrame:
    """Top-k unseen books for readers touched by the feed, saved or folded-in vectors."""
    out = run_folder(spark, "refresh_recommendations")
    ev = valid_events(spark, data_dir, "refresh_recommendations")
    merged = merge_events(read_interactions(spark, data_dir), ev).cache()
    touched = ev.select("user_id").distinct()
    readers, books, _ = load_version(spark, data_dir, model_id)
    saved = readers.join(touched, "user_id", "left_semi").withColumn("folded", F.lit(False))
    saved = saved.withColumn("features", F.transform("features", lambda x: x.cast("double")))
    folded = folded_vectors(spark, data_dir, merged, model_id).join(touched, "user_id", "left_semi").select(
        "user_id", "features", F.lit(True).alias("folded"))
    saved.unionByName(folded).write.mode("overwrite").parquet(f"{out}/vectors")
    vecs = spark.read.parquet(f"{out}/vectors")
    seen = merged.join(touched, "user_id", "left_semi").select("user_id", "book_id")
    lists = exact_lists(vecs.select("user_id", "features"), books, model_id, k, exclude=seen)
    ranked = topk.explode_ranked(lists, ["user_id"]).join(vecs.select("user_id", "folded"), "user_id")
    # Lists keyed by reader; a later refresh overwrites the table.
    ranked.write.mode("overwrite").parquet(f"{out}/lists")
    return spark.read.parquet(f"{out}/lists").select("user_id", "rank", "book_id", "score", "folded")


def retrain_after_merge(spark: SparkSession, data_dir: str, rank: int = 20, reg_param: float = 0.05,
                        max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Retrains on the merged shelf state and saves the result as a new model version."""
    out = run_folder(spark, "retrain_after_merge")
    merged = merged_state(spark, data_dir)
    readers, books = fit_factors(training_rows(merged), AlsParams(rank, reg_param, max_iter, seed))
    new_id = (read_model_runs(spark, data_dir).agg(F.max("model_id")).first()[0] or 0) + 1
    save_model(FactorModel(readers, books, params_frame(spark, new_id, rank, reg_param, max_iter, seed,
                                                        "retrained on the merged shelf state")), f"{out}/model")
    return as_sides(load_model(spark, f"{out}/model"))


def _rated(df: DataFrame) -> DataFrame:
    return df.where((F.col("is_read") == 1) & F.col("rating").isNotNull())


def online_factor_updates(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Reader and book vectors updated batch by batch from the feed, without full retraining.

    For each micro-batch of clean events, the touched readers get a new vector
    from their merged shelf rows with the version's book vectors held fixed,
    then the touched books get a new vector from their rows with the current
    reader vectors held fixed: one alternating least-squares sweep limited to
    what the batch changed. Updates are written per batch
    (``<out>/vectors/batch=<id>``, overwrite on replay); the current vector of
    an id is its latest update, else its saved vector.
    """
    rank, reg = _version_params(spark, data_dir, model_id)
    readers, books, _ = load_version(spark, data_dir, model_id)
    snapshot = read_interactions(spark, data_dir)
    out = run_folder(spark, "online_factor_updates")
    vec_path = f"{out}/vectors"
    # an empty first entry, so that there is a table to read also before any batch and after an empty feed
    spark.createDataFrame([], "side string, id bigint, features array<double>").write.parquet(f"{vec_path}/batch=-1")

    def current_vectors(side: str, base: DataFrame, id_col: str, batch_id: int) -> DataFrame:
        base = base.select(F.col(id_col).alias("id"), F.transform("features", lambda x: x.cast("double"))
                           .alias("features"), F.lit(-1).cast("bigint").alias("batch"))
        if batch_id > 0:
            done = spark.read.option("basePath", vec_path).parquet(vec_path).where(
                (F.col("side") == side) & (F.col("batch") < batch_id)).select("id", "features", "batch")
            base = base.unionByName(done)
        return base.groupBy("id").agg(F.max_by("features", "batch").alias("features"))

    def after(batch_id: int, fresh: DataFrame) -> None:
        events = ingest.clean_table(spark, out)
        touched_r = fresh.select("user_id").distinct()
        touched_b = fresh.select("book_id").distinct()
        rows_r = merge_events(snapshot.join(touched_r, "user_id", "left_semi"),
                              events.join(touched_r, "user_id", "left_semi"))
        bvec = current_vectors("book", books, "book_id", batch_id)
        new_r = solve_vectors(_rated(rows_r).join(bvec.withColumnRenamed("id", "book_id"), "book_id").select(
            F.col("user_id").alias("id"), "features", "rating"), rank, reg)
        rvec = current_vectors("reader", readers, "user_id", batch_id).join(new_r.select("id"), "id", "left_anti") \
            .unionByName(new_r.select("id", "features"))
        rows_b = merge_events(snapshot.join(touched_b, "book_id", "left_semi"),
                              events.join(touched_b, "book_id", "left_semi"))
        new_b = solve_vectors(_rated(rows_b).join(rvec.withColumnRenamed("id", "user_id"), "user_id").select(
            F.col("book_id").alias("id"), "features", "rating"), rank, reg)
        upd = new_r.select(F.lit("reader").alias("side"), "id", "features").unionByName(
            new_b.select(F.lit("book").alias("side"), "id", "features"))
        upd.write.mode("overwrite").parquet(f"{vec_path}/batch={batch_id}")

    ingest.run_ingest(spark, data_dir, out, FEED_GLOB, on_batch=after)
    updates = spark.read.option("basePath", vec_path).parquet(vec_path)
    latest = updates.groupBy("side", "id").agg(F.max_by("features", "batch").alias("features"),
                                                F.max("batch").alias("batch"))
    return latest.select("side", "id", "features", "batch")
