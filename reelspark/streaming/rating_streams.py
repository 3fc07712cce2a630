"""Streams that keep rating tables current: keyed posts and running profile totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.messages import parse_post_bodies
from reelspark.operators.feed import parse_feed
from reelspark.operators.genres import genres_per_movie
from reelspark.operators.joins import bounded_broadcast
from reelspark.sources.store import Store
from reelspark.streaming.feed_streams import batch_folder, run_stream

KEYED_COLUMNS = ["user_id", "movie_id", "rating", "post_id", "genres"]


def parse_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid posts, quarantined posts) of rating API bodies."""
    parsed = parse_post_bodies(posts.select("post_id", "received_at", "body"))
    valid = parsed.where(F.col("_p.reason").isNull()).select(
        "_p.user_id", "_p.movie_id", "_p.rating", "post_id", "_p.genres")
    rejected = parsed.where(F.col("_p.reason").isNotNull()).select(
        "post_id", "received_at", "body", F.col("_p.reason").alias("reason"))
    return valid, rejected


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The row with the greatest post_id of every (user_id, movie_id)."""
    latest = rows.groupBy("user_id", "movie_id").agg(
        F.max_by(F.struct(*[c for c in KEYED_COLUMNS if c not in ("user_id", "movie_id")]), "post_id").alias("_r"))
    return latest.select("user_id", "movie_id", "_r.*")


def keep_keyed_ratings(stream: DataFrame, store: Store, name: str = "keyed_posts",
                       available_now: bool = True, timeout_s: float | None = None):
    """Maintain the keyed ratings table from arriving posts, latest post_id winning.

    Each micro-batch reduces its posts to the latest per key and writes them
    to its own ``batch_id`` folder (overwritten on replay). The current table
    is the latest row per key over all batch folders; ``compact_keyed`` folds
    them into a snapshot.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok, bad = parse_posts(batch)
        latest_per_key(ok).write.mode("overwrite").parquet(batch_folder(store, f"{name}_updates", batch_id))
        bad.write.mode("overwrite").parquet(batch_folder(store, f"{name}_quarantine", batch_id))
        batch.unpersist()

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", store.table_dir(name + "_checkpoint")))
    return run_stream(writer, available_now, timeout_s)


def current_keyed(store: Store, name: str = "keyed_posts") -> DataFrame:
    """The keyed ratings table: the latest update of every key."""
    updates = store.spark.read.parquet(store.table_dir(f"{name}_updates")).drop("batch_id")
    return latest_per_key(updates)


def compact_keyed(store: Store, name: str = "keyed_posts") -> DataFrame:
    """Fold all update batches into one keyed snapshot."""
    return store.write_snapshot(current_keyed(store, name), name, cluster_by=["user_id"])


def profile_totals_stream(stream: DataFrame, pairs: DataFrame) -> DataFrame:
    """Running (user_id, genre) sums and counts of valid queue ratings.

    Genres come from a static join with the per-movie genre lists. Messages
    of genre-less movies keep a NULL genre so that their user stays known.
    Zero ratings count for the user but not in the genre sums. No watermark:
    every message counts however late it arrives, and the state holds one
    row per user and genre.
    """
    valid, _ = parse_feed(stream)
    per_movie = bounded_broadcast(genres_per_movie(pairs))
    tagged = valid.select("user_id", "movie_id", "rating").join(per_movie, "movie_id", "left")
    exploded = tagged.select("user_id", "rating", F.explode_outer("genres").alias("genre"))
    counted = F.col("genre").isNotNull() & (F.col("rating") != F.lit(0.0))
    return exploded.groupBy("user_id", "genre").agg(
        F.sum(F.when(counted, F.col("rating")).otherwise(F.lit(0.0))).alias("total"),
        F.count(F.when(counted, F.lit(1))).alias("n"))


def keep_profile_totals(totals: DataFrame, store: Store, name: str = "profile_totals",
                        available_now: bool = True, timeout_s: float | None = None):
    """Write the changed totals of each micro-batch (update mode) to its batch folder."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            batch_folder(store, f"{name}_updates", batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", store.table_dir(name + "_checkpoint")))
    return run_stream(writer, available_now, timeout_s)


def current_totals(store: Store, name: str = "profile_totals") -> DataFrame:
    """Latest totals of every (user, genre): the row of the newest batch that changed it."""
    updates = store.spark.read.parquet(store.table_dir(f"{name}_updates")).drop("batch_id")
    latest = updates.groupBy("user_id", "genre").agg(F.max_by(F.struct("total", "n"), "_batch").alias("_t"))
    return latest.select("user_id", "genre", "_t.total", "_t.n")
