"""Jobs that edit the likes graph with the like-edit log.

Every job starts from the graph built from the ratings file, applies the
whole log (or only one kind of edit), writes the new graph and the rejected
edits as new snapshots and returns the graph as documents
``(kind, id, linked)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import graph_edits as GE
from reelspark.operators import preselection as PS
from reelspark.plans.likes_jobs import like_graph
from reelspark.sources.store import Store
from reelspark.sources.tables import read_table


def start_graph(spark: SparkSession, table_dir: str) -> GE.Graph:
    """The likes graph of the ratings file as links and id sets."""
    g = like_graph(spark, table_dir)
    return GE.Graph(g.edges.select("user_id", "movie_id"), g.users, g.movies)


def write_graph(store: Store, applied: GE.Applied) -> GE.Graph:
    """Write links, id sets, both document sides and the rejected edits as new snapshots."""
    g = applied.graph
    links = store.write_snapshot(g.links, "graph_links", cluster_by=["user_id"])
    users = store.write_snapshot(g.users, "graph_users", cluster_by=["user_id"])
    movies = store.write_snapshot(g.movies, "graph_movies", cluster_by=["movie_id"])
    stored = GE.Graph(links, users, movies)
    store.write_snapshot(GE.linked_lists(links, users, "user_id", "movie_id", "liked_movies"),
                         "user_documents", cluster_by=["user_id"])
    store.write_snapshot(GE.linked_lists(links, movies, "movie_id", "user_id", "liked_by"),
                         "movie_documents", cluster_by=["movie_id"])
    store.write_snapshot(applied.rejected, "rejected_edits")
    return stored


def edited_graph(spark: SparkSession, table_dir: str, actions: list[str] | None = None,
                 store: Store | None = None) -> GE.Graph:
    """Apply the edit log (only ``actions`` when given) and write the result."""
    tag = "all" if actions is None else "-".join(actions)
    store = store or Store.for_job(spark, f"like_edits-{tag}", table_dir)
    edits = read_table(spark, table_dir, "like_edits")
    if actions is not None:
        edits = edits.where(F.col("action").isin(*actions))
    return write_graph(store, GE.apply_edits(start_graph(spark, table_dir), edits))


def _documents(spark: SparkSession, table_dir: str, actions: list[str] | None) -> DataFrame:
    """The written documents of both sides as (kind, id, linked), read back from the store."""
    tag = "all" if actions is None else "-".join(actions)
    store = Store.for_job(spark, f"like_edits-{tag}", table_dir)
    edited_graph(spark, table_dir, actions, store)
    users = store.read("user_documents").select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                                F.col("liked_movies").alias("linked"))
    movies = store.read("movie_documents").select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"),
                                                  F.col("liked_by").alias("linked"))
    return users.unionByName(movies)


def apply_like_edits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the whole edit log, applied in edit order."""
    return _documents(spark, table_dir, None)


def put_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the put_user edits: users' links overwritten, unknown movies created."""
    return _documents(spark, table_dir, ["put_user"])


def put_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the put_movie edits: movies' likers overwritten, unknown users created."""
    return _documents(spark, table_dir, ["put_movie"])


def add_user_likes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the add_user_likes edits."""
    return _documents(spark, table_dir, ["add_user_likes"])


def remove_user_likes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the remove_user_likes edits."""
    return _documents(spark, table_dir, ["remove_user_likes"])


def add_movie_likers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the add_movie_likers edits; edits of unknown movies are rejected."""
    return _documents(spark, table_dir, ["add_movie_likers"])


def remove_movie_likers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the remove_movie_likers edits."""
    return _documents(spark, table_dir, ["remove_movie_likers"])


def bulk_replace_user_likes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the replace_user_likes entries, validated against existing nodes."""
    return _documents(spark, table_dir, ["replace_user_likes"])


def bulk_replace_movie_likers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the replace_movie_likers entries, validated against existing nodes."""
    return _documents(spark, table_dir, ["replace_movie_likers"])


def delete_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the delete_user edits; movies stay."""
    return _documents(spark, table_dir, ["delete_user"])


def delete_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    """The graph after the delete_movie edits; users stay."""
    return _documents(spark, table_dir, ["delete_movie"])


def like_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movies each like-list replacement adds and removes against the built graph."""
    edits = read_table(spark, table_dir, "like_edits").where(F.col("action") == "replace_user_likes")
    return GE.like_diff(edits, start_graph(spark, table_dir).links)


def like_union(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's liked movies merged with all movies added to the user by edits."""
    g = start_graph(spark, table_dir)
    edits = read_table(spark, table_dir, "like_edits").where(F.col("action") == "add_user_likes")
    return GE.like_union(g.links, g.users, edits)


def invert_like_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Movie documents of the edited graph derived from its user documents."""
    g = edited_graph(spark, table_dir)
    user_docs = GE.linked_lists(g.links, g.users, "user_id", "movie_id", "liked_movies")
    return GE.invert_user_lists(user_docs, g.movies)


def preselection_after_edits(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None,
                             cap: int = PS.DEFAULT_CAP) -> DataFrame:
    """User preselection over the graph after all edits (default seeds: user ids divisible by 97)."""
    g = edited_graph(spark, table_dir)
    if seeds is None:
        seeds = g.users.where(F.col("user_id") % 97 == 0)
    return PS.preselection(g.links, seeds, "user_id", cap)


def move_collection(store: Store, source: str, target: str, key: str) -> DataFrame:
    """Move every document of ``source`` into ``target``, replacing same-key ones, then drop ``source``."""
    moved = store.upsert(store.read(source), target, [key])
    store.drop(source)
    return moved
