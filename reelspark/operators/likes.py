"""The user-movie likes graph.

A rating line counts when user, movie and a numeric rating are present;
zeros, repeated lines and genre-less movies count. With mean(u) the mean of
u's counting ratings, score(u, m) = (mean of u's ratings of m) - mean(u), and
u likes m when the pair mean is strictly above the user mean.

The graph is one edge table ``likes(user_id, movie_id, score)`` plus the id
tables ``users`` and ``movies`` (every id with a counting line). Both
document sides (a user's liked movies, a movie's likers) are views of the
edge table, so they can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.columns import counts_for_likes
from reelspark.operators.sequencing import rank_within

_EDGE = "struct<neg_score:double,other:bigint>"


def counting_lines(lines: DataFrame) -> DataFrame:
    """Rating lines that take part in the likes graph."""
    return lines.where(counts_for_likes(F.col("user_id"), F.col("movie_id"), F.col("rating")))


def user_mean(lines: DataFrame) -> DataFrame:
    """Mean of each user's counting ratings (zeros included) and their number."""
    return (counting_lines(lines).groupBy("user_id")
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("rating_count")))


def user_centered_rating(lines: DataFrame) -> DataFrame:
    """Each counting line with rating - mean(user).

    The user means are one row per user, joined back on user_id; adaptive
    execution splits the partition of a user with very many lines.
    """
    counted = counting_lines(lines)
    means = user_mean(lines).select("user_id", "mean_rating")
    return (counted.join(means, "user_id", "inner")
            .select("line_no", "user_id", "movie_id", "rating",
                    (F.col("rating") - F.col("mean_rating")).alias("centered")))


def pair_totals(lines: DataFrame) -> DataFrame:
    """Sum and number of the counting ratings of every (user, movie) pair."""
    return counting_lines(lines).groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("rating_count"))


def scores_of_pairs(totals: DataFrame) -> DataFrame:
    """Pair mean - user mean of every pair, and whether the user likes the movie."""
    means = totals.groupBy("user_id").agg((F.sum("total") / F.sum("rating_count")).alias("_umean"))
    pair_mean = F.col("total") / F.col("rating_count")
    return totals.join(means, "user_id", "inner").select(
        "user_id", "movie_id", (pair_mean - F.col("_umean")).alias("score"), "rating_count",
        (pair_mean > F.col("_umean")).alias("_likes"))


def user_movie_scores(lines: DataFrame) -> DataFrame:
    """Sparse user x movie matrix: pair mean - user mean, and the pair's line count.

    User means come from the pair sums, so the ratings are read and shuffled
    once; both steps combine map-side before they shuffle.
    """
    return scores_of_pairs(pair_totals(lines))


def added_ratings(totals: DataFrame, more: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of the users who have ``more`` ratings, before and after these are added.

    Both arguments are pair totals. No other user's scores can change.
    """
    users = more.select("user_id").distinct()
    before = totals.join(users, "user_id", "left_semi")
    after = before.unionByName(more).groupBy("user_id", "movie_id").agg(
        F.sum("total").alias("total"), F.sum("rating_count").alias("rating_count"))
    return scores_of_pairs(before), scores_of_pairs(after)


def changed_likes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Likes that appeared or vanished between two states of the same users' scores."""
    liked = before.where("_likes").select("user_id", "movie_id", F.lit(True).alias("_liked"))
    both = after.join(liked, ["user_id", "movie_id"], "left").withColumn("_liked", F.coalesce("_liked", F.lit(False)))
    return both.where("_likes <> _liked").select(
        "user_id", "movie_id", F.when(F.col("_likes"), F.lit("added")).otherwise(F.lit("removed")).alias("change"), "score")


def like_edges(scores: DataFrame) -> DataFrame:
    """The likes: pairs whose mean is strictly above the user's mean."""
    return scores.where(F.col("_likes")).select("user_id", "movie_id", "score")


def graph_users(lines: DataFrame) -> DataFrame:
    return counting_lines(lines).select("user_id").distinct()


def graph_movies(lines: DataFrame) -> DataFrame:
    return counting_lines(lines).select("movie_id").distinct()


def _documents(edges: DataFrame, ids: DataFrame, id_col: str, other_col: str, out_col: str) -> DataFrame:
    """One row per id: the other side's ids by score descending, then id ascending.

    Ids without edges are unioned in with a NULL entry that collect_list
    skips, so every id gets a list (possibly empty) from one aggregation.
    """
    entries = edges.select(F.col(id_col), F.struct((-F.col("score")).alias("neg_score"),
                                                   F.col(other_col).alias("other")).alias("_e"))
    blanks = ids.select(F.col(id_col), F.lit(None).cast(_EDGE).alias("_e"))
    grouped = entries.unionByName(blanks).groupBy(id_col).agg(F.collect_list("_e").alias("_es"))
    return grouped.select(id_col, F.transform(F.array_sort("_es"), lambda e: e["other"]).alias(out_col))


def user_like_lists(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Per graph user, liked movies by score descending then movie id; [] if none."""
    return _documents(edges, users, "user_id", "movie_id", "liked_movies")


def movie_liker_lists(edges: DataFrame, movies: DataFrame) -> DataFrame:
    """Per graph movie, likers by score descending then user id; [] if none."""
    return _documents(edges, movies, "movie_id", "user_id", "liked_by")


def ranked_likes(edges: DataFrame) -> DataFrame:
    """Rank of each like within its user and within its movie (score desc, id asc)."""
    by_user = rank_within(edges, ["user_id"], [F.col("score").desc(), F.col("movie_id")], "user_rank")
    return rank_within(by_user, ["movie_id"], [F.col("score").desc(), F.col("user_id")], "movie_rank").select(
        "user_id", "movie_id", "score", "user_rank", "movie_rank")


def lookup_documents(documents: DataFrame, id_col: str, seeds: DataFrame) -> DataFrame:
    """Documents whose id is among the seeds; unknown seeds give no row."""
    wanted = seeds.select(F.col(id_col).cast("bigint")).where(F.col(id_col).isNotNull()).distinct()
    return documents.join(wanted, id_col, "left_semi")


def documents_matching_any(user_docs: DataFrame, edges: DataFrame, movies: DataFrame,
                           exclude: int | None) -> DataFrame:
    """User documents that like any of ``movies``, other than ``exclude``.

    The overlap test is an equi-join on the edge table (an inverted index),
    not an array comparison per document pair.
    """
    wanted = movies.select(F.col("movie_id").cast("bigint")).distinct()
    hits = edges.join(wanted, "movie_id", "left_semi").select("user_id").distinct()
    if exclude is not None:
        hits = hits.where(F.col("user_id") != F.lit(exclude))
    return user_docs.join(hits, "user_id", "left_semi")
