"""Likes-graph and preselection jobs over a folder of raw tables.

Each job takes ``(spark, table_dir)`` and returns one DataFrame. The graph
is built from ``rated_movies``; ``build_like_graph`` also writes the edge
table, the id tables and both document collections to the store.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import likes as L
from reelspark.operators import preselection as PS
from reelspark.operators.genres import rating_lines
from reelspark.plans.stream_jobs import VALID_FEED_CTE
from reelspark.sources.store import Store
from reelspark.sources.tables import read_stream_table, read_table
from reelspark.streaming import feed_streams as FS


class LikeGraph(NamedTuple):
    edges: DataFrame   # user_id, movie_id, score
    users: DataFrame   # user_id
    movies: DataFrame  # movie_id


def like_graph(spark: SparkSession, table_dir: str) -> LikeGraph:
    """The likes graph of the ratings file (not written anywhere)."""
    lines = rating_lines(read_table(spark, table_dir, "rated_movies"))
    return LikeGraph(L.like_edges(L.user_movie_scores(lines)), L.graph_users(lines), L.graph_movies(lines))


def write_like_graph(store: Store, graph: LikeGraph) -> LikeGraph:
    """Write edges, id tables and both document collections; return the stored graph.

    Tables are clustered by their lookup id so that id lookups skip files.
    """
    edges = store.write_snapshot(graph.edges, "likes", cluster_by=["user_id"])
    users = store.write_snapshot(graph.users, "users", cluster_by=["user_id"])
    movies = store.write_snapshot(graph.movies, "movies", cluster_by=["movie_id"])
    store.write_snapshot(L.user_like_lists(edges, users), "user_documents", cluster_by=["user_id"])
    store.write_snapshot(L.movie_liker_lists(edges, movies), "movie_documents", cluster_by=["movie_id"])
    return LikeGraph(edges, users, movies)


def _graph_store(spark: SparkSession, table_dir: str) -> Store:
    return Store.for_job(spark, "likes_graph", table_dir)


def build_like_graph(spark: SparkSession, table_dir: str, store: Store | None = None) -> DataFrame:
    """Build the graph, write its tables and documents, and return the like edges.

    The ratings are read once, for the pair totals; everything else comes from these.
    """
    store = store or _graph_store(spark, table_dir)
    totals = store.write_snapshot(L.pair_totals(_lines(spark, table_dir)), "pair_totals", cluster_by=["user_id"])
    graph = LikeGraph(L.like_edges(L.scores_of_pairs(totals)), totals.select("user_id").distinct(),
                      totals.select("movie_id").distinct())
    return write_like_graph(store, graph).edges


def _stored_graph(spark: SparkSession, table_dir: str, store: Store | None = None) -> Store:
    """The store of the last graph built, by whichever process; builds it if there is none."""
    store = store or _graph_store(spark, table_dir)
    if not store.exists("movie_documents"):
        build_like_graph(spark, table_dir, store)
    return store


def refresh_like_graph(spark: SparkSession, table_dir: str, store: Store | None = None) -> DataFrame:
    """Add the queue's ratings to the stored graph; returns the likes that this adds or removes.

    Starts from the graph built from the ratings file. The queue is consumed as a
    checkpointed stream, so no run counts a message twice. Scores are computed anew
    only for users with ratings on the queue, and documents only where one of these
    users appears. The result goes to the tables ``current_likes``,
    ``current_user_documents`` and ``current_movie_documents``.
    """
    store = _stored_graph(spark, table_dir, store)
    FS.consume_feed(read_stream_table(spark, table_dir, "rating_feed"), store, "graph_feed")
    queued = L.pair_totals(FS.read_batches(store, "graph_feed_log"))
    queued = store.write_snapshot(queued, "queue_pair_totals", cluster_by=["user_id"])
    before, after = L.added_ratings(store.read("pair_totals"), queued)
    after = store.write_snapshot(after, "refreshed_scores", cluster_by=["user_id"])
    users, edges = after.select("user_id").distinct(), L.like_edges(after)

    likes = store.write_snapshot(store.read("likes").join(users, "user_id", "left_anti").unionByName(edges),
                                 "current_likes", cluster_by=["user_id"])
    documents = store.read("user_documents").join(users, "user_id", "left_anti")
    store.write_snapshot(documents.unionByName(L.user_like_lists(edges, users)), "current_user_documents",
                         cluster_by=["user_id"])
    movies = after.select("movie_id").distinct()
    documents = store.read("movie_documents").join(movies, "movie_id", "left_anti")
    store.write_snapshot(
        documents.unionByName(L.movie_liker_lists(likes.join(movies, "movie_id", "left_semi"), movies)),
        "current_movie_documents", cluster_by=["movie_id"])
    return L.changed_likes(before, after)


def _lines(spark, table_dir):
    return rating_lines(read_table(spark, table_dir, "rated_movies"))


def user_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean of all a user's ratings, zeros included."""
    return L.user_mean(_lines(spark, table_dir))


def user_centered_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each counting rating line minus its user's mean."""
    return L.user_centered_rating(_lines(spark, table_dir))


def user_movie_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sparse user x movie matrix of centred ratings."""
    return L.user_movie_scores(_lines(spark, table_dir)).drop("_likes")


def like_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """User-movie pairs with a strictly positive centred score."""
    return like_graph(spark, table_dir).edges


def user_like_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per graph user, liked movies by score."""
    g = like_graph(spark, table_dir)
    return L.user_like_lists(g.edges, g.users)


def movie_liker_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per graph movie, its likers by score."""
    g = like_graph(spark, table_dir)
    return L.movie_liker_lists(g.edges, g.movies)


def ranked_likes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank of each like within its user and its movie."""
    return L.ranked_likes(like_graph(spark, table_dir).edges)


def _user_seeds_97(ids: DataFrame, col: str) -> DataFrame:
    return ids.where(F.col(col) % 97 == 0).select(col)


def user_document(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """User documents of requested ids (default: ids divisible by 97, plus -1)."""
    documents = _stored_graph(spark, table_dir).read("user_documents")
    if seeds is None:
        rated = read_table(spark, table_dir, "rated_movies")
        seeds = (rated.select(F.col("userID").alias("user_id")).where(F.col("user_id") % 97 == 0)
                 .unionByName(spark.createDataFrame([(-1,)], "user_id bigint")))
    return L.lookup_documents(documents, "user_id", seeds)


def movie_document(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """Movie documents of requested ids (default: movie 1, ids divisible by 97, and -1)."""
    documents = _stored_graph(spark, table_dir).read("movie_documents")
    if seeds is None:
        rated = read_table(spark, table_dir, "rated_movies")
        seeds = (rated.select(F.col("movieID").alias("movie_id")).where(F.col("movie_id") % 97 == 0)
                 .unionByName(spark.createDataFrame([(1,), (-1,)], "movie_id bigint")))
    return L.lookup_documents(documents, "movie_id", seeds)


def documents_matching_any(spark: SparkSession, table_dir: str, exclude: int | None = None,
                           movies: DataFrame | None = None) -> DataFrame:
    """User documents liking any of the given movies, except one user.

    By default the excluded user is the one with the most likes (ties to the
    smaller id) and the movies are that user's likes.
    """
    g = like_graph(spark, table_dir)
    docs = L.user_like_lists(g.edges, g.users)
    if exclude is None:
        top = (g.edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("user_id")).limit(1).collect())
        if not top:
            return docs.limit(0)
        exclude = top[0]["user_id"]
    if movies is None:
        movies = g.edges.where(F.col("user_id") == F.lit(exclude)).select("movie_id")
    return L.documents_matching_any(docs, g.edges, movies, exclude)


def _user_seeds(g: LikeGraph) -> DataFrame:
    return _user_seeds_97(g.users, "user_id")


def _movie_seeds(spark, g: LikeGraph) -> DataFrame:
    one = g.movies.where(F.col("movie_id") == 1)
    return _user_seeds_97(g.movies, "movie_id").unionByName(one).distinct()


def user_neighbours(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """Other users sharing a liked movie with each seed user, with the shared count."""
    g = like_graph(spark, table_dir)
    return PS.neighbours(g.edges, _user_seeds(g) if seeds is None else seeds, "user_id")


def movie_neighbours(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """Other movies sharing a liker with each seed movie, with the shared count."""
    g = like_graph(spark, table_dir)
    return PS.neighbours(g.edges, _movie_seeds(spark, g) if seeds is None else seeds, "movie_id")


def capped_neighbours(spark: SparkSession, table_dir: str, cap: int = PS.DEFAULT_CAP) -> DataFrame:
    """The cap smallest-id neighbours of each seed user, ranked."""
    g = like_graph(spark, table_dir)
    return PS.capped_neighbours(g.edges, _user_seeds(g), "user_id", cap)


def user_preselection(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None,
                      cap: int = PS.DEFAULT_CAP) -> DataFrame:
    """Candidate movies of each seed user from its capped neighbours."""
    g = like_graph(spark, table_dir)
    return PS.preselection(g.edges, _user_seeds(g) if seeds is None else seeds, "user_id", cap)


def movie_preselection(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None,
                       cap: int = PS.DEFAULT_CAP) -> DataFrame:
    """Candidate users of each seed movie from its capped neighbour movies."""
    g = like_graph(spark, table_dir)
    return PS.preselection(g.edges, _movie_seeds(spark, g) if seeds is None else seeds, "movie_id", cap)


def preselection_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """Preselection answers as JSON bodies, one per seed user of the graph."""
    g = like_graph(spark, table_dir)
    seeds = _user_seeds(g)
    return PS.preselection_json(g.edges, g.users, seeds)


def movie_preselection_json(spark: SparkSession, table_dir: str) -> DataFrame:
    """Candidate users as JSON bodies, one per seed movie of the graph."""
    g = like_graph(spark, table_dir)
    seeds = _movie_seeds(spark, g)
    return PS.preselection_json(g.edges, g.movies, seeds, "movie_id")


def neighbour_count_estimate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated neighbour count of every graph user."""
    g = like_graph(spark, table_dir)
    return PS.neighbour_count_estimate(g.edges, g.users)


def preselection_size_estimate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated preselection size of every graph user."""
    g = like_graph(spark, table_dir)
    return PS.preselection_size_estimate(g.edges, g.users)


def ratings_for_users(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """All rating lines of the requested users (default: the three with most lines)."""
    rated = read_table(spark, table_dir, "rated_movies")
    lines = rating_lines(rated)
    if seeds is None:
        seeds = (lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), F.col("user_id")).limit(3).select("user_id"))
    wanted = seeds.select(F.col("user_id").cast("bigint")).distinct()
    return lines.join(wanted, "user_id", "left_semi").select("line_no", "user_id", "movie_id", "rating")


# Reference SQL (DuckDB dialect) over the raw tables for the jobs above.

_GRAPH = """counting AS (SELECT line_no, userID AS user_id, movieID AS movie_id, rating FROM rated_movies
              WHERE userID IS NOT NULL AND movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
  umean AS (SELECT user_id, AVG(rating) AS m, COUNT(*) AS n FROM counting GROUP BY user_id),
  pairs AS (SELECT user_id, movie_id, SUM(rating) / COUNT(*) AS pm, COUNT(*) AS c FROM counting GROUP BY 1, 2),
  scores AS (SELECT p.user_id, p.movie_id, p.pm - u.m AS score, p.c AS rating_count, p.pm > u.m AS liked
             FROM pairs p JOIN umean u USING (user_id)),
  edges AS (SELECT user_id, movie_id, score FROM scores WHERE liked),
  gusers AS (SELECT DISTINCT user_id FROM counting),
  gmovies AS (SELECT DISTINCT movie_id FROM counting)"""

USER_MEAN_SQL = f"WITH {_GRAPH} SELECT user_id, m AS mean_rating, n AS rating_count FROM umean"

USER_CENTERED_RATING_SQL = f"""WITH {_GRAPH}
SELECT c.line_no, c.user_id, c.movie_id, c.rating, c.rating - u.m AS centered FROM counting c JOIN umean u USING (user_id)"""

USER_MOVIE_SCORES_SQL = f"WITH {_GRAPH} SELECT user_id, movie_id, score, rating_count FROM scores"

LIKE_EDGES_SQL = f"WITH {_GRAPH} SELECT user_id, movie_id, score FROM edges"

BUILD_LIKE_GRAPH_SQL = LIKE_EDGES_SQL

_USER_DOCS = """SELECT u.user_id,
         COALESCE(list(e.movie_id ORDER BY e.score DESC, e.movie_id) FILTER (WHERE e.movie_id IS NOT NULL),
                  []::BIGINT[]) AS liked_movies
  FROM gusers u LEFT JOIN edges e USING (user_id) GROUP BY u.user_id"""

REFRESH_LIKE_GRAPH_SQL = f"""WITH {VALID_FEED_CTE}, both_sources AS (
    SELECT userID AS user_id, movieID AS movie_id, rating, 0 AS queued FROM rated_movies
    WHERE userID IS NOT NULL AND movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    UNION ALL SELECT user_id, movie_id, rating, 1 FROM valid_feed),
  pairs AS (SELECT user_id, movie_id, avg(rating) AS now, avg(rating) FILTER (WHERE queued = 0) AS earlier
            FROM both_sources GROUP BY user_id, movie_id),
  means AS (SELECT user_id, avg(rating) AS now, avg(rating) FILTER (WHERE queued = 0) AS earlier
            FROM both_sources GROUP BY user_id),
  scores AS (SELECT p.user_id, p.movie_id, p.now - m.now AS score, round(p.now - m.now, 12) > 0 AS likes,
                    COALESCE(round(p.earlier - m.earlier, 12) > 0, false) AS liked FROM pairs p JOIN means m USING (user_id))
SELECT user_id, movie_id, CASE WHEN likes THEN 'added' ELSE 'removed' END AS change, score FROM scores WHERE likes <> liked"""

USER_LIKE_LISTS_SQL = f"WITH {_GRAPH} {_USER_DOCS}"

_MOVIE_DOCS = """SELECT m.movie_id,
         COALESCE(list(e.user_id ORDER BY e.score DESC, e.user_id) FILTER (WHERE e.user_id IS NOT NULL),
                  []::BIGINT[]) AS liked_by
  FROM gmovies m LEFT JOIN edges e USING (movie_id) GROUP BY m.movie_id"""

MOVIE_LIKER_LISTS_SQL = f"WITH {_GRAPH} {_MOVIE_DOCS}"

RANKED_LIKES_SQL = f"""WITH {_GRAPH}
SELECT user_id, movie_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS user_rank,
       row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id) AS movie_rank
FROM edges"""

USER_DOCUMENT_SQL = f"""WITH {_GRAPH},
  docs AS ({_USER_DOCS})
SELECT * FROM docs WHERE user_id IN (SELECT userID FROM rated_movies WHERE userID % 97 = 0) OR user_id = -1"""

MOVIE_DOCUMENT_SQL = f"""WITH {_GRAPH},
  docs AS ({_MOVIE_DOCS})
SELECT * FROM docs WHERE movie_id IN (SELECT movieID FROM rated_movies WHERE movieID % 97 = 0) OR movie_id IN (1, -1)"""

DOCUMENTS_MATCHING_ANY_SQL = f"""WITH {_GRAPH},
  docs AS ({_USER_DOCS}),
  top AS (SELECT user_id FROM edges GROUP BY user_id ORDER BY COUNT(*) DESC, user_id LIMIT 1)
SELECT d.* FROM docs d
WHERE d.user_id NOT IN (SELECT user_id FROM top)
  AND d.user_id IN (SELECT e.user_id FROM edges e
                    WHERE e.movie_id IN (SELECT movie_id FROM edges WHERE user_id IN (SELECT user_id FROM top)))"""

_USER_NEIGHBOURS = """nb AS (SELECT s.user_id AS seed_id, e2.user_id AS neighbour_id, COUNT(*) AS shared
         FROM edges s JOIN edges e2 ON s.movie_id = e2.movie_id AND e2.user_id <> s.user_id
         WHERE s.user_id % 97 = 0 GROUP BY 1, 2)"""

USER_NEIGHBOURS_SQL = f"WITH {_GRAPH}, {_USER_NEIGHBOURS} SELECT * FROM nb"

MOVIE_NEIGHBOURS_SQL = f"""WITH {_GRAPH}
SELECT s.movie_id AS seed_id, e2.movie_id AS neighbour_id, COUNT(*) AS shared
FROM edges s JOIN edges e2 ON s.user_id = e2.user_id AND e2.movie_id <> s.movie_id
WHERE s.movie_id % 97 = 0 OR s.movie_id = 1 GROUP BY 1, 2"""

CAPPED_NEIGHBOURS_SQL = f"""WITH {_GRAPH}, {_USER_NEIGHBOURS}
SELECT * FROM (SELECT seed_id, neighbour_id,
                      CAST(row_number() OVER (PARTITION BY seed_id ORDER BY neighbour_id) AS INTEGER) AS rank
               FROM nb) WHERE rank <= 10000"""

USER_PRESELECTION_SQL = f"""WITH {_GRAPH}, {_USER_NEIGHBOURS},
  capped AS (SELECT * FROM (SELECT seed_id, neighbour_id,
                                   row_number() OVER (PARTITION BY seed_id ORDER BY neighbour_id) AS r FROM nb)
             WHERE r <= 10000)
SELECT DISTINCT c.seed_id, e.movie_id FROM capped c JOIN edges e ON e.user_id = c.neighbour_id"""

MOVIE_PRESELECTION_SQL = f"""WITH {_GRAPH},
  nb AS (SELECT s.movie_id AS seed_id, e2.movie_id AS neighbour_id
         FROM edges s JOIN edges e2 ON s.user_id = e2.user_id AND e2.movie_id <> s.movie_id
         WHERE s.movie_id % 97 = 0 OR s.movie_id = 1 GROUP BY 1, 2),
  capped AS (SELECT * FROM (SELECT seed_id, neighbour_id,
                                   row_number() OVER (PARTITION BY seed_id ORDER BY neighbour_id) AS r FROM nb)
             WHERE r <= 10000)
SELECT DISTINCT c.seed_id, e.user_id FROM capped c JOIN edges e ON e.movie_id = c.neighbour_id"""

RATINGS_FOR_USERS_SQL = """WITH top AS (SELECT userID FROM rated_movies WHERE userID IS NOT NULL GROUP BY userID
                         ORDER BY COUNT(*) DESC, userID LIMIT 3)
SELECT line_no, userID AS user_id, movieID AS movie_id, rating FROM rated_movies WHERE userID IN (SELECT userID FROM top)"""
