"""Genre analytics and profile jobs over a folder of raw tables.

Each job takes ``(spark, table_dir)``, reads ``rated_movies`` and
``movie_genres`` from that folder with their declared schemas and returns
one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import genres as G
from reelspark.operators import profiles as P
from reelspark.sources.tables import read_table


def _inputs(spark: SparkSession, table_dir: str):
    rated = read_table(spark, table_dir, "rated_movies")
    pairs = G.movie_genre_pairs(read_table(spark, table_dir, "movie_genres"))
    return rated, G.rating_lines(rated), pairs


def user_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every user's taste profile against the global genre means."""
    _, lines, pairs = _inputs(spark, table_dir)
    return P.user_profile(lines, pairs, G.vocabulary(pairs))


def genre_avg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean non-zero rating per genre over all rating lines."""
    _, lines, pairs = _inputs(spark, table_dir)
    return P.genre_avg(lines, pairs)


def user_genre_avg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean non-zero rating per user and genre, 0 where the user rated none."""
    _, lines, pairs = _inputs(spark, table_dir)
    return P.user_genre_avg(lines, pairs, G.vocabulary(pairs))


def profiles_for_users(spark: SparkSession, table_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """Profile answers for requested ids; by default the ids divisible by 97 plus -1 and -2."""
    rated, lines, pairs = _inputs(spark, table_dir)
    if seeds is None:
        seeds = (rated.where(F.col("userID") % 97 == 0).select(F.col("userID").alias("user_id"))
                 .unionByName(spark.createDataFrame([(-1,), (-2,)], "user_id bigint")))
    return P.profiles_for_users(lines, pairs, G.vocabulary(pairs), seeds)


def user_genre_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's genre averages as a positional vector and as a named map."""
    _, lines, pairs = _inputs(spark, table_dir)
    vocab = G.vocabulary(pairs)
    return P.user_genre_vectors(P.user_genre_avg(lines, pairs, vocab), vocab)


def genre_vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The genres of the genre file, flagged when some usable rating reaches them."""
    rated, _, pairs = _inputs(spark, table_dir)
    return G.genre_vocabulary(pairs, rated)


def genres_per_movie(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each movie's distinct genres as one sorted list."""
    _, _, pairs = _inputs(spark, table_dir)
    return G.genres_per_movie(pairs)


def genre_multi_hot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each movie's genres as a 0/1 flag per vocabulary genre."""
    _, _, pairs = _inputs(spark, table_dir)
    return G.genre_multi_hot(pairs, G.vocabulary(pairs))


def join_genres_long(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per rating line and genre of its movie."""
    _, lines, pairs = _inputs(spark, table_dir)
    return G.join_genres_long(lines, pairs)


def join_genres_list(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each rating line with its movie's genre list."""
    _, lines, pairs = _inputs(spark, table_dir)
    return G.join_genres_list(lines, pairs)


def wide_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each rating line with a 0/1 flag per vocabulary genre."""
    _, lines, pairs = _inputs(spark, table_dir)
    return G.wide_ratings(lines, pairs, G.vocabulary(pairs))


def rating_genre_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each rating spread over the genres: rating x flag per line and genre."""
    _, lines, pairs = _inputs(spark, table_dir)
    return G.rating_genre_matrix(lines, pairs, G.vocabulary(pairs))


def rating_genre_centered(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rating-genre matrix minus the genre means, in every cell."""
    _, lines, pairs = _inputs(spark, table_dir)
    vocab = G.vocabulary(pairs)
    return G.rating_genre_centered(lines, pairs, vocab, P.genre_avg(lines, pairs))


def genre_top_movies(spark: SparkSession, table_dir: str, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """Per genre, the ``k`` movies with the highest mean rating among those with enough ratings."""
    _, lines, pairs = _inputs(spark, table_dir)
    return G.top_movies_per_genre(lines, pairs, k, min_ratings)


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs
# above return; the tests compare each job with its statement.

_PAIRS = """pairs AS (SELECT DISTINCT movieID AS movie_id, genre FROM movie_genres
               WHERE movieID IS NOT NULL AND genre IS NOT NULL),
  vocab AS (SELECT DISTINCT genre FROM pairs),
  usable AS (SELECT r.userID AS user_id, p.genre, r.rating FROM rated_movies r
             JOIN pairs p ON r.movieID = p.movie_id
             WHERE r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating <> 0),
  users AS (SELECT DISTINCT userID AS user_id FROM rated_movies
            WHERE userID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
  genre_means AS (SELECT vocab.genre, COALESCE(AVG(u.rating), 0) AS global_avg, COUNT(u.rating) AS global_count
           FROM vocab LEFT JOIN usable u USING (genre) GROUP BY vocab.genre),
  per_user AS (SELECT user_id, genre, AVG(rating) AS a, COUNT(*) AS n FROM usable GROUP BY user_id, genre)"""

USER_PROFILE_SQL = f"""WITH {_PAIRS}
SELECT u.user_id, v.genre, COALESCE(p.a, 0) AS user_avg, g.global_avg,
       COALESCE(p.a, 0) - g.global_avg AS profile, COALESCE(p.n, 0) AS rating_count
FROM users u CROSS JOIN vocab v JOIN genre_means g ON g.genre = v.genre
LEFT JOIN per_user p ON p.user_id = u.user_id AND p.genre = v.genre"""

GENRE_AVG_SQL = f"""WITH {_PAIRS}
SELECT genre, global_avg AS avg_rating, global_count AS rating_count FROM genre_means"""

USER_GENRE_AVG_SQL = f"""WITH {_PAIRS}
SELECT u.user_id, v.genre, COALESCE(p.a, 0) AS avg_rating, COALESCE(p.n, 0) AS rating_count
FROM users u CROSS JOIN vocab v LEFT JOIN per_user p ON p.user_id = u.user_id AND p.genre = v.genre"""

PROFILES_FOR_USERS_SQL = f"""WITH {_PAIRS},
  seeds AS (SELECT DISTINCT userID AS user_id FROM rated_movies WHERE userID % 97 = 0
            UNION SELECT -1 UNION SELECT -2)
SELECT s.user_id, v.genre, COALESCE(p.a, 0) AS user_avg, g.global_avg,
       COALESCE(p.a, 0) - g.global_avg AS profile, COALESCE(p.n, 0) AS rating_count
FROM seeds s CROSS JOIN vocab v JOIN genre_means g ON g.genre = v.genre
LEFT JOIN per_user p ON p.user_id = s.user_id AND p.genre = v.genre"""

GENRE_VOCABULARY_SQL = """WITH pairs AS (SELECT DISTINCT movieID AS movie_id, genre FROM movie_genres
                 WHERE movieID IS NOT NULL AND genre IS NOT NULL)
SELECT genre, bool_or(movie_id IN (SELECT movieID FROM rated_movies
                                   WHERE movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))) AS rated
FROM pairs GROUP BY genre"""

GENRES_PER_MOVIE_SQL = """SELECT movieID AS movie_id, list_sort(list(DISTINCT genre)) AS genres
FROM movie_genres WHERE movieID IS NOT NULL AND genre IS NOT NULL GROUP BY movieID"""

JOIN_GENRES_LONG_SQL = """WITH pairs AS (SELECT DISTINCT movieID AS movie_id, genre FROM movie_genres
               WHERE movieID IS NOT NULL AND genre IS NOT NULL)
SELECT r.line_no, r.userID AS user_id, r.movieID AS movie_id, r.rating, p.genre
FROM rated_movies r JOIN pairs p ON r.movieID = p.movie_id"""

JOIN_GENRES_LIST_SQL = """WITH per_movie AS (SELECT movieID AS movie_id, list_sort(list(DISTINCT genre)) AS genres
                   FROM movie_genres WHERE movieID IS NOT NULL AND genre IS NOT NULL GROUP BY movieID)
SELECT r.line_no, r.userID AS user_id, r.movieID AS movie_id, r.rating, m.genres
FROM rated_movies r JOIN per_movie m ON r.movieID = m.movie_id"""

RATING_GENRE_MATRIX_SQL = """WITH pairs AS (SELECT DISTINCT movieID AS movie_id, genre FROM movie_genres
               WHERE movieID IS NOT NULL AND genre IS NOT NULL),
  vocab AS (SELECT DISTINCT genre FROM pairs),
  wide AS (SELECT DISTINCT r.line_no, r.movieID, r.rating FROM rated_movies r JOIN pairs p ON r.movieID = p.movie_id)
SELECT w.line_no, v.genre,
       w.rating * (CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.movie_id = w.movieID AND p.genre = v.genre)
                        THEN 1.0 ELSE 0.0 END) AS value
FROM wide w CROSS JOIN vocab v"""

RATING_GENRE_CENTERED_SQL = f"""WITH {_PAIRS},
  wide AS (SELECT DISTINCT r.line_no, r.movieID, r.rating FROM rated_movies r JOIN pairs p ON r.movieID = p.movie_id)
SELECT w.line_no, v.genre,
       w.rating * (CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.movie_id = w.movieID AND p.genre = v.genre)
                        THEN 1.0 ELSE 0.0 END) - g.global_avg AS centered
FROM wide w CROSS JOIN vocab v JOIN genre_means g ON g.genre = v.genre"""

GENRE_TOP_MOVIES_SQL = """WITH pairs AS (SELECT DISTINCT movieID AS movie_id, genre FROM movie_genres
               WHERE movieID IS NOT NULL AND genre IS NOT NULL),
  per_movie AS (SELECT movieID AS movie_id, AVG(rating) AS avg_rating, COUNT(*) AS rating_count FROM rated_movies
                WHERE movieID IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating <> 0
                GROUP BY movieID HAVING COUNT(*) >= 10),
  ranked AS (SELECT p.genre, m.movie_id, m.avg_rating, m.rating_count,
                    row_number() OVER (PARTITION BY p.genre
                                       ORDER BY m.avg_rating DESC, m.rating_count DESC, m.movie_id) AS rank
             FROM per_movie m JOIN pairs p USING (movie_id))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, avg_rating, rating_count FROM ranked WHERE rank <= 10"""
