"""Genre analytics and profiles against DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest

from reelspark.operators import genres as G
from reelspark.plans import genre_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    ("user_profile", J.USER_PROFILE_SQL),
    ("genre_avg", J.GENRE_AVG_SQL),
    ("user_genre_avg", J.USER_GENRE_AVG_SQL),
    ("profiles_for_users", J.PROFILES_FOR_USERS_SQL),
    ("genre_vocabulary", J.GENRE_VOCABULARY_SQL),
    ("genres_per_movie", J.GENRES_PER_MOVIE_SQL),
    ("join_genres_long", J.JOIN_GENRES_LONG_SQL),
    ("join_genres_list", J.JOIN_GENRES_LIST_SQL),
    ("rating_genre_matrix", J.RATING_GENRE_MATRIX_SQL),
    ("rating_genre_centered", J.RATING_GENRE_CENTERED_SQL),
    ("genre_top_movies", J.GENRE_TOP_MOVIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    table_dir = request.getfixturevalue(which)
    assert_same(getattr(J, name)(spark, table_dir), duck(table_dir), sql)


def _hand_tables(spark):
    ratings = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 5.0), (2, 40, 1.5),
               (3, 10, 0.0), (3, 20, 4.0), (3, 30, 4.5), (4, 30, 2.0)]
    lines = spark.createDataFrame([(i + 1, u, m, r) for i, (u, m, r) in enumerate(ratings)],
                                  "line_no long, user_id long, movie_id long, rating double")
    pairs = spark.createDataFrame([(10, "Action"), (10, "Sci-Fi"), (20, "Action"), (20, "Drama"),
                                   (30, "Drama"), (50, "Western"), (20, "Drama")],
                                  "movie_id long, genre string").distinct()
    return lines, pairs


def test_wide_and_multi_hot_flags(spark):
    lines, pairs = _hand_tables(spark)
    vocab = G.vocabulary(pairs)
    hot = {r["movie_id"]: r["flags"] for r in G.genre_multi_hot(pairs, vocab).collect()}
    assert hot[20] == {"Action": 1, "Drama": 1, "Sci-Fi": 0, "Western": 0}
    wide = G.wide_ratings(lines, pairs, vocab)
    assert wide.where("movie_id = 40").count() == 0
    assert wide.count() == 9


@pytest.mark.parametrize("job", [J.wide_ratings, J.rating_genre_matrix, J.rating_genre_centered])
def test_flags_are_made_per_combination_of_genres(spark, scratch, job):
    """No step that looks for a genre in a list reads rating lines."""
    spark.createDataFrame([(1, 7, 1, 4.0), (2, 7, 2, None), (3, 8, 1, 0.0)], "line_no long, userID long, movieID long, rating double") \
        .write.parquet(scratch + "/rated_movies.parquet")
    spark.createDataFrame([(1, "Drama"), (2, "Drama"), (2, "Crime")], "movieID long, genre string") \
        .write.parquet(scratch + "/movie_genres.parquet")
    plan = job(spark, scratch)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    looking = [i for i, line in enumerate(plan) if "array_contains" in line]
    assert looking
    for i in looking:
        end = next((k for k in range(i + 1, len(plan)) if depth[k] <= depth[i]), len(plan))
        assert not any("line_no" in line for line in plan[i:end])
