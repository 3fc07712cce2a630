"""Likes graph and preselection against DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest

from reelspark.operators import likes as L
from reelspark.plans import likes_jobs as J
from tests.oracle import assert_same, duck

CASES = [
    ("user_mean", J.USER_MEAN_SQL),
    ("user_centered_rating", J.USER_CENTERED_RATING_SQL),
    ("user_movie_scores", J.USER_MOVIE_SCORES_SQL),
    ("like_edges", J.LIKE_EDGES_SQL),
    ("build_like_graph", J.BUILD_LIKE_GRAPH_SQL),
    ("user_like_lists", J.USER_LIKE_LISTS_SQL),
    ("movie_liker_lists", J.MOVIE_LIKER_LISTS_SQL),
    ("ranked_likes", J.RANKED_LIKES_SQL),
    ("user_document", J.USER_DOCUMENT_SQL),
    ("movie_document", J.MOVIE_DOCUMENT_SQL),
    ("documents_matching_any", J.DOCUMENTS_MATCHING_ANY_SQL),
    ("user_neighbours", J.USER_NEIGHBOURS_SQL),
    ("movie_neighbours", J.MOVIE_NEIGHBOURS_SQL),
    ("capped_neighbours", J.CAPPED_NEIGHBOURS_SQL),
    ("user_preselection", J.USER_PRESELECTION_SQL),
    ("movie_preselection", J.MOVIE_PRESELECTION_SQL),
    ("ratings_for_users", J.RATINGS_FOR_USERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in (
    "user_movie_scores", "user_like_lists", "ranked_likes", "user_preselection")])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(J, name)(spark, odd_dir), duck(odd_dir), sql)


def _hand_graph(spark):
    ratings = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 5.0), (2, 40, 1.5),
               (3, 10, 0.0), (3, 20, 4.0), (3, 30, 4.5), (4, 30, 2.0)]
    lines = spark.createDataFrame([(i + 1, u, m, r) for i, (u, m, r) in enumerate(ratings)],
                                  "line_no long, user_id long, movie_id long, rating double")
    edges = L.like_edges(L.user_movie_scores(lines))
    return edges, L.graph_users(lines), L.graph_movies(lines)


def test_like_edges_read_the_ratings_once(spark, sf0001):
    edges = J.like_edges(spark, sf0001)
    edges.collect()
    plan = edges._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def _check(est, exact):
    good = 0
    for u, e in est.items():
        x = exact.get(u, 0)
        assert (e == 0) == (x == 0), (u, e, x)
        good += abs(e - x) <= 0.05 * x + 1
    assert good >= 0.95 * len(est)


def test_preselection_json_parses(spark, sf0001):
    import json
    rows = J.preselection_json(spark, sf0001).collect()
    assert rows
    for r in rows:
        body = json.loads(r["body"])
        assert list(body) == ["moviesFound"]
        assert body["moviesFound"] == sorted(body["moviesFound"])


def test_movie_preselection_json_lists_users(spark, sf0001):
    import json
    wanted = {}
    for r in J.movie_preselection(spark, sf0001).collect():
        wanted.setdefault(r["seed_id"], []).append(r["user_id"])
    rows = J.movie_preselection_json(spark, sf0001).collect()
    assert rows and {r["movie_id"] for r in rows} >= set(wanted)
    for r in rows:
        assert json.loads(r["body"]) == {"usersFound": sorted(wanted.get(r["movie_id"], []))}
