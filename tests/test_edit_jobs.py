"""Like-graph edits against a sequential replay of the edit log in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelspark.operators import graph_edits as GE
from reelspark.operators.asof import last_value_before
from reelspark.plans import edit_jobs as J
from reelspark.plans.likes_jobs import like_graph
from reelspark.sources.tables import read_table

USER = set(GE.USER_ACTIONS)


def _ids(values):
    out = []
    for v in values or []:
        if v is not None and v not in out:
            out.append(v)
    return out


def replay(spark, table_dir, actions=None):
    """Apply the edits one at a time, exactly as the service would."""
    g = like_graph(spark, table_dir)
    users = {r[0] for r in g.users.collect()}
    movies = {r[0] for r in g.movies.collect()}
    links = {(r[0], r[1]) for r in g.edges.select("user_id", "movie_id").collect()}
    edits = read_table(spark, table_dir, "like_edits").orderBy("edit_id").collect()
    rejected = {}
    for e in edits:
        a = e["action"]
        if actions is not None and a not in actions:
            continue
        node = e["user_id"] if a in USER else e["movie_id"]
        ids = _ids(e["liked_movies"] if a in USER else e["users_who_liked_movie"])
        if node is None:
            rejected[e["edit_id"]] = "missing_id"
            continue
        if a == "replace_user_likes" and not (node in users and all(m in movies for m in ids)):
            rejected[e["edit_id"]] = "invalid"
            continue
        if a == "replace_movie_likers" and not (node in movies and all(u in users for u in ids)):
            rejected[e["edit_id"]] = "invalid"
            continue
        if (a == "delete_user" and node not in users) or (a in ("delete_movie", "add_movie_likers")
                                                           and node not in movies):
            rejected[e["edit_id"]] = "invalid"
            continue
        if a in ("put_user", "replace_user_likes"):
            users.add(node)
            movies.update(ids)
            links = {l for l in links if l[0] != node} | {(node, m) for m in ids}
        elif a == "add_user_likes":
            users.add(node)
            movies.update(ids)
            links |= {(node, m) for m in ids}
        elif a == "remove_user_likes":
            links -= {(node, m) for m in ids}
        elif a == "delete_user":
            users.discard(node)
            links = {l for l in links if l[0] != node}
        elif a in ("put_movie", "replace_movie_likers"):
            movies.add(node)
            users.update(ids)
            links = {l for l in links if l[1] != node} | {(u, node) for u in ids}
        elif a == "add_movie_likers":
            users.update(ids)
            links |= {(u, node) for u in ids}
        elif a == "remove_movie_likers":
            links -= {(u, node) for u in ids}
        elif a == "delete_movie":
            movies.discard(node)
            links = {l for l in links if l[1] != node}
    docs = {("user", u): sorted(m for (x, m) in links if x == u) for u in users}
    docs.update({("movie", m): sorted(u for (u, x) in links if x == m) for m in movies})
    return docs, rejected


def _docs(df):
    return {(r["kind"], r["id"]): list(r["linked"]) for r in df.collect()}


ALL = [None] + [[a] for a in GE.USER_ACTIONS + GE.MOVIE_ACTIONS]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("actions", ALL)
def test_edits_match_sequential_replay(spark, request, which, actions):
    table_dir = request.getfixturevalue(which)
    want, rejected = replay(spark, table_dir, actions)
    tag = "all" if actions is None else actions[0]
    from reelspark.sources.store import Store
    store = Store(spark, request.getfixturevalue("scratch") + f"/{tag}")
    g = J.edited_graph(spark, table_dir, actions, store)
    assert _docs(GE.graph_documents(g)) == want
    got_rejected = {r["edit_id"] for r in store.read("rejected_edits").collect()}
    assert got_rejected == set(rejected)


def test_named_jobs_use_their_action(spark, odd_dir):
    want, _ = replay(spark, odd_dir, ["delete_user"])
    assert _docs(J.delete_users(spark, odd_dir)) == want
    want, _ = replay(spark, odd_dir, None)
    assert _docs(J.apply_like_edits(spark, odd_dir)) == want


def test_invert_matches_movie_side(spark, odd_dir):
    want, _ = replay(spark, odd_dir)
    got = {r["movie_id"]: list(r["liked_by"]) for r in J.invert_like_lists(spark, odd_dir).collect()}
    assert got == {k[1]: v for k, v in want.items() if k[0] == "movie"}


def test_like_diff_and_union(spark, odd_dir):
    g = like_graph(spark, odd_dir)
    liked = {}
    for r in g.edges.collect():
        liked.setdefault(r["user_id"], set()).add(r["movie_id"])
    edits = read_table(spark, odd_dir, "like_edits").collect()
    diff = {r["edit_id"]: r for r in J.like_diff(spark, odd_dir).collect()}
    reps = [e for e in edits if e["action"] == "replace_user_likes"]
    assert set(diff) == {e["edit_id"] for e in reps}
    for e in reps:
        new, old = set(_ids(e["liked_movies"])), liked.get(e["user_id"], set())
        assert list(diff[e["edit_id"]]["added"]) == sorted(new - old)
        assert list(diff[e["edit_id"]]["removed"]) == sorted(old - new)
    want = {u: set() for u in (r[0] for r in g.users.collect())}
    for u, ms in liked.items():
        want[u] |= ms
    for e in edits:
        if e["action"] == "add_user_likes" and e["user_id"] is not None:
            want.setdefault(e["user_id"], set()).update(_ids(e["liked_movies"]))
    got = {r["user_id"]: list(r["movies"]) for r in J.like_union(spark, odd_dir).collect()}
    assert got == {u: sorted(ms) for u, ms in want.items()}


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_last_value_before_with_hot_key(spark, partitions):
    rnd = random.Random(7)
    events = [(rnd.choice([1, 1, 1, 2, 3]), rnd.randrange(200), rnd.random() < 0.5) for _ in range(400)]
    queries = [(rnd.choice([1, 1, 2, 3, 4]), rnd.randrange(200), i) for i in range(300)]
    ev = spark.createDataFrame(events, "k long, t long, v boolean")
    qs = spark.createDataFrame(queries, "k long, t long, qid long")
    got = {r["qid"]: r["v"] for r in last_value_before(ev, qs, "k", "t", "v", "v", partitions).collect()}
    for k, t, qid in queries:
        earlier = [(et, i) for i, (ek, et, _) in enumerate(events) if ek == k and et < t]
        if not earlier:
            assert got[qid] is None
            continue
        last_t = max(et for et, _ in earlier)
        candidates = {events[i][2] for et, i in earlier if et == last_t}
        assert got[qid] in candidates
