"""Applying the like-edit log to the likes graph, in edit order, as set operations.

The graph is a link table (user_id, movie_id) plus the id sets of users and
movies. Replaying edits one by one would be a sequential loop; instead the
final graph is derived from three facts, each an aggregation:

* a link exists at the end when its newest link event (set or unset) is a
  set and no reset of its user or its movie came after it. ``put_user`` and
  a valid ``replace_user_likes`` reset the user's links and then set the
  listed ones in the same edit; ``delete_user`` resets only. Movies mirror
  this.
* a node exists at the end when its newest creation or deletion event is a
  creation (nodes of the starting graph count as created first).
* an edit whose validity depends on what exists at its time
  (``add_movie_likers``, ``replace_*``, ``delete_*``) is checked with an
  as-of lookup on the node timelines. Movie existence depends on no
  conditional edit, and user existence only on ``add_movie_likers``, so the
  movie timeline is resolved first, then the user timeline.

Null lists count as empty, repeated ids count once, and a retried edit
simply applies again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.operators.asof import last_value_before

USER_ACTIONS = ["put_user", "add_user_likes", "remove_user_likes", "replace_user_likes", "delete_user"]
MOVIE_ACTIONS = ["put_movie", "add_movie_likers", "remove_movie_likers", "replace_movie_likers", "delete_movie"]

# Time of the starting graph: before every edit.
_START = -(1 << 62)


class Graph(NamedTuple):
    links: DataFrame   # user_id, movie_id
    users: DataFrame   # user_id
    movies: DataFrame  # movie_id


class Applied(NamedTuple):
    graph: Graph
    rejected: DataFrame  # edit_id, action, node_id, reason


def normalized_edits(edits: DataFrame) -> DataFrame:
    """(edit_id, action, node_id, ids) with ids distinct, non-null, [] for a null list.

    ``node_id`` is the user of a user action and the movie of a movie action.
    """
    is_user = F.col("action").isin(*USER_ACTIONS)
    node = F.when(is_user, F.col("user_id")).otherwise(F.col("movie_id"))
    raw = F.when(is_user, F.col("liked_movies")).otherwise(F.col("users_who_liked_movie"))
    ids = F.array_distinct(F.filter(F.coalesce(raw, F.array().cast("array<bigint>")), lambda x: x.isNotNull()))
    return edits.select("edit_id", "action", node.alias("node_id"), ids.alias("ids"))


def _listed(edits: DataFrame, actions: list[str]) -> DataFrame:
    """(edit_id, node_id, id) for every listed id of the given actions."""
    return (edits.where(F.col("action").isin(*actions))
            .select("edit_id", "node_id", F.explode("ids").alias("id")))


def _own(edits: DataFrame, actions: list[str]) -> DataFrame:
    return edits.where(F.col("action").isin(*actions)).select("edit_id", "node_id")


def _timeline(initial: DataFrame, created: list[DataFrame], deleted: DataFrame) -> DataFrame:
    """(key, t, alive) events of one node kind."""
    start = initial.select(F.col("key"), F.lit(_START).alias("t"), F.lit(True).alias("alive"))
    parts = [start] + [c.select("key", "t", F.lit(True).alias("alive")) for c in created]
    parts.append(deleted.select("key", "t", F.lit(False).alias("alive")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exists_at(timeline: DataFrame, checks: DataFrame) -> DataFrame:
    """``checks`` (key, t, edit_id, role) with ``ok`` = the node existed just before t."""
    found = last_value_before(timeline, checks, "key", "t", "alive", "_alive")
    return found.withColumn("ok", F.coalesce(F.col("_alive"), F.lit(False))).drop("_alive")


def _verdicts(checks: DataFrame) -> DataFrame:
    """Per edit: whether its own node and all its listed nodes existed."""
    return checks.groupBy("edit_id").agg(
        F.bool_and(F.when(F.col("role") == "node", F.col("ok"))).alias("node_ok"),
        F.bool_and(F.when(F.col("role") == "list", F.col("ok"))).alias("list_ok"))


def _final_alive(timeline: DataFrame) -> DataFrame:
    """Keys whose newest event is a creation."""
    last = timeline.groupBy("key").agg(F.max_by("alive", "t").alias("alive"))
    return last.where(F.col("alive")).select("key")


def _reason(action: Column, node_ok: Column, list_ok: Column) -> Column:
    unknown_node = F.when(action.isin(*USER_ACTIONS), F.lit("unknown_user")).otherwise(F.lit("unknown_movie"))
    unknown_listed = F.when(action.isin(*USER_ACTIONS), F.lit("unknown_movie")).otherwise(F.lit("unknown_user"))
    return (F.when(node_ok == F.lit(False), unknown_node)
            .when(list_ok == F.lit(False), unknown_listed))


def apply_edits(graph: Graph, edits: DataFrame) -> Applied:
    """The graph after every edit of ``edits`` (raw like_edits rows), and the rejected edits."""
    e = normalized_edits(edits)
    known = F.col("action").isin(*USER_ACTIONS, *MOVIE_ACTIONS)
    bad = e.where(~known | F.col("node_id").isNull()).select(
        "edit_id", "action", "node_id",
        F.when(~known, F.lit("unknown_action")).otherwise(F.lit("missing_id")).alias("reason"))
    e = e.where(known & F.col("node_id").isNotNull())

    def as_key(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).alias("key"), F.col("edit_id").alias("t"), "edit_id")

    # Movie timeline: every creation and deletion of a movie is unconditional.
    movie_tl = _timeline(
        graph.movies.select(F.col("movie_id").alias("key")),
        [as_key(_listed(e, ["put_user", "add_user_likes"]), "id"), as_key(_own(e, ["put_movie"]), "node_id")],
        as_key(_own(e, ["delete_movie"]), "node_id"))
    movie_checks = (as_key(_own(e, ["add_movie_likers", "replace_movie_likers", "delete_movie"]), "node_id")
                    .withColumn("role", F.lit("node"))
                    .unionByName(as_key(_listed(e, ["replace_user_likes"]), "id").withColumn("role", F.lit("list"))))
    movie_verdicts = _verdicts(_exists_at(movie_tl, movie_checks))

    # add_movie_likers creates its listed users only when its movie exists.
    adders_ok = (movie_verdicts.where(F.col("node_ok")).select("edit_id")
                 .join(_listed(e, ["add_movie_likers"]), "edit_id"))
    user_tl = _timeline(
        graph.users.select(F.col("user_id").alias("key")),
        [as_key(_own(e, ["put_user", "add_user_likes"]), "node_id"),
         as_key(_listed(e, ["put_movie"]), "id"), as_key(adders_ok, "id")],
        as_key(_own(e, ["delete_user"]), "node_id"))
    user_checks = (as_key(_own(e, ["replace_user_likes", "delete_user"]), "node_id").withColumn("role", F.lit("node"))
                   .unionByName(as_key(_listed(e, ["replace_movie_likers"]), "id").withColumn("role", F.lit("list"))))
    user_verdicts = _verdicts(_exists_at(user_tl, user_checks))

    verdicts = (movie_verdicts.unionByName(user_verdicts).groupBy("edit_id")
                .agg(F.bool_and("node_ok").alias("node_ok"), F.bool_and("list_ok").alias("list_ok")))
    judged = (e.join(verdicts, "edit_id", "left")
              .withColumn("reason", _reason(F.col("action"), F.col("node_ok"), F.col("list_ok"))))
    rejected = bad.unionByName(judged.where(F.col("reason").isNotNull())
                               .select("edit_id", "action", "node_id", "reason"))
    ok = judged.where(F.col("reason").isNull()).drop("node_ok", "list_ok", "reason")

    # Link events and resets of the accepted edits.
    def user_side(actions: list[str], is_set: bool) -> DataFrame:
        return _listed(ok, actions).select(F.col("node_id").alias("user_id"), F.col("id").alias("movie_id"),
                                           F.col("edit_id").alias("t"), F.lit(is_set).alias("is_set"))

    def movie_side(actions: list[str], is_set: bool) -> DataFrame:
        return _listed(ok, actions).select(F.col("id").alias("user_id"), F.col("node_id").alias("movie_id"),
                                           F.col("edit_id").alias("t"), F.lit(is_set).alias("is_set"))

    link_events = (graph.links.select("user_id", "movie_id", F.lit(_START).alias("t"), F.lit(True).alias("is_set"))
                   .unionByName(user_side(["put_user", "add_user_likes", "replace_user_likes"], True))
                   .unionByName(user_side(["remove_user_likes"], False))
                   .unionByName(movie_side(["put_movie", "add_movie_likers", "replace_movie_likers"], True))
                   .unionByName(movie_side(["remove_movie_likers"], False)))
    last_link = link_events.groupBy("user_id", "movie_id").agg(
        F.max_by("is_set", "t").alias("is_set"), F.max("t").alias("t"))
    user_resets = (_own(ok, ["put_user", "replace_user_likes", "delete_user"])
                   .groupBy(F.col("node_id").alias("user_id")).agg(F.max("edit_id").alias("_ur")))
    movie_resets = (_own(ok, ["put_movie", "replace_movie_likers", "delete_movie"])
                    .groupBy(F.col("node_id").alias("movie_id")).agg(F.max("edit_id").alias("_mr")))
    links = (last_link.where(F.col("is_set"))
             .join(user_resets, "user_id", "left").join(movie_resets, "movie_id", "left")
             .where((F.col("t") >= F.coalesce(F.col("_ur"), F.lit(_START)))
                    & (F.col("t") >= F.coalesce(F.col("_mr"), F.lit(_START))))
             .select("user_id", "movie_id"))

    users = _final_alive(user_tl).select(F.col("key").alias("user_id"))
    movies = _final_alive(movie_tl).select(F.col("key").alias("movie_id"))
    return Applied(Graph(links, users, movies), rejected)


def linked_lists(links: DataFrame, ids: DataFrame, id_col: str, other_col: str, out_col: str) -> DataFrame:
    """One row per id with its linked ids, distinct and ascending ([] when none)."""
    entries = links.select(F.col(id_col), F.col(other_col).alias("_o"))
    blanks = ids.select(F.col(id_col), F.lit(None).cast("bigint").alias("_o"))
    return (entries.unionByName(blanks).groupBy(id_col)
            .agg(F.array_sort(F.collect_set("_o")).alias(out_col)))


def graph_documents(graph: Graph) -> DataFrame:
    """(kind, id, linked) for every user ('user') and movie ('movie') of the graph."""
    users = linked_lists(graph.links, graph.users, "user_id", "movie_id", "linked").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "linked")
    movies = linked_lists(graph.links, graph.movies, "movie_id", "user_id", "linked").select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "linked")
    return users.unionByName(movies)


def like_diff(replacements: DataFrame, links: DataFrame) -> DataFrame:
    """(edit_id, user_id, added, removed) of each replacement against the current links.

    Done on exploded pairs: a pair listed by the edit but not linked is
    added; a linked pair not listed is removed.
    """
    e = normalized_edits(replacements).select("edit_id", F.col("node_id").alias("user_id"), "ids")
    listed = e.select("edit_id", "user_id", F.explode("ids").alias("movie_id"))
    current = links.select("user_id", "movie_id").join(e.select("edit_id", "user_id"), "user_id")
    added = listed.join(current, ["edit_id", "user_id", "movie_id"], "left_anti")
    removed = current.join(listed, ["edit_id", "user_id", "movie_id"], "left_anti")
    both = (added.select("edit_id", "movie_id", F.lit(True).alias("_add"))
            .unionByName(removed.select("edit_id", "movie_id", F.lit(False).alias("_add"))))
    agg = both.groupBy("edit_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("_add"), F.col("movie_id")))).alias("added"),
        F.array_sort(F.collect_set(F.when(~F.col("_add"), F.col("movie_id")))).alias("removed"))
    empty = F.array().cast("array<bigint>")
    return (e.select("edit_id", "user_id").join(agg, "edit_id", "left")
            .select("edit_id", "user_id", F.coalesce("added", empty).alias("added"),
                    F.coalesce("removed", empty).alias("removed")))


def like_union(links: DataFrame, users: DataFrame, additions: DataFrame) -> DataFrame:
    """(user_id, movies): graph likes merged with every movie added by edits, distinct and ascending."""
    e = normalized_edits(additions).select(F.col("node_id").alias("user_id"), "ids").where(
        F.col("user_id").isNotNull())
    added = e.select("user_id", F.explode("ids").alias("movie_id"))
    pairs = links.select("user_id", "movie_id").unionByName(added)
    ids = users.select("user_id").unionByName(e.select("user_id"))
    return linked_lists(pairs, ids, "user_id", "movie_id", "movies")


def invert_user_lists(user_docs: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, liked_by) from user documents (user_id, liked_movies) and the movie id set."""
    pairs = user_docs.select("user_id", F.explode("liked_movies").alias("movie_id"))
    return linked_lists(pairs, movies, "movie_id", "user_id", "liked_by")


def last_put_lists(edits: DataFrame) -> DataFrame:
    """(user_id, liked_movies) of each user's last put_user edit, distinct and ascending."""
    e = normalized_edits(edits.where(F.col("action") == "put_user")).where(F.col("node_id").isNotNull())
    last = e.groupBy("node_id").agg(F.max_by("ids", "edit_id").alias("ids"))
    return last.select(F.col("node_id").alias("user_id"), F.array_sort("ids").alias("liked_movies"))
