"""Genre data: the clean pair table, the vocabulary, and the genre joins.

Genre strings are compared exactly: case and white space matter, so a
hand-typed ' Drama' is its own genre. The vocabulary V is data, derived from
the genre file, and is the only thing collected to the driver (it is checked
to be small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.columns import counts_for_genres, is_number
from reelspark.operators.joins import bounded_broadcast, collect_bounded
from reelspark.operators.sequencing import top_per_group

# Upper bound on distinct genre strings; the vocabulary becomes columns,
# vector positions and map keys, so it must stay small.
MAX_VOCABULARY = 4096
# Combinations of genres that are sent to every task.
MAX_GENRE_SETS = 20_000


def clean_movie_genres(movie_genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw genre file into distinct (movie_id, genre) pairs and rejects.

    Rows with a NULL movie or genre go to the rejects with a reason.
    """
    ok = F.col("movieID").isNotNull() & F.col("genre").isNotNull()
    pairs = (movie_genres.where(ok)
             .select(F.col("movieID").alias("movie_id"), "genre")
             .distinct())
    rejects = (movie_genres.where(~ok)
               .withColumn("reason", F.when(F.col("movieID").isNull(), F.lit("null_movie_id"))
                           .otherwise(F.lit("null_genre"))))
    return pairs, rejects


def movie_genre_pairs(movie_genres: DataFrame) -> DataFrame:
    return clean_movie_genres(movie_genres)[0]


def vocabulary(pairs: DataFrame) -> list[str]:
    """Distinct genre strings, ascending by code point (collected, bounded)."""
    rows = collect_bounded(pairs.select("genre").distinct().orderBy("genre"),
                           MAX_VOCABULARY, "genre vocabulary")
    return sorted(r["genre"] for r in rows)


def vocabulary_array(vocab: list[str]) -> Column:
    return F.array(*[F.lit(g) for g in vocab]) if vocab else F.array().cast("array<string>")


def genres_per_movie(pairs: DataFrame) -> DataFrame:
    """One row per movie with its distinct genres sorted ascending.

    A movie has a handful of genres, so the collected list is small.
    """
    return pairs.groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))


def flags_map(genres: Column, vocab: list[str]) -> Column:
    """Map of every vocabulary genre to 1 when ``genres`` holds it, else 0."""
    keys = vocabulary_array(vocab)
    return F.map_from_arrays(keys, F.transform(keys, lambda g: F.array_contains(genres, g).cast("int")))


def genre_multi_hot(pairs: DataFrame, vocab: list[str]) -> DataFrame:
    """One row per movie: a 0/1 flag per vocabulary genre (repeated pairs give 1)."""
    return genres_per_movie(pairs).select("movie_id", flags_map(F.col("genres"), vocab).alias("flags"))


def rating_lines(rated_movies: DataFrame) -> DataFrame:
    """The four columns of a ratings-file line under their storage names."""
    return rated_movies.select("line_no", F.col("userID").alias("user_id"),
                               F.col("movieID").alias("movie_id"), "rating")


def genre_vocabulary(pairs: DataFrame, rated_movies: DataFrame) -> DataFrame:
    """Every genre of the genre file, with ``rated`` when a usable rating reaches it.

    The ratings side is reduced to its distinct movie ids before the join, so
    the large table is aggregated map-side and never joined row by row.
    """
    rated_movies_ids = (rated_movies.where(F.col("movieID").isNotNull() & is_number(F.col("rating")))
                        .select(F.col("movieID").alias("movie_id")).distinct())
    rated_genres = (pairs.join(rated_movies_ids, "movie_id", "left_semi")
                    .select("genre").distinct().withColumn("rated", F.lit(True)))
    return (pairs.select("genre").distinct()
            .join(F.broadcast(rated_genres), "genre", "left")
            .select("genre", F.coalesce("rated", F.lit(False)).alias("rated")))


def join_genres_long(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per rating line and genre of its movie (inner join)."""
    return (lines.where(F.col("movie_id").isNotNull())
            .join(bounded_broadcast(pairs), "movie_id", "inner")
            .select("line_no", "user_id", "movie_id", "rating", "genre"))


def join_genres_list(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each rating line with its movie's sorted genre list; genre-less movies drop out."""
    per_movie = bounded_broadcast(genres_per_movie(pairs))
    return (lines.where(F.col("movie_id").isNotNull())
            .join(per_movie, "movie_id", "inner")
            .select("line_no", "user_id", "movie_id", "rating", "genres"))


def _join_per_genre_set(lines: DataFrame, pairs: DataFrame, value: Column, name: str) -> DataFrame:
    """Each rating line with ``value``, an expression of its movie's ``genres``.

    Movies share few combinations of genres, so the value is computed once for each
    combination and not once for each line.
    """
    sets = genres_per_movie(pairs).select("genres").distinct().select("genres", value.alias(name))
    return join_genres_list(lines, pairs).join(bounded_broadcast(sets, MAX_GENRE_SETS), "genres")


def wide_ratings(lines: DataFrame, pairs: DataFrame, vocab: list[str]) -> DataFrame:
    """Rating lines with a 0/1 flag per vocabulary genre, as a map column."""
    return _join_per_genre_set(lines, pairs, flags_map(F.col("genres"), vocab), "flags").select(
        "line_no", "user_id", "movie_id", "rating", "flags")


def rating_genre_matrix(lines: DataFrame, pairs: DataFrame, vocab: list[str]) -> DataFrame:
    """Per line and vocabulary genre: rating x flag (NULL and NaN propagate)."""
    flags = F.transform(vocabulary_array(vocab), lambda g: F.struct(
        g.alias("genre"), F.array_contains(F.col("genres"), g).cast("double").alias("_flag")))
    cells = _join_per_genre_set(lines, pairs, flags, "_flags").select("line_no", "rating", F.inline("_flags"))
    return cells.select("line_no", "genre", (F.col("rating") * F.col("_flag")).alias("value"))


def rating_genre_centered(lines: DataFrame, pairs: DataFrame, vocab: list[str], genre_means: DataFrame) -> DataFrame:
    """The rating-genre matrix with each genre's global mean subtracted in every cell.

    ``genre_means`` has one row per vocabulary genre. The means are attached to the
    combinations of genres, before these are spread over cells.
    """
    means = dict(collect_bounded(genre_means.select("genre", "avg_rating"), MAX_VOCABULARY, "genre means"))
    values = F.array(*[F.lit(means[g]) for g in vocab]).cast("array<double>")
    flags = F.zip_with(vocabulary_array(vocab), values, lambda g, mean: F.struct(
        g.alias("genre"), F.array_contains(F.col("genres"), g).cast("double").alias("_flag"), mean.alias("_mean")))
    cells = _join_per_genre_set(lines, pairs, flags, "_flags").select("line_no", "rating", F.inline("_flags"))
    return cells.select("line_no", "genre", (F.col("rating") * F.col("_flag") - F.col("_mean")).alias("centered"))


def top_movies_per_genre(lines: DataFrame, pairs: DataFrame, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """(genre, rank, movie_id, avg_rating, rating_count): each genre's best-rated movies.

    A movie's mean is over its lines with a number other than 0; movies with
    fewer than ``min_ratings`` such lines are left out. Ranked by mean
    descending, then count descending, then movie id. Per-movie means are a
    partial aggregation; the top ``k`` per genre is a window group limit, so
    each map task keeps at most ``k`` rows of a genre before the shuffle.
    """
    usable = lines.where(counts_for_genres(F.col("rating"), F.col("movie_id")))
    per_movie = (usable.groupBy("movie_id")
                 .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
                 .where(F.col("rating_count") >= min_ratings))
    in_genre = per_movie.join(bounded_broadcast(pairs), "movie_id", "inner")
    order = [F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id")]
    return top_per_group(in_genre, ["genre"], order, k).select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "avg_rating",
        F.col("rating_count").cast("bigint").alias("rating_count"))
