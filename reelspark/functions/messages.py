"""Parsing and validation of JSON messages, API bodies and scoring requests.

All parsing is done with Spark's JSON reader (``from_json``). A field whose
JSON type does not match the declared type (a rating sent as text, an id
sent as 41.0) comes back NULL, which the validity rules below turn into a
rejection with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.columns import is_number
from reelspark.sources.tables import FEATURE_COLUMNS, INTEGER_FEATURES

DATE_FIELDS = ["date_day", "date_month", "date_year", "date_hour", "date_minute", "date_second"]

# The 20 genre names of the API's "genre-<Name>" flags, in vector order.
API_GENRES = ["Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary",
              "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance",
              "Sci-Fi", "Short", "Thriller", "War", "Western"]

_RATING_FIELDS = ("userID long, movieID long, rating double, "
                  + ", ".join(f"{d} int" for d in DATE_FIELDS))


def _staged(df: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """One projection step. Each JSON document is parsed in its own step, so
    the parsed value is computed once even though many checks read it
    (Spark does not share work between the branches of a CASE)."""
    return df.select(*keep, *columns)


def _settled(df: DataFrame, keep: list[str], parsed: Column, out: str) -> DataFrame:
    """``df`` with the parsed struct as column ``out``, behind a one-row explode.

    Without it, a later filter on ``out.reason`` would be pushed below the
    projections with every check's parse inlined again; a filter cannot
    move below a generator, so the text is parsed once.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(out))


def _with_object(df: DataFrame, keep: list[str], col: str, kind: str, out: str) -> DataFrame:
    """``df`` with the JSON text of ``col`` parsed as one object of type ``kind``.

    The text is read as the only element of an array, so that anything after
    the object makes the whole text invalid (NULL).
    """
    listed = _staged(df, keep, F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), f"array<{kind}>").alias("_all"))
    return _staged(listed, keep, F.when(F.size("_all") == 1, F.get("_all", F.lit(0))).alias(out))


def parse_feed_messages(df: DataFrame, col: str = "message", out: str = "_p") -> DataFrame:
    """``df`` plus struct ``out`` for a queue message ``{"<row number>": {userID, movieID, rating, ...}}``.

    Fields: row_no, user_id, movie_id, rating, the six date fields and
    ``reason`` (NULL for a valid message). A message is valid when it is a
    JSON object with exactly one key (a whole number), whose value is an
    object with integer userID and movieID and a numeric rating in [0, 5].
    Works on batch and streaming DataFrames alike.
    """
    keep = df.columns
    env = _with_object(df, keep, col, "map<string,string>", "_env")
    parts = _staged(env, keep, F.col("_env").isNull().alias("_no_env"), F.size("_env").alias("_n"),
                    F.element_at(F.map_keys("_env"), 1).alias("_key"),
                    F.element_at(F.map_values("_env"), 1).alias("_text"))
    body = _staged(parts, keep, "_no_env", "_n", "_key", "_text", F.from_json("_text", _RATING_FIELDS).alias("_b"))
    b, row_no, rating = F.col("_b"), F.col("_key").try_cast("long"), F.col("_b.rating")
    reason = (F.when(F.col("_no_env"), F.lit("invalid_json"))
              .when(F.col("_n") != 1, F.lit("not_one_key"))
              .when(row_no.isNull(), F.lit("bad_row_number"))
              .when(b.isNull() | ~F.startswith(F.ltrim("_text"), F.lit("{")), F.lit("not_an_object"))
              .when(b["userID"].isNull(), F.lit("bad_user_id"))
              .when(b["movieID"].isNull(), F.lit("bad_movie_id"))
              .when(rating.isNull(), F.lit("missing_rating"))
              .when(F.isnan(rating), F.lit("nan_rating"))
              .when((rating < 0) | (rating > 5), F.lit("out_of_range")))
    parsed = F.struct(row_no.alias("row_no"), b["userID"].alias("user_id"), b["movieID"].alias("movie_id"),
                      rating.alias("rating"), *[b[d].alias(d) for d in DATE_FIELDS], reason.alias("reason"))
    return _settled(body, keep, parsed, out)


def parse_row_numbers(df: DataFrame, col: str = "message", out: str = "row_no") -> DataFrame:
    """``df`` plus the row number of a queue message, NULL where it cannot be read.

    It is the only key of a JSON object, in digits 0-9; what stands under it is not judged.
    """
    keep = df.columns
    env = _with_object(df, keep, col, "map<string,string>", "_env")
    key = _staged(env, keep, F.when(F.size("_env") == 1, F.element_at(F.map_keys("_env"), 1)).alias("_key"))
    return _settled(key, keep, F.when(F.col("_key").rlike("^[0-9]+$"), F.col("_key").try_cast("long")), out)


def parse_post_bodies(df: DataFrame, col: str = "body", out: str = "_p") -> DataFrame:
    """``df`` plus struct ``out`` of a rating API body: user_id, movie_id, rating, genres, reason.

    Valid when the body is a JSON object with integer userID and movieID. A
    NULL, NaN or absent rating becomes 0; an absent or NULL flag counts 0;
    ``genres`` lists the names whose flag is 1, ascending.
    """
    keep = df.columns
    fields = "userID long, movieID long, rating double, " + ", ".join(f"`genre-{g}` int" for g in API_GENRES)
    parsed = _staged(df, keep, F.from_json(F.col(col), fields).alias("_j"),
                     F.startswith(F.ltrim(F.col(col)), F.lit("{")).alias("_obj"))
    j = F.col("_j")
    reason = (F.when(j.isNull() | ~F.col("_obj"), F.lit("invalid_json"))
              .when(j["userID"].isNull(), F.lit("bad_user_id"))
              .when(j["movieID"].isNull(), F.lit("bad_movie_id")))
    rating = F.when(is_number(j["rating"]), j["rating"]).otherwise(F.lit(0.0))
    flagged = F.filter(F.array(*[F.when(j[f"genre-{g}"] == 1, F.lit(g)) for g in sorted(API_GENRES)]),
                       lambda g: g.isNotNull())
    return _settled(parsed, keep, F.struct(j["userID"].alias("user_id"), j["movieID"].alias("movie_id"),
                                           rating.alias("rating"), flagged.alias("genres"),
                                           reason.alias("reason")), out)


def parse_patient_records(df: DataFrame, col: str = "record", out: str = "_p") -> DataFrame:
    """``df`` plus struct ``out``: the eight features of a scoring request plus ``reason``.

    Valid when the text is a JSON object holding all eight features as JSON
    numbers; the six integer features must be whole (41.0 counts as 41).
    """
    keep = df.columns
    parsed = _with_object(df, keep, col, f"struct<{','.join(f'{c}:double' for c in FEATURE_COLUMNS)}>", "_j")
    j = F.col("_j")
    reason = F.when(j.isNull(), F.lit("invalid_json"))
    for c in FEATURE_COLUMNS:
        reason = reason.when(~is_number(j[c]), F.lit(f"missing_{c}"))
    for c in INTEGER_FEATURES:
        reason = reason.when(j[c] != F.floor(j[c]), F.lit(f"not_integer_{c}"))
    values = [(j[c].try_cast("long") if c in INTEGER_FEATURES else j[c]).alias(c) for c in FEATURE_COLUMNS]
    return _settled(parsed, keep, F.struct(*values, reason.alias("reason")), out)


def plain_decimal(x: Column) -> Column:
    """Shortest decimal text of a double, with a point and without exponent."""
    text = x.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", ""),
                                r"\.$", ".0")
    return F.when(F.contains(text, F.lit("E")), expanded).otherwise(text)


def canonical_record_text(features: Column) -> Column:
    """Feature values in schema order joined by ','; integers plain, doubles shortest."""
    parts = [features[c].cast("string") if c in INTEGER_FEATURES else plain_decimal(features[c])
             for c in FEATURE_COLUMNS]
    return F.concat_ws(",", *parts)


def record_digest(text: Column) -> Column:
    """Lower-case hex SHA-224 of the UTF-8 text."""
    return F.sha2(text, 224)


def short_id(digest: Column, modulus: int = 10_000) -> Column:
    """The 224-bit digest read as an unsigned integer, modulo ``modulus``.

    The digest is folded 32 bits at a time, (acc * 2^32 + chunk) mod m,
    which never leaves the long range.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.lit(6)),
                         lambda i: F.conv(digest.substr(i * 8 + 1, F.lit(8)), 16, 10)
                         .cast("long"))
    return F.aggregate(chunks, F.lit(0).cast("long"),
                       lambda acc, c: (acc * F.lit(4294967296) + c) % F.lit(modulus)).cast("int")
