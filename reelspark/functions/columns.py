"""Column expressions shared by the jobs: value checks and rating rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(c: Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def counts_for_genres(rating: Column, movie_id: Column) -> Column:
    """A rating line counts in genre means when it has a movie and a non-zero number.

    A zero rating means "not rated" in genre means; NaN and NULL are missing.
    """
    return movie_id.isNotNull() & is_number(rating) & (rating != F.lit(0.0))


def counts_for_users(rating: Column) -> Column:
    """A line makes its user known to the profile jobs when it carries a number."""
    return is_number(rating)


def counts_for_likes(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """A line counts in the likes graph when user, movie and a number are present.

    Zero ratings count here: they lower the user's mean.
    """
    return user_id.isNotNull() & movie_id.isNotNull() & is_number(rating)


def rating_reason(movie_id: Column, rating: Column) -> Column:
    """First failed check of a ratings-file line, or 'valid'."""
    return (F.when(movie_id.isNull(), F.lit("null_movie_id"))
            .when(rating.isNull(), F.lit("null_rating"))
            .when(F.isnan(rating), F.lit("nan_rating"))
            .when((rating < 0) | (rating > 5), F.lit("out_of_range"))
            .otherwise(F.lit("valid")))


def safe_mean(total: Column, count: Column) -> Column:
    """total / count, or 0 when nothing was counted."""
    return F.when(count > 0, total / count.cast("double")).otherwise(F.lit(0.0))


def utc_timestamp(year: Column, month: Column, day: Column,
                  hour: Column, minute: Column, second: Column) -> Column:
    """Timestamp from six date fields, NULL when they are NULL or invalid."""
    return F.try_make_timestamp(year, month, day, hour, minute, second.try_cast("decimal(8,6)"),
                                F.lit("UTC"))
