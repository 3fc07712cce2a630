"""Differences between the distributions of two tables, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.sequencing import running_totals


def _values(rows: DataFrame, features: list[str], side: int) -> DataFrame:
    """One row per cell: feature, value and a count for its side."""
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                               for f in features]))
    return rows.select(cells).select("feature", "value", F.lit(1 - side).alias("_a"), F.lit(side).alias("_b"))


def feature_drift(expected: DataFrame, observed: DataFrame, features: list[str]) -> DataFrame:
    """Per feature both means and the greatest distance between the two distributions.

    ``drift`` is the greatest absolute difference, over all values x, of the shares
    of rows with at most x. Equal values are counted together first; the counts are
    then added up in order over range partitions, so no task sorts a whole feature.
    Means and drift are NULL where a side has no rows.
    """
    counts = _values(expected, features, 0).union(_values(observed, features, 1)).groupBy("feature", "value").agg(
        F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    summed = running_totals(counts, ["feature", "value"], ["_a", "_b"])
    # The running totals go on from feature to feature; each starts where the ones before it end.
    totals = summed.groupBy("feature").agg(
        F.sum("_a").alias("_n"), F.sum("_b").alias("_m"),
        F.sum(F.col("value") * F.col("_a")).alias("_x"), F.sum(F.col("value") * F.col("_b")).alias("_y"),
        F.min(F.col("_a_cum") - F.col("_a")).alias("_from_a"), F.min(F.col("_b_cum") - F.col("_b")).alias("_from_b"))
    shares = summed.select("feature", "_a_cum", "_b_cum").join(F.broadcast(totals), "feature")
    apart = F.abs(F.try_divide(F.col("_a_cum") - F.col("_from_a"), "_n") - F.try_divide(F.col("_b_cum") - F.col("_from_b"), "_m"))
    return shares.groupBy("feature").agg(
        F.try_divide(F.first("_x"), F.first("_n")).alias("record_mean"),
        F.try_divide(F.first("_y"), F.first("_m")).alias("request_mean"), F.max(apart).alias("drift"))
