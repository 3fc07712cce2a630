"""Ingestion, positions and the rating store."""

from __future__ import annotations

import json

import pytest


def test_order_statistics_match_sorting(spark):
    import random

    from reelspark.operators.sequencing import order_statistics
    rnd = random.Random(11)
    # Made-up values with one heavily repeated value and a wide spread.
    values = [7] * 3000 + [rnd.randrange(-10**9, 10**9) for _ in range(2000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(5)
    want = sorted(v for v in values if v is not None)
    ranks = [0, 1, 999, 2500, 4999, len(want) - 1]
    got = order_statistics(df, "x", ranks, buckets=16, max_collect=50)
    assert got == {k: want[k] for k in ranks}
