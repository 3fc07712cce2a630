"""Streaming jobs: final tables equal batch statements, restarts lose and repeat nothing."""

from __future__ import annotations

import json

import pytest


def test_running_max_before_matches_replay(spark):
    import random

    from reelspark.operators.sequencing import running_max_before
    rnd = random.Random(5)
    # Made-up keyed values: key "hot" holds most rows, so it spans several
    # range partitions; some values are missing.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice("abc"), i,
             None if rnd.random() < 0.1 else rnd.randrange(1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r["k"], r["t"]): r["m"] for r in running_max_before(df, "k", "t", "v", "m", partitions=7).collect()}
    want, seen = {}, {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(k, t)] = seen.get(k)
        if v is not None:
            seen[k] = v if seen.get(k) is None else max(seen[k], v)
    assert got == want


def test_odd_requests_do_not_stop_the_job(spark):
    """Made-up requests: NaN is invalid, large whole numbers are valid, trailing text is not JSON."""
    from reelspark.functions.messages import parse_feed_messages, parse_patient_records

    def record(glucose):
        return ('{"Pregnancies": 1, "Glucose": %s, "BloodPressure": 70, "SkinThickness": 20, "Insulin": 0, '
                '"BMI": 30.5, "DiabetesPedigreeFunction": 0.2, "Age": 40}' % glucose)

    texts = [record("NaN"), record("1e12"), record("3000000000"), record("90"), record("90") + " more", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, record string")
    found = {r["i"]: r["_p"] for r in parse_patient_records(frame).collect()}
    assert [found[i]["reason"] is None for i in range(6)] == [False, True, True, True, False, False]
    assert (found[1]["Glucose"], found[2]["Glucose"]) == (10**12, 3 * 10**9)
    feed = spark.createDataFrame([('{"1": {"userID": 1, "movieID": 2, "rating": 3}} trailing',)], "message string")
    assert parse_feed_messages(feed).first()["_p"]["reason"] == "invalid_json"
