"""Jobs that build on stored tables, also across processes."""

from __future__ import annotations

import json
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F
from reelspark.operators.drift import feature_drift
from reelspark.plans import likes_jobs, model_jobs
from reelspark.session import STORE_SETTING
from reelspark.sources.store import Store
from tests.oracle import assert_same, duck


def in_new_process(store: str, statement: str):
    """The JSON value that ``statement`` prints in a process of its own, with ``store`` as the shared folder."""
    code = f"""import json
from pyspark.sql import SparkSession
from reelspark.plans import likes_jobs, stream_jobs
from reelspark.streaming import feed_streams as FS
from reelspark.sources.store import Store
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("{STORE_SETTING}", "{store}")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC").getOrCreate())
{statement}"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.splitlines()[-1])


def test_refreshed_graph(spark, sf0001, odd_dir, scratch):
    for name, folder in (("plain", sf0001), ("odd", odd_dir)):
        store = Store(spark, f"{scratch}/{name}")
        changes = likes_jobs.refresh_like_graph(spark, folder, store)
        assert_same(changes, duck(folder), likes_jobs.REFRESH_LIKE_GRAPH_SQL)
        # The old likes and the changes give the new ones, and the documents say the same.
        pairs = {tuple(r) for r in store.read("likes").select("user_id", "movie_id").collect()}
        for r in changes.collect():
            (pairs.add if r["change"] == "added" else pairs.remove)((r["user_id"], r["movie_id"]))
        for table, a, b in (("current_user_documents", "user_id", "liked_movies"),
                            ("current_movie_documents", "movie_id", "liked_by")):
            rows = store.read(table)
            listed = rows.select(a, F.explode(b).alias("other")).collect()
            assert {(r[0], r[1]) if a == "user_id" else (r[1], r[0]) for r in listed} == pairs
            assert len(listed) == len(pairs) and rows.select(a).distinct().count() == rows.count()


def test_drift_of_known_distributions(spark):
    one = spark.createDataFrame([(float(i % 7), i, 3) for i in range(70)], "same double, apart int, still int")
    other = spark.createDataFrame([(float(i % 7), i + 100, 3 + (i == 0)) for i in range(14)], one.schema)
    found = {r["feature"]: r for r in feature_drift(one, other, one.columns).collect()}
    assert abs(found["same"]["drift"]) < 1e-12 and found["apart"]["drift"] == 1
    assert abs(found["still"]["drift"] - 1 / 14) < 1e-12 and found["apart"]["request_mean"] == 106.5
    none = feature_drift(one, other.limit(0), ["same"]).first()
    assert none["record_mean"] == 3 and none["request_mean"] is None and none["drift"] is None


def test_request_drift(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/patient_records.parquet").toPandas()
    valid, _ = model_jobs.parse_requests(spark.read.parquet(f"{sf0001}/patient_requests.parquet"))
    requests = valid.toPandas()
    for r in model_jobs.request_drift(spark, sf0001).collect():
        a, b = np.sort(records[r["feature"]]), np.sort(requests[r["feature"]].astype(float))
        at = np.union1d(a, b)
        apart = np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)
        assert abs(r["drift"] - np.abs(apart).max()) < 1e-9 and abs(r["request_mean"] - b.mean()) < 1e-6


def error(rows, predicted="predicted"):
    return float(np.sqrt(np.mean((rows["rating"] - rows[predicted]) ** 2)))
