"""Classifier life cycle: gradients, splits, evaluation, digests, persistence and serving."""

from __future__ import annotations

import hashlib
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelspark.plans import model_jobs as J
from reelspark.sources.tables import FEATURE_COLUMNS, INTEGER_FEATURES, read_table


def test_split_sizes_and_determinism(spark, sf001):
    records = read_table(spark, sf001, "patient_records")
    n = records.count()
    a = J.split_assignment(records, 42)
    b = J.split_assignment(records.repartition(5), 42)
    assert a.where("split = 'test'").count() == math.ceil(0.25 * n)
    assert a.count() == n == a.select("record_id").distinct().count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_folds_keep_class_shares(spark, sf001):
    rows = read_table(spark, sf001, "patient_records")
    folds = J.stratified_folds(rows).groupBy("Outcome", "fold").count().collect()
    by_class = {}
    for r in folds:
        by_class.setdefault(r["Outcome"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 3 and max(counts) - min(counts) <= 1


def _canonical(obj):
    parts = []
    for c in FEATURE_COLUMNS:
        v = obj[c]
        parts.append(str(int(v)) if c in INTEGER_FEATURES else repr(float(v)))
    return ",".join(parts)


def test_record_digest_matches_python(spark, odd_dir):
    got = {r["request_id"]: r for r in J.record_hash_id(spark, odd_dir).collect()}
    for r in read_table(spark, odd_dir, "patient_requests").collect():
        try:
            obj = json.loads(r["record"])
        except ValueError:
            assert r["request_id"] not in got
            continue
        ok = isinstance(obj, dict) and all(
            isinstance(obj.get(c), (int, float)) and not isinstance(obj.get(c), bool) for c in FEATURE_COLUMNS)
        ok = ok and all(float(obj[c]).is_integer() for c in INTEGER_FEATURES)
        assert (r["request_id"] in got) == ok
        if ok:
            digest = hashlib.sha224(_canonical(obj).encode("utf-8")).hexdigest()
            assert got[r["request_id"]]["record_digest"] == digest
            assert got[r["request_id"]]["short_id"] == int(digest, 16) % 10000


def test_retrain_then_serve(spark, sf0001):
    row = J.retrain_classifier(spark, sf0001, max_iter=10).first()
    n = read_table(spark, sf0001, "patient_records").count()
    assert row["train_rows"] + row["test_rows"] == n
    first = J.score_requests_incremental(spark, sf0001)
    rows = sorted(map(tuple, first.collect()))
    assert len(rows) == first.select("record_digest").distinct().count()
    assert sorted(map(tuple, J.score_requests_incremental(spark, sf0001).collect())) == rows
    proba = J.predict_proba(spark, sf0001)
    assert proba.where((F.col("p0") < 0) | (F.col("p0") > 1)).count() == 0
    streamed = {r["record_digest"]: r for r in J.stream_score_requests(spark, sf0001).collect()}
    batch = {r["record_digest"]: r for r in first.collect()}
    assert set(streamed) == set(batch)
    for k, r in batch.items():
        assert streamed[k]["first_request_id"] == r["first_request_id"]
        assert streamed[k]["p0"] == pytest.approx(r["p0"])


def test_files_and_samples(spark, odd_dir):
    back = J.split_files_roundtrip(spark, odd_dir)
    types = dict(back.dtypes)
    assert all(types[c] == "int" for c in INTEGER_FEATURES + ["Outcome"])
    assert types["BMI"] == "double" and types["DiabetesPedigreeFunction"] == "double"
    records = read_table(spark, odd_dir, "patient_records")
    assert back.count() == records.count()
    last = J.last_patient_record(spark, odd_dir).first()
    top = records.orderBy(F.col("record_id").desc()).first()
    assert last["record_id"] == top["record_id"]
    assert json.loads(last["body"]) == {c: top[c] for c in FEATURE_COLUMNS}


def test_align_by_position(spark, odd_dir, scratch):
    records = read_table(spark, odd_dir, "patient_records")
    records.repartitionByRange(4, "record_id").sortWithinPartitions("record_id").select(*FEATURE_COLUMNS) \
        .write.parquet(scratch + "/f")
    records.repartitionByRange(2, "record_id").sortWithinPartitions("record_id").select("Outcome") \
        .write.parquet(scratch + "/l")
    got = J.align_by_position(spark.read.parquet(scratch + "/f"), spark.read.parquet(scratch + "/l"))
    want = [tuple(r) for r in records.orderBy("record_id").select(*FEATURE_COLUMNS, "Outcome").collect()]
    assert [tuple(r)[1:] for r in got.orderBy("position").collect()] == want
    with pytest.raises(ValueError):
        J.align_by_position(spark.read.parquet(scratch + "/f"), spark.read.parquet(scratch + "/l").limit(3))


def test_swapped_model_serves_only_late_requests(spark, sf0001):
    requests = spark.read.parquet(f"{sf0001}/patient_requests.parquet")
    middle = np.median([r[0] for r in requests.select("request_id").collect()])
    late = J.parse_requests(requests)[0].where(F.col("request_id") > middle)
    found = J.model_swap(spark, sf0001).collect()
    assert sorted(r["record_digest"] for r in found) == sorted(r[0] for r in late.select("record_digest").distinct().collect())
    assert len({r["model_version"] for r in found}) == 1
    assert all(abs(r["p0"] + r["p1"] - 1) < 1e-9 for r in found)


def test_lookup_by_short_id(spark, sf0001):
    stored = J.score_requests_incremental(spark, sf0001).collect()
    wanted = sorted({r["short_id"] for r in stored})[::3]
    found = J.prediction_lookup(spark, sf0001, [*wanted, 10_001])
    assert sorted(map(tuple, found.collect())) == sorted(
        (r["short_id"], r["record_digest"], r["p0"]) for r in stored if r["short_id"] in wanted)
