"""As-of lookups: the latest event value of a key strictly before a point in time.

``last_value_before`` answers, for every query row (key, time), "what was the
value of the newest event of this key with an earlier time?" without
sending all rows of a key to one task:

1. events and queries are range-partitioned together on (key, time), so a
   key with very many rows spans several partitions;
2. inside each partition a window over (partition, key) carries the last
   event value forward;
3. a key that continues from earlier partitions gets the last value of
   those partitions as a carry. Only the first and last key of each
   partition can cross a boundary, so the carry table has at most one row
   per partition and is the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.sources.store import checkpointed


def last_value_before(events: DataFrame, queries: DataFrame, key: str, time: str,
                      value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``queries`` with ``out`` = value of the latest event of the same key with an earlier time.

    ``events`` holds (key, time, value); ``queries`` holds (key, time) and
    any payload columns, which are returned unchanged. Events at the same
    time as a query are not seen by it. NULL when no earlier event exists.
    ``partitions`` fixes the number of range partitions (default: the
    session's shuffle partitions, adapted at run time).
    """
    ev = events.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_tb"),
                       F.col(value).alias("_v"))
    payload = [c for c in queries.columns if c not in (key, time)]
    qs = queries.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(0).alias("_tb"),
                        F.struct(*[F.col(c) for c in payload]).alias("_q"), F.col(key), F.col(time))
    rows = ev.unionByName(qs, allowMissingColumns=True)
    order = ["_k", "_t", "_tb"]
    ranged = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    tagged = checkpointed(ranged.withColumn("_pid", F.spark_partition_id()))

    w = (Window.partitionBy("_pid", "_k").orderBy("_t", "_tb")
         .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_local", F.last("_v", ignorenulls=True).over(w))

    carries = _carries(tagged)
    answered = local.where(F.col("_tb") == 0)
    if carries is not None:
        answered = answered.join(F.broadcast(carries), ["_pid", "_k"], "left")
        filled = F.coalesce(F.col("_local"), F.col("_carry"))
    else:
        filled = F.col("_local")
    return answered.select(F.col(key), F.col(time), *[F.col(f"_q.{c}").alias(c) for c in payload],
                           filled.alias(out))


def _carries(tagged: DataFrame) -> DataFrame | None:
    """(_pid, _k, _carry) for keys that continue from earlier partitions."""
    spark = tagged.sparkSession
    bounds = tagged.groupBy("_pid").agg(F.min("_k").alias("kmin"), F.max("_k").alias("kmax"))
    bound_rows = sorted((r["_pid"], r["kmin"], r["kmax"]) for r in bounds.collect())
    if len(bound_rows) < 2:
        return None
    last_keys = F.broadcast(spark.createDataFrame([(p, kmax) for p, _, kmax in bound_rows],
                                                  tagged.select(F.col("_pid"), F.col("_k")).schema))
    tails = (tagged.where(F.col("_v").isNotNull()).join(last_keys, ["_pid", "_k"], "left_semi")
             .groupBy("_pid", "_k").agg(F.max_by("_v", F.struct("_t", "_tb")).alias("_last")))
    tail_of = {(r["_pid"], r["_k"]): r["_last"] for r in tails.collect()}
    carry_rows, run_key, run_value = [], None, None
    for pid, kmin, kmax in bound_rows:
        if run_value is not None and kmin == run_key:
            carry_rows.append((pid, kmin, run_value))
        if (pid, kmax) in tail_of:
            run_key, run_value = kmax, tail_of[(pid, kmax)]
        elif not (kmin == kmax == run_key):
            run_key, run_value = kmax, None
    if not carry_rows:
        return None
    schema = tagged.select("_pid", "_k", F.col("_v").alias("_carry")).schema
    return spark.createDataFrame(carry_rows, schema)
