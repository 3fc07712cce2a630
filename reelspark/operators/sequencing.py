"""Positions and ranks that stay exact without funnelling rows into one task.

``consecutive_positions`` numbers rows 0, 1, 2, ... in a total order: the
rows are range-partitioned on the order (so a large table spreads over many
tasks), numbered within each partition, and shifted by the row counts of the
partitions before them. The counts, one row per partition, are broadcast to the rows.

``rank_within`` ranks rows inside groups the same way, so a group holding a
third of all rows is split over many tasks instead of sorted by one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.sources.store import checkpointed

_LOW_BITS = (1 << 33) - 1


def _order_exprs(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def consecutive_positions(df: DataFrame, order: list, name: str = "position",
                          start: int = 0) -> DataFrame:
    """``df`` with ``name`` = start + number of rows before it in ``order``.

    ``order`` should be a unique key; the numbering is materialised once in
    the checkpoint folder, so every later use sees the same numbers.
    """
    exprs = _order_exprs(order)
    ordered = df.repartitionByRange(*exprs).sortWithinPartitions(*exprs)
    tagged = checkpointed(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_before"))
    numbered = tagged.withColumn("_part", part).join(_sums_before(counts, "_part", ["_before"]), "_part")
    position = F.lit(start) + F.col("_before") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return numbered.select(*df.columns, position.cast("long").alias(name))


def _sums_before(totals: DataFrame, part: str, columns: list[str]) -> DataFrame:
    """Per partition number, the column sums of the partitions before it.

    ``totals`` has one row per partition, so it is small enough for one
    task and for a broadcast.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(part, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in columns]))


def rank_within(df: DataFrame, group: list[str], order: list, name: str = "rank") -> DataFrame:
    """1-based rank of each row inside its group, in ``order`` (a unique order).

    Rows are numbered over the whole table in (group, order) order; a row's
    rank is its number minus the first number of its group, plus one. The
    first numbers come from a partial aggregation, so hot groups stay split.
    """
    numbered = consecutive_positions(df, [*group, *order], name="_pos")
    firsts = numbered.groupBy(*group).agg(F.min("_pos").alias("_first"))
    return (numbered.join(firsts, group, "inner")
            .withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first"))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their 1-based rank.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000)
    Spark trims every map task's rows to ``k`` per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*_order_exprs(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def running_totals(df: DataFrame, order: list, columns: list[str], suffix: str = "_cum") -> DataFrame:
    """``df`` with, for each column c, ``c + suffix`` = sum of c over this row and all rows before it.

    Same scheme as ``consecutive_positions``: range partitions in ``order``
    (a unique order), running sums inside each partition, then the totals of
    the partitions before added as offsets.
    """
    exprs = _order_exprs(order)
    tagged = checkpointed(df.repartitionByRange(*exprs).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(*exprs).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.sum(c).over(w).alias(f"_l{c}") for c in columns])
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_b{c}") for c in columns])
    return local.join(_sums_before(totals, "_pid", [f"_b{c}" for c in columns]), "_pid").select(
        *df.columns, *[(F.col(f"_l{c}") + F.col(f"_b{c}")).alias(c + suffix) for c in columns])


def order_statistics(df: DataFrame, col: str, ranks: list[int], buckets: int = 4096,
                     max_collect: int = 100_000) -> dict[int, object]:
    """Exact k-th smallest non-null values of a numeric column, for 0-based ``ranks``.

    Histogram narrowing: count values per bucket of the current range (one
    pass over one column, ``buckets`` rows to the driver), keep the bucket
    that holds the wanted rank, and repeat until at most ``max_collect``
    values remain, which are then taken in order. A range holding a single
    repeated value ends at once, so hot values cost nothing extra.
    """
    vals = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    return {k: _kth(vals, k, buckets, max_collect) for k in sorted(set(ranks))}


def _kth(vals: DataFrame, k: int, buckets: int, max_collect: int):
    sub, below = vals, 0
    while True:
        stats = sub.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
        n, lo, hi = stats["n"], stats["lo"], stats["hi"]
        if k < below or k >= below + n:
            raise IndexError(f"rank {k} outside the {below + n} values")
        if lo == hi:
            return lo
        if n <= max_collect:
            return sub.orderBy("_v").limit(k - below + 1).collect()[-1]["_v"]
        width = (float(hi) - float(lo)) / buckets
        bucket = F.least(F.floor((F.col("_v").cast("double") - F.lit(float(lo))) / F.lit(width)),
                         F.lit(buckets - 1)).cast("int")
        counts = sorted((r["b"], r["n"]) for r in sub.groupBy(bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("n")).collect())
        for b, c in counts:
            if k < below + c:
                sub = sub.where(bucket == F.lit(b))
                break
            below += c


def running_max_before(df: DataFrame, key: str, order: str, value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = max of ``value`` over the earlier rows (in ``order``) of the same key.

    ``order`` must be unique within a key. NULL when no earlier row of the
    key has a value. Rows are range-partitioned on (key, order), so a key
    holding a third of all rows spans many tasks; each partition takes a
    windowed maximum of its own rows, and a key continuing from earlier
    partitions gets their maximum as a carry. Only the last key of each
    partition can continue into the next one, so one row per partition
    reaches the driver. ``partitions`` fixes the number of range partitions
    (default: the session's shuffle partitions, adapted at run time).

    The input is held (memory, then executor disk) until the range partitions
    are checkpointed: the range bounds come from a sampling pass over the
    input, and an expensive input such as parsed messages is then computed
    once, not twice.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = held.repartitionByRange(partitions, key, order) if partitions else held.repartitionByRange(key, order)
    tagged = checkpointed(ranged.withColumn("_pid", F.spark_partition_id()))
    held.unpersist()
    w = Window.partitionBy("_pid", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_lmax", F.max(value).over(w))
    bounds = sorted((r["_pid"], r["kmin"], r["kmax"]) for r in
                    tagged.groupBy("_pid").agg(F.min(key).alias("kmin"), F.max(key).alias("kmax")).collect())
    if len(bounds) < 2:
        return local.withColumnRenamed("_lmax", out).drop("_pid")
    spark = df.sparkSession
    last_keys = spark.createDataFrame([(p, kmax) for p, _, kmax in bounds],
                                      tagged.select("_pid", key).schema)
    tail_max = {(r["_pid"], r[key]): r["_m"] for r in
                tagged.join(F.broadcast(last_keys), ["_pid", key], "left_semi")
                .groupBy("_pid", key).agg(F.max(value).alias("_m")).collect()}
    carries, run_key, run_max = [], None, None
    for pid, kmin, kmax in bounds:
        continues = run_key is not None and kmin == run_key
        if continues and run_max is not None:
            carries.append((pid, kmin, run_max))
        part_max = tail_max.get((pid, kmax))
        if continues and kmax == kmin:
            run_max = part_max if run_max is None else (run_max if part_max is None else max(run_max, part_max))
        else:
            run_key, run_max = kmax, part_max
    if not carries:
        return local.withColumnRenamed("_lmax", out).drop("_pid")
    schema = tagged.select("_pid", key, F.col(value).alias("_carry")).schema
    carry = F.broadcast(spark.createDataFrame(carries, schema))
    return (local.join(carry, ["_pid", key], "left")
            .withColumn(out, F.greatest("_lmax", "_carry")).drop("_pid", "_lmax", "_carry"))
