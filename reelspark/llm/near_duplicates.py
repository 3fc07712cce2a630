"""Near-duplicate documents with HyperMinHash signatures.

1. Each document's shingle hashes fall into ``REGISTERS`` buckets. A bucket's
   register keeps its smallest hash in 16 bits: the count of leading zeros and
   the ``MANTISSA_BITS`` bits after the first one.
2. Documents with the same shingle set are one class from here on.
3. Bands of registers are hashed; documents that share a band are candidates.
   A band's members are paired with its smallest member only, so a group of
   thousands of copies gives thousands of pairs and not millions.
4. A pair goes on if its similarity, estimated from the registers and corrected
   for registers that agree by chance, can reach the threshold. It is then
   confirmed on the full shingle sets.
5. Members of a band that are still apart after these links are compared with
   each other, so a pair whose smallest member was no match is not missed. Bands of up
   to ``PAIRED`` members list their pairs, as above. A larger one is cut into blocks of
   about ``BLOCK`` members, and a task compares two blocks by their full sets. It returns
   which members belong together and never a list of pairs, so thousands of texts that
   are only roughly alike give thousands of rows.

Null and blank texts have an empty set and link with nothing. Repeated rows of a
document are one document; rows without a doc_id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelspark.llm.common import identified, read_table, saved, slices, with_row
from reelspark.llm.components import smallest_reachable
from reelspark.llm.shingles import mixed, shingle_sets

SIMILARITY_PERCENT = 75
REGISTERS = 128
MANTISSA_BITS = 10
BANDS, BAND_REGISTERS = 60, 6
# Sets with fewer shingles than this fill too few registers for an estimate.
MIN_ESTIMATED = 256
# Six standard deviations of the estimate below the threshold.
MIN_ESTIMATE = SIMILARITY_PERCENT / 100 - 6 * (0.75 * 0.25 / REGISTERS) ** 0.5
# Two different sets agree on a register by chance about this often.
CHANCE = 2.0 ** -MANTISSA_BITS / 2

# Larger bands are compared in blocks, so many shingles at a time.
PAIRED, BLOCK, COLUMNS = 16, 2048, 4096

_LOW = 57  # bits of a hash below its bucket number
_rng = np.random.default_rng(5)
_BAND_OF = np.stack([_rng.permutation(REGISTERS)[:BAND_REGISTERS] for _ in range(BANDS)])
_REFILL = _rng.integers(0, REGISTERS, (64, REGISTERS))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty sorted set, as rows of 16-bit numbers.

    An empty bucket takes over the register of another one, found by a fixed
    sequence of tries, so that small sets agree as often as they are similar.
    """
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    if not sets:
        return out
    hashes = np.concatenate(sets)
    cell = (np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * REGISTERS
            + (hashes >> np.uint64(_LOW)).astype(np.int64))
    smallest = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    value = (hashes[smallest] & np.uint64((1 << _LOW) - 1)).astype(np.float64)
    mantissa, exponent = np.frexp(np.maximum(value, 1.0))
    bits = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    zeros = np.clip(_LOW - exponent, 0, 62)
    out.reshape(-1)[cell[smallest]] = (1 + (zeros << MANTISSA_BITS) + bits).astype(np.uint16)
    original = out.copy()
    for tries in _REFILL:
        rows, columns = np.nonzero(out == 0)
        if not len(rows):
            return out
        out[rows, columns] = original[rows, tries[columns]]
    while (out == 0).any():
        out = np.where(out == 0, np.roll(out, 1, axis=1), out)
    return out


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        sets = shingle_sets(batch["text"].tolist())
        full = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
            "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in full],
            "set_b": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in full],
            "registers": [r.tobytes() for r in signatures(full)]})


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        registers = np.frombuffer(b"".join(batch["registers"]), np.uint16).reshape(-1, REGISTERS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(batch), BANDS)).copy()
        for k in range(BAND_REGISTERS):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + registers[:, _BAND_OF[:, k]])
        yield pd.DataFrame({"band": keys.reshape(-1).view(np.int64),
                            "id": np.repeat(batch["doc_id"].to_numpy(), BANDS),
                            "n": np.repeat(batch["n_shingles"].to_numpy(), BANDS)})


@F.pandas_udf(T.DoubleType())
def _estimated(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity by the share of equal registers, less those equal by chance."""
    if not len(a):
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    return pd.Series(((left == right).mean(axis=1) - CHANCE) / (1 - CHANCE))


@F.pandas_udf(T.BinaryType())
def _set_of(text: pd.Series) -> pd.Series:
    return pd.Series([s.tobytes() for s in shingle_sets(text.tolist())])


@F.pandas_udf(T.LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles two sets have in common."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                      for x, y in zip(a, b)], dtype="int64")


def _size_allows(a: str, b: str):
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _promising(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs (a, b) whose estimated similarity can reach the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         F.col("registers").alias(f"registers_{side}")), side)
    return pairs.filter((F.least("n_a", "n_b") < MIN_ESTIMATED)
                        | (_estimated("registers_a", "registers_b") >= MIN_ESTIMATE)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = (F.length("set_a") + F.length("set_b")) / 8
    common = pairs.select("a", "b", both.alias("both"), _shared("set_a", "set_b").alias("common"))
    return common.filter(100 * F.col("common") >= SIMILARITY_PERCENT * (F.col("both") - F.col("common"))).select("a", "b")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set is shared by no two; the others are numbered anew.
    number = np.cumsum(times > 1) - 1
    owner, column = owner[times[shingle] > 1], number[shingle[times[shingle] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[part], column[part] - start] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, [len(x) for x in sets])
    return common.astype(np.int64)


def _together(members: pd.DataFrame) -> pd.DataFrame:
    """Links that join the members of one or two blocks as their similarities do, one per component at most."""
    members = members.drop_duplicates("id")
    sets = [np.frombuffer(x, np.uint64) for x in members["shingles"]]
    common, sizes = common_shingles(sets), np.array([len(x) for x in sets])
    _, group = np.unique(members["component"], return_inverse=True)
    linked = 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - common)
    linked |= group[:, None] == group
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label, len(sets)).min(axis=1)
    ids = members["id"].to_numpy()
    links = pd.DataFrame({"a": ids[label], "b": ids, "group": group})
    return links[group[label] != group].drop_duplicates(["a", "group"])[["a", "b"]]


def _links_within(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the members (band, id, component) of each band, by their full sets."""
    blocks = apart.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = apart.join(blocks, "band").select("band", "id", "component", own.alias("own"),
                                              F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component")
    return dealt.join(sets.withColumnRenamed("doc_id", "id"), "id").groupBy("band", "low", "high").applyInPandas(
        _together, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest doc_id reachable over links between
    documents of at least ``SIMILARITY_PERCENT`` percent similarity; ``kept``
    marks the one document of each component that has that id.
    """
    docs = identified(docs)
    signed = saved(docs.mapInPandas(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, registers binary"), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    first = signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classes = saved(first.join(signed, same_set).filter("doc_id = class_id").select(
        "doc_id", "n_shingles", "registers").dropDuplicates(["doc_id"]), "classes")

    bands = classes.mapInPandas(_bands, "band long, id long, n long")
    shared = bands.groupBy("band").agg(F.min("id").alias("rep"), F.count("*").alias("members")).filter("members > 1")
    bands = saved(bands.join(shared.select("band", "rep"), "band"), "bands")
    stars = saved(_promising(bands.filter("id <> rep").select(
        F.col("rep").alias("a"), F.col("id").alias("b")).distinct(), classes), "pairs")

    # The texts of documents in shared bands, as sets.
    wanted = bands.select(F.col("id").alias("doc_id")).distinct()
    sets = saved(docs.join(wanted, "doc_id", "left_semi").select(
        "doc_id", _set_of("text").alias("shingles")).dropDuplicates(["doc_id"]), "sets")
    links = saved(_confirmed(stars, sets), "links")
    groups = smallest_reachable(links)

    # Bands whose members are still in different groups.
    placed = bands.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("members")).filter("low < high").select("band", "members")
    placed = saved(placed.join(apart, "band").select("band", "members", "id", "n", "component"), "apart")
    few = placed.filter(F.col("members") <= PAIRED)
    left = few.select("band", F.col("id").alias("a"), F.col("n").alias("m"), F.col("component").alias("group_a"))
    right = few.select("band", F.col("id").alias("b"), "n", F.col("component").alias("group_b"))
    across = left.join(right, "band").filter((F.col("group_a") < F.col("group_b")) & _size_allows("m", "n"))
    tried = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    across = saved(_promising(across.join(tried, ["a", "b"], "left_anti"), classes), "pairs")
    within = _links_within(placed.filter(F.col("members") > PAIRED).select("band", "id", "component"), sets)
    more = saved(_confirmed(across, sets).union(within.distinct()), "links")
    if not more.isEmpty():
        groups = smallest_reachable(links.union(more))

    found = first.join(groups, first["class_id"] == groups["id"], "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component_id"))
    result = signed.select("doc_id", *same_set).join(found, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each near-duplicate group, with all their columns."""
    kept = saved(near_duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct(), "kept")
    rows = with_row(docs, doc_id=F.col("doc_id"))
    # Rows that share a chosen doc_id are copies too.
    return rows.join(kept, rows["doc_id"] == kept["kept_id"]).dropDuplicates(["kept_id"]).select("row.*")


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of the folder."""
    return near_duplicate_groups(read_table(spark, table_dir, "documents"))
