"""Mix sources to target weights in fixed-length blocks.

Each source's words are laid end to end and cut into blocks of ``BLOCK_WORDS``.
The mix is a row of output shards. Every shard draws how many of its slots go
to each source. A source's blocks are put into pseudorandom order by a keyed hash,
and its slots take them in that order, a second round starting only when all its
blocks are used; so a block's place tells how often it is used, and no slot is
listed. Nothing depends on how the input is partitioned, so a rerun gives the same
mix.

Weights 5, 2, 1 repeat over the sources in code point order, a null source
last. Together the sources get ``TOTAL_SHARE`` of all words, but none more than
``MAX_REPEATS`` times its own size; what it can't take goes to the others by
weight. Null and blank texts have size 0 and take nothing. Repeated rows are
separate documents. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelspark.llm.common import read_table, saved, with_row, word_count
from reelspark.operators.sequencing import rank_within

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 65536
# A source's documents are numbered in so many groups, so that a source with
# a third of all rows is spread over the cluster.
GROUPS = 4096
# Block numbers are listed in stretches, spread over the cluster first.
STRETCH = 65536
SEED = 7


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: number, size and target in words, from rows of (source, size).

    The target is ``min(MAX_REPEATS * size, level * weight)``. The level is found
    by filling the sources up in the order in which they reach their limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    limit = MAX_REPEATS * F.col("source_size").cast("double")
    sources = (sources.withColumn("source_no", number).withColumn("weight", weight)
               .withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight")))
    filling = Window.orderBy("full_at", "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = (TOTAL_SHARE * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    # The level if every source from here on stays below its limit.
    sources = sources.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)
    return sources.withColumn("target", F.least("limit", F.coalesce(
        level["level"] * F.col("weight"), F.col("limit")))).select("source_no", "source", "source_size", "target")


def _laid_out(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds each document's first word position ``start`` within its source."""
    rows = (rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(GROUPS)))
            .join(sources, rows["source"].eqNullSafe(sources["source"]), "left").drop("source"))
    totals = rows.groupBy("source_no", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "group",
                           F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("group_start"))
    inside = (Window.partitionBy("source_no", "group").orderBy("doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
    return (rows.join(totals, ["source_no", "group"])
            .withColumn("start", F.col("group_start") + F.col("inside")).drop("group", "group_start", "inside"))


def _block_uses(sources: DataFrame) -> DataFrame:
    """How often the mix uses each block: rows of (source_no, block, uses)."""
    everything = Window.partitionBy()
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("target").over(everything)
    shares = sources.filter("target > 0").select(
        "source_no", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks"),
        (F.sum("target").over(upto) / total).alias("high"),
        ((F.sum("target").over(upto) - F.col("target")) / total).alias("low"),
        F.ceil(total / BLOCK_WORDS).alias("slots"))
    shards = shares.withColumn("shard", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SHARD_SLOTS))))
    # Multinomial counts by systematic sampling: one random offset a shard,
    # each count within one slot of its expectation.
    size = F.least(F.lit(SHARD_SLOTS), F.col("slots") - F.col("shard") * SHARD_SLOTS)
    offset = F.pmod(F.xxhash64(F.lit(SEED), "shard"), F.lit(1 << 40)) / float(1 << 40)
    drawn = F.floor(size * F.col("high") + offset) - F.floor(size * F.col("low") + offset)
    slots = shards.groupBy("source_no", "blocks").agg(F.sum(drawn).alias("drawn")).select(
        "source_no", "blocks", F.least("drawn", MAX_REPEATS * F.col("blocks")).alias("drawn"))
    stretches = slots.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(STRETCH))))
    blocks = stretches.repartition("source_no", "from").withColumn("block", F.explode(F.sequence(
        F.col("from"), F.least(F.col("from") + STRETCH, "blocks") - 1))).drop("from")
    ordered = rank_within(blocks.withColumn("key", F.xxhash64(F.lit(SEED), "source_no", "block")),
                          ["source_no"], ["key", "block"], "place")
    uses = F.floor(F.col("drawn") / F.col("blocks")) + (F.col("place") <= F.col("drawn") % F.col("blocks")).cast("long")
    # Written, so that the planner knows its size.
    return saved(ordered.select("source_no", "block", uses.alias("uses")).filter("uses > 0"), "blocks")


def _used_pieces(laid_out: DataFrame, uses: DataFrame) -> DataFrame:
    """Each document's pieces by block, with how often the mix uses them.

    ``piece_start`` counts words from the start of the document.
    """
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    pieces = laid_out.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return (pieces.withColumn("piece_start", begin - F.col("start")).withColumn("piece_words", end - begin)
            .join(uses, ["source_no", "block"], "left").withColumn("uses", F.coalesce("uses", F.lit(0))))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix_counts(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken."""
    sized = saved(_sized(docs), "sizes")
    sources = saved(source_targets(sized), "sources")
    keys = ["source_no", "start", "doc_id", "size", "source_size", "target"]
    pieces = _used_pieces(_laid_out(sized, sources), _block_uses(sources))
    return (pieces.groupBy(*keys)
            .agg(F.sum(F.coalesce(F.col("piece_words") * F.col("uses"), F.lit(0))).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def _kept_text(text: Column, pieces: Column) -> Column:
    """The words of some pieces, each with the white space before it."""
    words = F.regexp_extract_all(text, F.lit(r"[ \t-\r]*+[^ \t-\r]++"), F.lit(0))
    return F.array_join(F.flatten(F.transform(pieces, lambda p: F.slice(
        words, (p["piece_start"] + 1).cast("int"), p["piece_words"].cast("int")))), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each time that a document is used.

    A row's text holds the pieces taken in that round, in their order; the
    whole text, unchanged, if all were. Other columns are as in the input.
    """
    sized = saved(_sized(docs), "sizes")
    sources = saved(source_targets(sized), "sources")
    rows = with_row(docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count(F.col("text")))
    pieces = _used_pieces(_laid_out(sized, sources), _block_uses(sources)).filter("uses > 0")
    rounds = pieces.withColumn("round", F.explode(F.sequence(F.lit(1).cast("long"), F.col("uses"))))
    taken = rounds.groupBy("source_no", "start", "round").agg(
        F.sort_array(F.collect_list(F.struct("piece_start", "piece_words"))).alias("pieces"),
        F.sum("piece_words").alias("taken"))
    mixed = _laid_out(rows, sources).filter("size > 0").join(taken, ["source_no", "start"])
    text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
        _kept_text(F.col("row.text"), F.col("pieces")))
    return mixed.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the folder."""
    return mix_counts(read_table(spark, table_dir, "documents"))
