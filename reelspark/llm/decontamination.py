"""Find benchmark passages in documents with spaced seeds.

A seed is a mask over consecutive words that ignores some positions, so a
passage with single words replaced still shares seeds with its source. Seeds of
documents and benchmark items are joined on their hash. At each hit the item is
laid over the document, word by word. The document is contaminated if the two
agree on ``MIN_OVERLAP`` of the item's words or more, or of the ``NEAR`` words
around the hit, so that a part of a long item counts too. Around the hit a word may
stand one place off, as it does after a word that was added or left out.

Case and punctuation are ignored. Items shorter than a mask are too short to tell
from chance and match nothing. Null and empty texts hold no passage and match
nothing; repeated rows of a document are reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelspark.llm.common import read_table, saved, with_row, word_array

# Each mask is three pairs of words, by where they start in a window of
# ``SPAN`` words: 11011011 and 11001111, where words under a 0 may differ.
MASKS = ((0, 3, 6), (0, 4, 6))
SPAN = 8
MIN_OVERLAP = 0.75
NEAR = 20
# Benchmark seeds up to this number are sent to every executor (about 100 bytes
# each with the item's words shared by reference); more are joined by shuffle.
MAX_BROADCAST_SEEDS = 1_000_000
IGNORED = r"""[.,;:!?"'()\[\]{}«»“”‘’…]+"""


def _plain_words(text: Column) -> Column:
    return word_array(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), IGNORED, ""))


def _pairs(words: Column) -> Column:
    """A hash for each two neighbouring words; the masks are built from these."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _seeds(pairs: Column) -> Column:
    """All masked windows as (at, seed), in one array."""
    def windows(number: int) -> Column:
        hashes = F.transform(pairs, lambda p, i: F.struct(i.alias("at"), F.xxhash64(
            F.lit(number), p, *[F.get(pairs, i + at) for at in MASKS[number][1:]]).alias("seed")))
        return F.slice(hashes, 1, F.greatest(F.size(pairs) - SPAN + 1, F.lit(0)))
    return F.concat(*map(windows, range(len(MASKS))))


def _item_seeds(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", _plain_words(F.col("text")).alias("item")).filter(F.size("item") > 0)
    items = items.dropDuplicates(["item_id", "item"])
    items = items.withColumn("pairs", _pairs(F.col("item")))
    return items.select("item_id", "item", F.explode(_seeds(F.col("pairs"))).alias("s")).select(
        "item_id", "item", F.col("s.seed").alias("seed"), F.col("s.at").alias("item_at"))


def _agreement(words: Column, item: Column, offset: Column, shifts: tuple[int, ...] = (0,)) -> Column:
    """Share of an item's words that stand in the document at their place, or off it by one of the shifts."""
    def stands(word: Column, i: Column) -> Column:
        places = [offset + i + shift for shift in shifts]
        return F.coalesce(*[F.when(word == F.get(words, F.when(at >= 0, at)), True) for at in places], F.lit(False))
    return F.size(F.filter(item, stands)) / F.size(item)


def _agreement_near(words: Column, item: Column, offset: Column, item_at: Column) -> Column:
    """The same share for the ``NEAR`` words of the item around a hit."""
    start = F.greatest(F.least(item_at - (NEAR - SPAN) // 2, F.size(item) - NEAR), F.lit(0))
    return _agreement(words, F.slice(item, start + 1, NEAR), offset + start, (0, -1, 1))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contaminated documents: (doc_id, item_id, at, overlap), best place per item.

    ``at`` is the word position at which the item starts in the document, negative
    if the document begins inside it; ``overlap`` the share of the whole item that
    stands there.
    """
    items = saved(_item_seeds(benchmark), "benchmark-seeds")
    if items.count() <= MAX_BROADCAST_SEEDS:
        items = F.broadcast(items)
    frame = docs.select("doc_id", _plain_words(F.col("text")).alias("words"))
    frame = frame.withColumn("pairs", _pairs(F.col("words")))
    frame = frame.select("doc_id", "words", F.explode(_seeds(F.col("pairs"))).alias("s"))
    hits = frame.join(items, frame["s.seed"] == items["seed"]).select(
        "doc_id", "item_id", "item", "words", "item_at", (F.col("s.at") - F.col("item_at")).alias("at"))
    laid = F.col("words"), F.col("item"), F.col("at")
    hits = hits.withColumn("overlap", _agreement(*laid))
    found = (F.col("overlap") >= MIN_OVERLAP) | (_agreement_near(*laid, F.col("item_at")) >= MIN_OVERLAP)
    best = hits.filter(found).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("overlap", -F.col("at"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("at"), "best.overlap")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    found = saved(found, "contaminated")
    rows = with_row(docs, doc_id=F.col("doc_id"))
    return rows.join(found, rows["doc_id"] == found["found_id"], "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document of the folder that holds a passage of its benchmark table.

    One row per document: how many items it holds, which, and the best overlap.
    """
    found = find_passages(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"))
