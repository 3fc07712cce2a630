"""Token ids of a corpus as files of directly addressable codes.

An id is split into 8-bit chunks. Level 1 holds the lowest chunk of every id,
level 2 the next chunk of the ids that have one, and so on. A continuation
bitmap per level marks the ids that go on, and a rank directory counts the marks
before every 512th, which tells where an id's next chunk is. Any single token can
be read that way without decoding its neighbours (``token_at``).

The files are Parquet tables with a row per block of documents in ascending
doc_id order; repeated ids are ordered by text. Null and empty texts are written
as their end id alone. Rows without a doc_id are left out. An empty table gives
empty files.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelspark.llm.common import identified, read_table, slices
from reelspark.llm.word_pieces import tokenizer_file, word_encoder
from reelspark.session import run_root

END_ID = 1
RANK_STEP = 512
BLOCK_SCHEMA = ("part int, block int, n_tokens long, doc_ids binary, doc_starts binary, "
                "chunks array<binary>, goes_on array<binary>, ranks array<binary>")


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of some ids, by level."""
    chunks, goes_on, ranks = [], [], []
    while len(ids):
        more = ids > 255
        marks = np.add.reduceat(more, np.arange(0, len(ids), RANK_STEP), dtype=np.int64)
        chunks.append((ids & 255).astype(np.uint8).tobytes())
        goes_on.append(np.packbits(more, bitorder="little").tobytes())
        ranks.append((np.cumsum(marks) - marks).astype("<i8").tobytes())
        ids = ids[more] >> 8
    return chunks, goes_on, ranks


def decode_levels(chunks: list[bytes], goes_on: list[bytes]) -> np.ndarray:
    """All ids of a block, as little-endian unsigned 32-bit integers."""
    ids = np.empty(0, "<u4")
    for chunk, bits in zip(reversed(chunks), reversed(goes_on)):
        here = np.frombuffer(chunk, np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(here), bitorder="little").astype(bool)
        here[more] |= ids << 8
        ids = here
    return ids


def token_at(block, index: int) -> int:
    """The id at a position of a block, from a few bytes of each level."""
    token = 0
    for level, (chunk, bits, ranks) in enumerate(zip(block["chunks"], block["goes_on"], block["ranks"])):
        token |= chunk[index] << (8 * level)
        if not bits[index // 8] >> (index % 8) & 1:
            break
        step = index // RANK_STEP
        near = np.frombuffer(bits, np.uint8)[step * RANK_STEP // 8:index // 8 + 1]
        marked = np.unpackbits(near, count=index % RANK_STEP, bitorder="little").sum()
        index = int(np.frombuffer(ranks, "<i8")[step] + marked)
    return token


def _encode(batches: Iterator[pd.DataFrame], tokenizer: str) -> Iterator[pd.DataFrame]:
    encoder = word_encoder(tokenizer)
    for block, batch in enumerate(slices(batches)):
        ids, starts = encoder.encode(batch["text"].tolist())
        ids = np.insert(ids, starts[1:], END_ID)
        starts = starts + np.arange(len(starts))
        chunks, goes_on, ranks = encode_levels(ids)
        yield pd.DataFrame({"part": batch["part"][:1], "block": block, "n_tokens": len(ids),
                            "doc_ids": [batch["doc_id"].to_numpy("<i8").tobytes()],
                            "doc_starts": [starts.astype("<i8").tobytes()],
                            "chunks": [chunks], "goes_on": [goes_on], "ranks": [ranks]})


def _per_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids = decode_levels(list(row.chunks), list(row.goes_on))
            starts = np.frombuffer(row.doc_starts, "<i8")
            yield pd.DataFrame({
                "part": row.part, "block": row.block, "doc_id": np.frombuffer(row.doc_ids, "<i8"),
                "inside": starts[:-1], "n_tokens": np.diff(starts),
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]})


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode the texts and write them as token files under ``path``."""
    ordered = identified(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(
        functools.partial(_encode, tokenizer=tokenizer), BLOCK_SCHEMA)
    blocks.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: where its ids start in the corpus, how many, and their checksum."""
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = files.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    blocks = sizes.select("part", "block", F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("block_start")).join(parts, "part")
    found = files.select("part", "block", "doc_ids", "doc_starts", "chunks", "goes_on").mapInPandas(
        _per_document, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(blocks, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("inside")).alias("start"),
        "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write a corpus as token files in the shared folder and report them per document."""
    spark = docs.sparkSession
    path = f"{run_root(spark)}/corpus/tokens-{uuid.uuid4().hex[:10]}"
    write_token_files(docs, path, tokenizer or tokenizer_file())
    return read_token_files(spark, path)


def document_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token files of all documents of the folder, reported per document."""
    return tokenized(read_table(spark, table_dir, "documents"))
