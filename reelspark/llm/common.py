"""Shared pieces of the corpus operators: reading, words, written tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelspark.session import run_root

# White space that separates words: space and the control characters 9 to 13.
GAP_CHARS = " \t\n\u000b\u000c\r"
GAPS = r"[ \t-\r]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAPS))


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Cuts the lineage: what follows survives lost executors without computing
    the frame again, and every reader sees the same rows.
    """
    spark = frame.sparkSession
    path = f"{run_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:10]}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Each row as one struct column ``row`` beside computed columns.

    Keeps the caller's own columns apart from the names used by an operator;
    ``select("row.*")`` gives the row back unchanged.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(whole, *[value.alias(name) for name, value in columns.items()])


def slices(batches: Iterator[pd.DataFrame], column: str = "text", size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches so that a piece holds about ``size`` characters of a column.

    A longer single text stays whole, in a piece of its own.
    """
    for batch in batches:
        if len(batch):
            number = batch[column].str.len().fillna(0).cumsum() // size
            for _, piece in batch.groupby(number.to_numpy(), sort=True):
                yield piece.reset_index(drop=True)


def identified(docs: DataFrame) -> DataFrame:
    """Ids and texts of the rows that have an id."""
    return docs.select("doc_id", "text").filter("doc_id is not null")


def hashed_sample(frame: DataFrame, key: str, content: str, rows: int) -> DataFrame:
    """The ``rows`` rows whose keys have the smallest hashes: a random sample that reruns repeat.

    The hash that bounds the sample is found first, from the keys alone, so
    each task sends on only the rows that are in the sample.
    """
    hashed = frame.withColumn("sample_hash", F.xxhash64(key))
    bound = hashed.select("sample_hash").orderBy("sample_hash").limit(rows).agg(F.max("sample_hash")).first()[0]
    return hashed.filter(F.col("sample_hash") <= bound).orderBy("sample_hash", content).limit(rows)
