"""Prepare a document corpus for training, stage by stage.

Every stage takes the documents that the one before it kept. ``run`` writes each
stage's result to the shared folder and reads it back, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.llm.common import read_table, saved
from reelspark.llm.decontamination import without_contaminated
from reelspark.llm.mixing import mixed_documents
from reelspark.llm.near_duplicates import without_near_duplicates
from reelspark.llm.quality import keep_good_documents
from reelspark.llm.token_files import tokenized


def quality_rules(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and the failed lines of the others."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark table."""
    return without_contaminated(docs, read_table(spark, table_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Mixes the sources to their target weights; a document used twice is two rows."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Writes the token files and reports them per document."""
    return tokenized(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's report."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
