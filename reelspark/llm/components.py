"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelspark.llm.common import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per linked id the smallest id reachable: rows of (id, component).

    ``links`` has columns ``a`` and ``b``. Each round every id takes the smallest
    label among its neighbours and then its label's label, so long chains need
    few rounds. Every round is written to the shared folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(both.filter("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["id"] == near["a"], "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        up = labels.select(F.col("id").alias("next"), F.col("component").alias("above"))
        step = saved(step.join(up, "next", "left").select(
            "id", "old", F.least("next", "above").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.filter("component <> old").isEmpty():
            return labels
