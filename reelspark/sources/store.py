"""A folder of Parquet tables written as immutable snapshots.

Parquet has no row-level writes, so every change writes a new snapshot
folder ``<root>/<table>/v<NNNNNN>`` and readers take the newest complete one
(the one with a ``_SUCCESS`` marker). Appends add files to the newest
snapshot after removing rows whose key is already stored, which makes a
retried append a no-op. Keyed upserts write a new snapshot.

The root lives under the cluster's shared checkpoint folder, so snapshots
survive the loss of any executor. The store only deletes folders it created
itself during this run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelspark.session import run_root


class Store:
    """Snapshot tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    @classmethod
    def for_job(cls, spark: SparkSession, name: str, source: str = "") -> "Store":
        """The store of one job family and input folder in this run's shared folder."""
        tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{run_root(spark)}/{name}-{tag}")

    # -- paths and listing -------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str, unfinished: bool = False) -> list[int]:
        """Snapshot numbers in order, with those of failed writes if asked for."""
        path = self._Path(self.table_dir(table))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                if unfinished or self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[1:]))
        return sorted(out)

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        return f"{self.table_dir(table)}/v{versions[-1]:06d}" if versions else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def tables(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if self.exists(n))

    def folder_has(self, folder: str, prefix: str) -> bool:
        """True when ``folder`` exists and holds an entry whose name starts with ``prefix``."""
        path = self._Path(folder)
        return self._fs.exists(path) and any(s.getPath().getName().startswith(prefix)
                                             for s in self._fs.listStatus(path))

    # -- reads and writes --------------------------------------------------
    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no snapshot in {self.root}")
        return self.spark.read.parquet(path)

    def write_snapshot(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                       cluster_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's new snapshot and return it read back.

        ``cluster_by`` range-partitions and sorts the rows so that Parquet
        min/max statistics let id lookups skip most files.
        """
        versions = self._versions(table, unfinished=True)
        path = f"{self.table_dir(table)}/v{(versions[-1] + 1 if versions else 1):06d}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._created.add(self.table_dir(table))
        return self.spark.read.parquet(path)

    def create_if_absent(self, df: DataFrame, table: str) -> tuple[DataFrame, bool]:
        """Write ``df`` only when the table has no snapshot yet; True when created."""
        if self.exists(table):
            return self.read(table), False
        return self.write_snapshot(df, table), True

    def append_new(self, df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        """Append the rows of ``df`` whose key is not stored yet; returns the table.

        A retried or repeated append therefore adds nothing.
        """
        path = self.current_path(table)
        if path is None:
            return self.write_snapshot(df, table)
        stored = self.spark.read.parquet(path).select(*keys)
        fresh = df.join(stored, keys, "left_anti")
        fresh.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def upsert(self, df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        """New snapshot: stored rows whose key is absent from ``df``, plus ``df``."""
        path = self.current_path(table)
        if path is None:
            return self.write_snapshot(df, table)
        kept = self.spark.read.parquet(path).join(df.select(*keys), keys, "left_anti")
        return self.write_snapshot(kept.unionByName(df, allowMissingColumns=True), table)

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        return self.write_snapshot(df, table)

    def truncate(self, table: str) -> DataFrame:
        """New empty snapshot with the same schema."""
        current = self.read(table)
        return self.write_snapshot(current.limit(0), table)

    def drop(self, table: str) -> bool:
        """Delete a table folder, only when this store created it in this run."""
        folder = self.table_dir(table)
        if folder not in self._created:
            return False
        self._fs.delete(self._Path(folder), True)
        self._created.discard(folder)
        return True


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows (for instance row
    numbers), and so that a lost executor does not recompute a long lineage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        from reelspark.session import checkpoint_dir
        checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

