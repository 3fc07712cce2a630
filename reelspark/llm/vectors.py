"""Tables of vectors: usable rows, Arrow batches as matrices, and the first entries of many rankings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

DIMENSIONS = 64


def usable_vectors(rows: DataFrame, *columns: str, dimensions: int = DIMENSIONS,
                   below: float = float("inf")) -> DataFrame:
    """Ids, vectors and the named columns of the rows that can be compared.

    Left out: rows without an id, and vectors that are null, have another number
    of components, or hold one that is null, NaN, or not ``below`` in size.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < below))
    return rows.select("vec_id", "embedding", *columns).filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & fits)


def is_zero(vector: Column) -> Column:
    return F.forall(vector, lambda x: x == 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix, one row per list."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that matrices built on them stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class FirstEntries:
    """For each of ``n`` rankings the first ``k`` entries seen, by key and then by id."""

    def __init__(self, n: int, k: int, dtype: type):
        self.n, self.k = n, k
        self.ranking = np.empty(0, np.int64)
        self.key, self.id = np.empty(0, dtype), np.empty(0, np.int64)
        self.most = np.inf if np.issubdtype(dtype, np.floating) else np.iinfo(dtype).max
        self._last = np.full(n, self.most, dtype)

    def add(self, keys: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Entries ``ids`` with one row of ``keys`` per ranking; only the ``allowed`` ones count."""
        keys = np.where(allowed, keys, self.most)
        last = self._last
        if keys.shape[1] > self.k:
            last = np.minimum(last, np.partition(keys, self.k - 1, axis=1)[:, self.k - 1])
        # Entries that tie with the last one stay, since their ids decide.
        ranking, column = np.nonzero((keys <= last[:, None]) & allowed)
        if not len(ranking):
            return
        ranking = np.concatenate((self.ranking, ranking))
        key = np.concatenate((self.key, keys[ranking[len(self.key):], column]))
        number = np.concatenate((self.id, ids[column]))
        order = np.lexsort((number, key, ranking))
        ranking, key, number = ranking[order], key[order], number[order]
        place = np.arange(len(ranking)) - np.searchsorted(ranking, ranking)
        first = place < self.k
        self.ranking, self.key, self.id = ranking[first], key[first], number[first]
        full = place == self.k - 1
        self._last[ranking[full]] = key[full]
