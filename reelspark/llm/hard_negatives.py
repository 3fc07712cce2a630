"""Hard negatives for contrastive training, from exact inner products.

For each anchor the nearest rows of its own label are its positives. A hard
negative is a row of another label whose score lies in a window below the
positive's score: near enough to teach something, not so near that its label is
in doubt.

Components are scaled to whole numbers and scores are exact, so ties are real ties.
The products are computed in a residue number system: the matrices are multiplied
modulo several primes in 32-bit floating point, where every partial sum is a whole
number below 2^24, and Chinese remaindering gives the signed scores back.

Anchors are taken in pages of ``ANCHORS`` rows. Tasks go over all rows once for the
positives of a page and once for its negatives, in small blocks, and keep only the
first entries of each ranking, so no label or group of copies is ever gathered.

Rows without a label, and vectors with null, non-finite or oversized components or
another number of components, take no part. A repeated vec_id counts once. An
anchor without positives, or a positive without negatives in its window, gives no
row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reelspark.llm.common import saved
from reelspark.llm.vectors import FirstEntries, matrix, numbers, pieces, usable_vectors
from reelspark.operators.sequencing import top_per_group

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score as tenths of the positive's score.
WINDOW = (3, 9)
# Anchors of a page, and rows that are scored against them at a time.
ANCHORS, BLOCK = 4096, 512
# Larger components could give scores beyond 64 bits.
LARGEST = 2.0 ** 18

# The largest primes below 1024: 64 products of centred residues stay below 2^24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
_TERMS = 64

_FOUND = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    return (x + prime // 2) % prime - prime // 2


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole-number matrices, exact for results below 2^58 in size."""
    longest = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    bound, total, radix = 2.01 * longest[0] * longest[1] + 1, np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        left, right = (_centred(m, prime).astype(np.float32) for m in (a, b))
        residue = np.zeros_like(total)
        for k in range(0, a.shape[1], _TERMS):
            residue += (left[:, k:k + _TERMS] @ right[:, k:k + _TERMS].T).astype(np.int64)
        # The next digit of the mixed-radix number that has all residues so far.
        total += radix * _centred((residue - total) % prime * pow(radix, -1, prime), prime)
        radix *= prime
        if radix > bound:
            break
    return total


def _whole(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.floor(SCALE * matrix(column).astype(np.float64)).astype(np.int64)


def _scored(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple]:
    """Per block of rows: their ids and labels, and the scores of all anchors with them."""
    for batch in pieces(batches, BLOCK):
        yield numbers(batch["vec_id"]), numbers(batch["label"]), exact_products(anchors, _whole(batch["embedding"]))


def _nearest_of_label(rows: DataFrame, page: pa.Table) -> DataFrame:
    """The positives of the page's anchors: (anchor_id, positive_id, score, rank)."""
    ids, labels, vectors = numbers(page["vec_id"]), numbers(page["label"]), _whole(page["embedding"])

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = FirstEntries(len(ids), POSITIVES, np.int64)
        for row_ids, row_labels, scores in _scored(batches, vectors):
            best.add(-scores, row_ids, (labels[:, None] == row_labels) & (ids[:, None] != row_ids))
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[best.ranking], "positive_id": best.id, "score": -best.key})

    found = rows.mapInArrow(positives, "anchor_id long, positive_id long, score long")
    return top_per_group(found, ["anchor_id"], [F.col("score").desc(), "positive_id"], POSITIVES)


def _in_window(rows: DataFrame, page: pa.Table, positives: pa.Table) -> DataFrame:
    """The first negatives of every positive of the page's anchors."""
    ids, labels, vectors = numbers(page["vec_id"]), numbers(page["label"]), _whole(page["embedding"])
    # One column for the first positives of all anchors, one for the second, and so on.
    shape = (len(ids), POSITIVES)
    has, positive, score = np.zeros(shape, bool), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    at = np.searchsorted(ids, numbers(positives["anchor_id"])), numbers(positives["rank"]) - 1
    has[at], positive[at], score[at] = True, numbers(positives["positive_id"]), numbers(positives["score"])
    lowest, highest = -(-WINDOW[0] * score // 10), WINDOW[1] * score // 10

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [FirstEntries(len(ids), NEGATIVES, np.int64) for _ in range(POSITIVES)]
        for row_ids, row_labels, scores in _scored(batches, vectors):
            other = labels[:, None] != row_labels
            for k, entries in enumerate(best):
                entries.add(-scores, row_ids, other & has[:, k, None] & (scores >= lowest[:, k, None])
                            & (scores <= highest[:, k, None]))
        for k, entries in enumerate(best):
            at = entries.ranking
            yield pa.RecordBatch.from_pydict({
                "anchor_id": ids[at], "positive_id": positive[at, k], "negative_id": entries.id,
                "positive_score": score[at, k], "negative_score": -entries.key})

    found = rows.mapInArrow(negatives, _FOUND)
    return top_per_group(found, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), "negative_id"], NEGATIVES)


def _pages(anchors: DataFrame) -> Iterator[pa.Table]:
    """The anchors in order of their ids, ``ANCHORS`` at a time."""
    page = anchors.orderBy("vec_id").limit(ANCHORS).toArrow()
    while page.num_rows:
        yield page
        rest = anchors.filter(F.col("vec_id") > page["vec_id"][-1].as_py())
        page = rest.orderBy("vec_id").limit(ANCHORS).toArrow() if page.num_rows == ANCHORS else page.slice(0, 0)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds, against all rows.

    ``rows`` has vec_id, embedding and label. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    usable = usable_vectors(rows, "label", below=LARGEST).filter("label is not null")
    usable = saved(usable.withColumn("label", F.col("label").cast("long")).dropDuplicates(["vec_id"]), "vectors")
    parts = [saved(_in_window(usable, page, _nearest_of_label(usable, page).toArrow()), "negatives")
             for page in _pages(usable.filter(is_anchor))]
    empty = rows.sparkSession.createDataFrame([], _FOUND + ", rank int")
    return reduce(DataFrame.unionByName, parts or [empty]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
