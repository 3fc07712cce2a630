"""Remove passages that an earlier document already has.

Bucket-pointer refinement over the suffixes of all texts, as UTF-8 bytes. A
suffix's first bucket pointer is the hash of its first ``GRAM`` bytes. Suffixes in
one bucket are refined by the pointers of the suffixes ``GRAM`` bytes further on,
which gives the buckets of equal ``PASSAGE``-byte strings; a bucket's members
after its smallest doc_id are repeats.

To keep the suffixes of a corpus off the network, a passage travels under the
smallest gram hash inside it. Equal passages have equal keys, and neighbouring
passages mostly share theirs:

1. Keys are gathered to find those of two documents or more.
2. Only stretches of text under such keys are gathered, and refined.
3. The repeated byte ranges go back to their documents.

Before both shuffles each task settles what it can among its own documents and
sends on only the smallest doc_id of each bucket, so the size of a group of copies
does not decide the size of a task. All places of a passage in that document go on,
since an earlier document elsewhere makes each of them a repeat. Null texts are empty; texts shorter than a passage
stay whole. Rows that share a doc_id never count as repeats of each other. Rows
without a doc_id are left out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelspark.llm.common import identified, read_table, slices
from reelspark.llm.shingles import mixed

PASSAGE = 50
GRAM = 25
# Bytes of text whose keys meet in one task.
GROUP_BYTES = 4_000_000
# Characters handled at once; the arrays over them then fit a core's cache.
SLICE = 500_000
_SETTLED = "bucket int, settled boolean, doc_ids binary, "
KEYS = _SETTLED + "keys binary"
STRETCHES = _SETTLED + "starts binary, sizes binary, bytes binary"


def _pointers(data: np.ndarray) -> np.ndarray:
    """For every position the hash of the ``GRAM`` bytes from there on."""
    padded, odd = np.concatenate((data, np.zeros(GRAM + 8, np.uint8))), np.uint64(0x9E3779B97F4A7C15)
    eight = np.lib.stride_tricks.as_strided(padded, (len(data) + GRAM, 8), (1, 1))
    out = np.empty(len(data), np.uint64)
    for start in range(0, len(data), 1 << 15):  # a piece at a time stays in the cache
        n = min(1 << 15, len(data) - start)
        near = np.ascontiguousarray(eight[start:start + n + GRAM]).view(np.uint64)[:, 0]
        piece = mixed(near[:n] + odd)
        for at in (8, 16, GRAM - 8):
            piece = mixed(piece * odd + near[at:at + n])
        out[start:start + n] = piece
    return out


def _passage_keys(pointers: np.ndarray) -> np.ndarray:
    """For every passage the smallest pointer of the grams inside it."""
    low, width, wanted = pointers, 1, PASSAGE - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:len(low) - step], low[step:])
        width += step
    return low


def _runs(batch: pd.DataFrame):
    """The passages of some texts as runs with the same key in one document.

    Gives the joined bytes, each run's start in them, its count of passages, its
    key, its document's place in the batch, where each document starts, and the
    pointers of all positions.
    """
    texts = [(t or "").encode() for t in batch["text"]]
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < PASSAGE:
        none = np.empty(0, np.int64)
        return data, none, none, none.view(np.uint64), none, bounds, none.view(np.uint64)
    pointers = _pointers(data)
    keys = _passage_keys(pointers)
    counts = np.maximum(np.diff(bounds) - PASSAGE + 1, 0)
    first = np.zeros(len(data) + 1, np.int64)
    np.add.at(first, bounds[:-1][counts > 0], 1)
    np.add.at(first, (bounds[:-1] + counts)[counts > 0], -1)
    inside = np.cumsum(first)[:len(keys)] > 0
    breaks = np.concatenate(([True], keys[1:] != keys[:-1]))
    breaks[bounds[:-1][bounds[:-1] < len(keys)]] = True
    ends = (bounds[:-1] + counts)
    breaks[ends[ends < len(keys)]] = True
    starts = np.flatnonzero(breaks)
    sizes = np.diff(np.append(starts, len(keys)))
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    return data, starts, sizes, keys[starts], np.searchsorted(bounds, starts, "right") - 1, bounds, pointers


def _plain(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values).astype(kind).tobytes()


def _packed(values: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(_plain(values, kind), 1)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket number with the places where it stands."""
    order = np.argsort(buckets, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(part):
            yield int(buckets[part[0]]), part


def _shared_keys(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by key and document: keys, ids, and whether another document has the key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    last = np.append(new[1:], len(keys)) - 1
    return keys, ids, np.repeat(ids[new] != ids[last], last - new + 1)


def _send_keys(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    for batch in slices(batches, size=SLICE):
        _, _, _, keys, place, _, _ = _runs(batch)
        # 32 bits are enough here: a chance match only costs a comparison later.
        keys, ids, shared = _shared_keys(keys & np.uint64(0xFFFFFFFF), batch["doc_id"].to_numpy(np.int64)[place])
        first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.empty(0, bool)
        rows = []
        for settled, wanted in ((True, shared), (False, first)):
            k, i = keys[wanted], ids[wanted]
            spread = mixed(i.view(np.uint64)) if settled else mixed(k)
            rows += [(b, settled, _packed(i[p], "<i8"), _packed(k[p], "<u4"))
                     for b, p in _by_bucket((spread % np.uint64(buckets)).astype(np.int64))]
        yield pd.DataFrame(rows, columns=["bucket", "settled", "doc_ids", "keys"])


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, column)), kind)


def _gather_keys(group: pd.DataFrame) -> pd.DataFrame:
    settled, open_ = group[group["settled"]], group[~group["settled"]]
    keys, ids, shared = _shared_keys(_joined(open_["keys"], "<u4"), _joined(open_["doc_ids"], "<i8"))
    ids = np.concatenate((ids[shared], _joined(settled["doc_ids"], "<i8")))
    keys = np.concatenate((keys[shared], _joined(settled["keys"], "<u4")))
    parts = list(_by_bucket(ids))
    return pd.DataFrame({"id": [i for i, _ in parts], "keys": [_plain(keys[p], "<u4") for _, p in parts]})


def _refine(pointers: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For passages by position: whether a smaller id has the same one.

    Passages are sorted by the pointer at their start; where a bucket holds more
    than one, it is refined by the pointers ``GRAM`` bytes further on.
    """
    repeated = np.zeros(len(starts), bool)
    if not len(starts):
        return repeated
    head = pointers[starts]
    order = np.argsort(head)
    same = head[order][1:] == head[order][:-1]
    order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    order = order[np.lexsort((ids[order], pointers[starts[order] + PASSAGE - GRAM], head[order]))]
    if len(order):
        a, b = head[order], pointers[starts[order] + PASSAGE - GRAM]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        smallest = ids[order][new][np.cumsum(new) - 1]
        repeated[order] = ids[order] > smallest
    return repeated


def _ranges(starts: np.ndarray, ids: np.ndarray, counts: np.ndarray, repeated: np.ndarray):
    """Repeated passages of runs as (ids, first byte, end) ranges.

    ``starts`` are the runs' first bytes in their documents.
    """
    run = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[run]
    change = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
    breaks = np.flatnonzero(np.diff(run)) + 1
    breaks = breaks[repeated[breaks - 1] & repeated[breaks]] if len(breaks) else breaks
    edges = np.sort(np.concatenate((change, breaks, breaks)))
    first, last = edges[::2], edges[1::2] - 1
    return ids[run[first]], at[first], at[last] + PASSAGE


def _united(ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte ranges with those that touch or overlap in one document made one."""
    order = np.lexsort((first, ids))
    ids, first, end = ids[order], first[order], end[order]
    if not len(ids):
        return ids, first, end
    # Each document's positions are moved past those of the one before it, with a gap.
    moved = np.cumsum(np.append(0, ids[1:] != ids[:-1])) * (end.max() + 1)
    reach = np.maximum.accumulate(end + moved)
    new = np.flatnonzero(np.append(True, (first + moved)[1:] > reach[:-1]))
    return ids[new], first[new], np.append(reach[new[1:] - 1], reach[-1]) - moved[new]


def _passages(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The start of every passage of some runs."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _send_stretches(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    for batch in slices(batches, size=SLICE):
        data, starts, counts, keys, place, bounds, pointers = _runs(batch)
        wanted = np.zeros(len(starts), bool)
        edges = np.searchsorted(place, np.arange(len(batch) + 1))
        short = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        for shared, a, b in zip(batch["shared"], edges[:-1], edges[1:]):
            if b > a and shared is not None and len(shared):
                wanted[a:b] = np.isin(short[a:b], np.frombuffer(b"".join(shared), "<u4"))
        starts, counts, keys, place = starts[wanted], counts[wanted], keys[wanted], place[wanted]
        ids, offset = batch["doc_id"].to_numpy(np.int64)[place], starts - bounds[place]
        repeated = _refine(pointers, _passages(starts, counts), np.repeat(ids, counts))
        found, first, end = _united(*_ranges(offset, ids, counts, repeated))
        spread = mixed(found.view(np.uint64)) % np.uint64(buckets)
        rows = [(b, True, _packed(found[p], "<i8"), _packed(first[p], "<i8"), _packed(end[p], "<i8"), b"")
                for b, p in _by_bucket(spread.astype(np.int64))]
        if len(counts):
            # A run goes on if it holds a passage that is not settled as repeated here.
            goes = np.logical_or.reduceat(~repeated, np.cumsum(counts) - counts)
            starts, counts, keys, ids, offset = starts[goes], counts[goes], keys[goes], ids[goes], offset[goes]
        raw = data.tobytes()
        for b, p in _by_bucket((mixed(keys) % np.uint64(buckets)).astype(np.int64)):
            pieces = b"".join([raw[s:s + n + PASSAGE - 1] for s, n in zip(starts[p].tolist(), counts[p].tolist())])
            rows.append((b, False, _packed(ids[p], "<i8"), _packed(offset[p], "<i8"), _packed(counts[p], "<i8"), zstandard.compress(pieces, 3)))
        yield pd.DataFrame(rows, columns=["bucket", "settled", "doc_ids", "starts", "sizes", "bytes"])


def _gather_stretches(group: pd.DataFrame) -> pd.DataFrame:
    settled, open_ = group[group["settled"]], group[~group["settled"]]
    ids, offset, counts = (_joined(open_[c], "<i8") for c in ("doc_ids", "starts", "sizes"))
    data = _joined(open_["bytes"], np.uint8)
    starts = np.cumsum(counts + PASSAGE - 1) - (counts + PASSAGE - 1)
    repeated = _refine(_pointers(data), _passages(starts, counts), np.repeat(ids, counts))
    found = _united(*_ranges(offset, ids, counts, repeated))
    ids, first, end = (np.concatenate((x, _joined(settled[c], "<i8")))
                       for x, c in zip(found, ("doc_ids", "starts", "sizes")))
    # A text has less than 2^31 bytes, so one number holds both ends.
    return pd.DataFrame({"id": ids, "range": (first << 32) | end})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches, size=SLICE):
        rows = []
        for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["ranges"]):
            data = (text or "").encode()
            kept, removed, spans, done = [], 0, 0, 0
            if ranges is not None and len(ranges):
                last = -1
                for both in sorted(ranges.tolist()):
                    a, b = max(both >> 32, done), min(both & 0xFFFFFFFF, len(data))
                    if b > a:
                        spans += a != last
                        kept.append(data[done:a])
                        removed += b - a
                        done = last = b
            kept.append(data[done:])
            rows.append((doc_id, len(data), removed, spans, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document the bytes left after removing repeated passages, and how much went."""
    docs = identified(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // GROUP_BYTES))
    shared = docs.mapInPandas(functools.partial(_send_keys, buckets=buckets), KEYS).groupBy("bucket").applyInPandas(
        _gather_keys, "id long, keys binary").groupBy("id").agg(F.collect_list("keys").alias("shared"))
    # Both joins below read one and the same shuffle of the texts.
    known = docs.join(shared, docs["doc_id"] == shared["id"], "left").select("doc_id", "text", "shared")
    ranges = known.mapInPandas(functools.partial(_send_stretches, buckets=buckets), STRETCHES).groupBy(
        "bucket").applyInPandas(_gather_stretches, "id long, range long").groupBy("id").agg(
        F.collect_list("range").alias("ranges"))
    return docs.join(ranges, docs["doc_id"] == ranges["id"], "left").select("doc_id", "text", "ranges").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What repeated passages take from every document of the folder."""
    return without_repeats(read_table(spark, table_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
