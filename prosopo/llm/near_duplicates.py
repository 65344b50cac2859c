"""Near-duplicate documents by circulant MinHash and exact verification.

One permutation scatters the shingles over a universe of slots. A second one, shifted by
one slot per coordinate, gives all coordinates of a signature: coordinate k is the smallest
value that the second permutation, shifted by k, takes on the document's slots. Documents
that agree on a band of coordinates are candidates, and the full shingle sets decide.

Equal shingle sets become one class first, so that copies cost nothing further. Classes
are compared inside tasks, block by block, and only links that connect them leave a task:
a large group of near copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.components import connected_components
from prosopo.llm.tables import documents, sorted_groups, stored
from prosopo.llm.text import mix, shingles, text_slices, word_hashes

BANDS, ROWS = 32, 4
UNIVERSE_BITS = 22
BLOCK_BYTES, BLOCK_ROWS = 8 << 20, 2048
_CHUNK = 1 << 14
_RARE = 24
_shifted: dict[int, np.ndarray] = {}


def _windows(width: int) -> np.ndarray:
    """Row s holds the second permutation's value of slot s under every shift below ``width``."""
    if width not in _shifted:
        order = np.random.Generator(np.random.PCG64(9)).permutation(1 << UNIVERSE_BITS).astype(np.uint32)
        _shifted[width] = np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:width]]), width)
    return _shifted[width]


def _slots(values: np.ndarray) -> np.ndarray:
    """The first permutation: a bijection of the universe, applied to the hashes' slots."""
    mask = np.uint64((1 << UNIVERSE_BITS) - 1)
    x = values & mask
    x = (x * np.uint64(0x2545F) + np.uint64(0x1B873)) & mask
    x ^= x >> np.uint64(UNIVERSE_BITS // 2)
    return (x * np.uint64(0x1C6EF) & mask).astype(np.int64)


def signatures(sets: list[np.ndarray], width: int) -> np.ndarray:
    """One row of ``width`` coordinates for each non-empty set of shingle hashes."""
    windows, out = _windows(width), np.empty((len(sets), width), np.uint32)
    for i, values in enumerate(sets):
        slots = _slots(values)
        out[i] = windows[slots[:_CHUNK]].min(axis=0)
        for at in range(_CHUNK, len(slots), _CHUNK):
            np.minimum(out[i], windows[slots[at:at + _CHUNK]].min(axis=0), out=out[i])
    return out


def _shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    values, first = shingles(*word_hashes(column), size)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _describe(size: int, bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = _shingle_sets(batch.column("text"), size)
            full = np.array([len(s) > 0 for s in sets])
            some = [s for s in sets if len(s)]
            keys, low, high = [None] * len(sets), np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
            if some:
                coordinates = signatures(some, bands * rows).astype(np.uint64).reshape(-1, bands, rows)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), coordinates.shape[:2]).copy()
                for r in range(rows):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, r])
                low[full] = [s.sum(dtype=np.uint64) for s in some]
                high[full] = [mix(s ^ np.uint64(0xA5A5)).sum(dtype=np.uint64) for s in some]
                found = iter(band.view(np.int64))
                keys = [next(found) if f else None for f in full]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low.view(np.int64)),
                 pa.array(high.view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "low", "high", "bands"])
    return run


def _full_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [s.tobytes() for s in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two of the sets have in common.

    Rare values add to the few pairs that hold them, frequent ones go through a matrix product."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, value, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    owner, first = owner[order], np.concatenate([[0], np.cumsum(holders)[:-1]])
    common = np.zeros(n * n, np.int64)
    for count in range(2, min(_RARE, n) + 1):
        rows = owner[first[holders == count][:, None] + np.arange(count)]
        x, y = np.triu_indices(count, 1)
        for at in range(0, len(rows), 1 << 14):
            part = rows[at:at + (1 << 14)]
            where, times = np.unique(part[:, x] * n + part[:, y], return_counts=True)
            common[where] += times
    common = common.reshape(n, n)
    frequent = np.flatnonzero(holders > _RARE)
    for at in range(0, len(frequent), 1 << 10):
        part = frequent[at:at + (1 << 10)]
        has = np.zeros((n, len(part)), np.float32)
        for column, (a, count) in enumerate(zip(first[part], holders[part], strict=True)):
            has[owner[a:a + count], column] = 1
        common += np.triu(has @ has.T, 1).astype(np.int64)
    return common + common.T


def _linked(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "work"):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
            sizes, common = np.array([len(s) for s in sets]), shared_counts(sets)
            near = 100 * common >= percent * (sizes[:, None] + sizes - common)
            np.fill_diagonal(near, False)
            root = np.full(len(sets), -1)
            for start in np.flatnonzero(near.any(axis=1)):
                front = np.array([start]) if root[start] < 0 else np.zeros(0, int)
                while len(front):
                    root[front] = start
                    front = np.flatnonzero(near[front].any(axis=0) & (root < 0))
            rows = np.flatnonzero(root >= 0)
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), ids.take(pa.array(root[rows]))], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The group of near copies that every document belongs to.

    Two documents are linked when their sets of ``size``-word shingles share at least
    ``percent`` of their union. Returns one row per row of ``docs``: the id, ``n_shingles``
    (size of its set), ``component_id`` (smallest id reachable over links) and ``kept``
    (true for that smallest one).

    A text with fewer words is one shingle; a null, empty or blank text has none and is
    linked with nothing. Rows with the same id are one document that has the links of each.
    A row without an id is linked with nothing, has no component and is kept. Other columns
    of ``docs`` are not read. With the default bands, a pair at 80 % is missed with a
    probability below one in ten million; higher ones less often.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    described = stored(texts.mapInArrow(
        _describe(size, bands, rows), f"id {id_type}, n_shingles long, low long, high long, bands array<long>"), "signatures")

    filled = described.filter("n_shingles > 0 and id is not null")
    classes = filled.groupBy("low", "high", "n_shingles").agg(F.min("id").alias("class"))
    members = stored(filled.select("id", "low", "high", "n_shingles").join(classes, ["low", "high", "n_shingles"])
                     .select("id", "class"), "classes")
    own = filled.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    buckets = own.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi").select("bucket")
    candidates = stored(buckets.join(shared, "bucket").distinct(), "candidates")

    links = _link(texts, candidates, size, percent)
    same = members.filter("id <> class")
    groups = connected_components(links.union(same.select("id", "class")))
    return (described.select("id", "n_shingles")
            .join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("id")), F.lit(True)).alias("kept")))


def _link(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Verified links that connect all linked classes of the buckets.

    Classes that buckets join directly or through others form a cluster. A cluster is cut
    into blocks of bounded size, and every two blocks of it meet in one task."""
    id_type = texts.schema["id"].dataType.simpleString()
    lowest = candidates.groupBy("bucket").agg(F.min("id").alias("lowest"))
    clusters = connected_components(candidates.join(lowest, "bucket").select("id", "lowest"))
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    sets = stored(texts.join(members.select("id"), "id").mapInArrow(
        _full_sets(size), f"id {id_type}, shingles binary").join(members, "id"), "sets")
    blocks = F.greatest(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS)).cast("int")
    own = F.pmod(F.xxhash64("id"), "blocks")
    meeting = (sets.join(sets.groupBy("cluster").agg(blocks.alias("blocks")), "cluster")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.xxhash64("cluster", F.least(own, "other"), F.greatest(own, "other")).alias("work"), "id", "shingles"))
    return stored(meeting.repartition("work").sortWithinPartitions("work").mapInArrow(
        _linked(percent), f"a {id_type}, b {id_type}"), "links")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the whole corpus over four-word shingles."""
    return near_duplicates(documents(spark, data_dir), size=4)
