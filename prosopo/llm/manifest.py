"""A Merkle manifest of a dataset: one digest vouches for every row, and short proofs for single rows.

The rows of a group, in the order of their keys, are the leaves of a binary tree: every two
neighbours become the digest of both, a last odd one the digest of itself, until one is left. The
groups' own digests are joined into the root in the same way.

The tree is kept content-addressed, as records from a digest to the children under it. A record spans
several levels (``BITS``), so that a tree over billions of rows is a handful of joins deep. To prove a
row, a request descends from the root: in every record the next digits of its rank choose the way, and
the digests it passes by are collected. Turned round, these segments lead from the row to the root.
Requests for neighbours travel together until the last record, so none is asked for by all rows.

Rows may repeat; each is a leaf of its own. A null group is a group, and sorts first. Without rows there
is no root, and nothing to prove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prosopo.llm.tables import stored

BITS = 6  # levels of the tree, and digits of a rank, in one record

# A step towards the root: the neighbour's digest after the side on which it stands; empty where there is none.
LEFT, RIGHT, ALONE = "<", ">", ""


class Manifest(NamedTuple):
    """``leaves`` (each ``row`` with its ``tree`` and ``rank``), ``records`` (``digest, levels, children``), and
    the top of each group's tree (``tree, digest, height``), with the root's above them."""

    leaves: DataFrame
    records: DataFrame
    tops: DataFrame
    root: DataFrame
    bits: int


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row, as lower-case hex. Every value is preceded by its length in bytes; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _grow(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the levels above them."""
    grown = [nodes]
    for _ in range(levels):
        below = grown[-1]
        grown.append([_digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return grown


def _steps(grown: list[list[str]], place: int) -> list[str]:
    """The way from the node at ``place`` to the top."""
    steps = []
    for level in grown[:-1]:
        beside = place ^ 1
        steps.append(ALONE if beside >= len(level) else (LEFT if place & 1 else RIGHT) + level[beside])
        place >>= 1
    return steps


def fold(leaf: str, steps: Iterable[str]) -> str:
    """The root that a leaf and its steps lead to."""
    for step in steps:
        leaf = _digest(step[1:] + leaf if step[:1] == LEFT else leaf + step[1:])
    return leaf


def _ranked(rows: DataFrame, group: str, key: list[str]) -> DataFrame:
    """Adds ``tree`` (the group's number, in order), ``rank`` (the row's place in its group, from 0) and
    ``n_nodes`` (the group's size). Ranges of rows are numbered apart and shifted by what lies before."""
    ranges = stored(rows.repartitionByRange(group, *key).withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy(F.col(group).alias("g"), F.col("range").alias("r")).agg(F.count(F.lit(1)).alias("n"))
    in_group = Window.partitionBy("g")
    counts = counts.select("g", "r", (F.sum("n").over(in_group.orderBy("r")) - F.col("n")).alias("before"),
                           F.sum("n").over(in_group).alias("n_nodes"),
                           F.dense_rank().over(Window.orderBy("g")).cast("long").alias("tree"))  # a row or so per partition
    placed = ranges.withColumn("within", F.row_number().over(Window.partitionBy("range", group).orderBy(*key)))
    return placed.join(counts, placed[group].eqNullSafe(counts["g"]) & (F.col("range") == F.col("r"))).withColumn(
        "rank", F.col("before") + F.col("within") - 1).drop("range", "within", "g", "r", "before")


def _parents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [_grow(nodes, levels)[-1][0] for nodes, levels in zip(*(batch.column(c).to_pylist() for c in ("children", "levels")), strict=True)]
        yield batch.append_column("digest", pa.array(tops, pa.string()))


def _build(nodes: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """The records over ``(tree, n_nodes, rank, digest)`` and the top of each tree."""
    nodes = nodes.select("tree", "n_nodes", "rank", "digest")
    tops, records, height = [], [], 0
    while True:
        tops.append(nodes.filter("n_nodes = 1").select("tree", "digest", F.lit(height).alias("height")))
        nodes = nodes.filter("n_nodes > 1")
        if nodes.isEmpty():
            break
        # The topmost record ends where one node is left; the others span all their levels.
        levels = F.when(F.col("n_nodes") > 1 << bits, bits).otherwise(F.length(F.conv((F.col("n_nodes") - 1).cast("string"), 10, 2)))
        pages = nodes.groupBy("tree", "n_nodes", F.shiftright("rank", bits).alias("rank")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda n: n["digest"]).alias("children"))
        pages = pages.withColumn("levels", levels.cast("int"))
        made = stored(pages.mapInArrow(_parents, f"{_schema(pages)}, digest string"), "records")
        records.append(made.select("digest", "levels", "children"))
        nodes = made.select("tree", F.ceil(F.col("n_nodes") / (1 << bits)).alias("n_nodes"), "rank", "digest")
        height += 1
    if not records:
        records = [nodes.select("digest", F.lit(0).alias("levels"), F.array("digest").alias("children"))]
    return _union(records), _union(tops)


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def build_manifest(rows: DataFrame, group: str, key: str, digest: str = "leaf", bits: int = BITS) -> Manifest:
    """The manifest of ``rows``, each with its digest (see :func:`row_digest`). Rows with equal keys are
    ordered by their digests. Other columns, whatever their names, are kept in ``row``."""
    rows = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    leaves = stored(_ranked(rows, "group", ["key", "digest"]).select("tree", "rank", "n_nodes", "digest", "row"), "leaves")
    records, tops = _build(leaves, bits)
    tops = stored(tops, "tops")
    groups = _ranked(tops.select(F.lit(0).alias("all"), F.col("tree").alias("member"), "digest"), "all", ["member"])
    groups = stored(groups, "groups")
    above, root = _build(groups, bits)
    return Manifest(leaves.select("tree", "rank", "row"), stored(records.unionByName(above).dropDuplicates(["digest"]), "manifest"),
                    tops.join(groups.select(F.col("member").alias("tree"), "rank"), "tree"), root, bits)


def _descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The child that each request goes on to, with the way from there to the root."""
    for batch in batches:
        rows = batch.select(["children", "levels", "digit", "steps"]).to_pydict()
        digests, ways = [], []
        for children, levels, digit, steps in zip(*rows.values(), strict=True):
            digests.append(children[digit])
            ways.append(_steps(_grow(children, levels), digit) + steps)
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("prefix"), batch.column("height"), pa.array(digests, pa.string()),
                                          pa.array(ways, pa.list_(pa.string()))], ["tree", "prefix", "height", "digest", "steps"])


def _ways(manifest: Manifest, tops: DataFrame, wanted: DataFrame) -> DataFrame:
    """Descend from the top of each tree to its last records (or its only leaf).

    ``tops`` has ``tree, digest, height, steps``, ``wanted`` the ``(tree, page)`` of the last records asked for."""
    bits, arrived = manifest.bits, []
    open_ = tops.withColumn("prefix", F.lit(0).cast("long"))
    while True:
        arrived.append(open_.filter("height <= 1"))
        open_ = open_.filter("height > 1")
        if open_.isEmpty():
            return _union(arrived)
        asked = wanted.join(open_.select("tree", F.col("height").alias("above")).distinct(), "tree").select(
            "tree", F.expr(f"shiftright(page, cast({bits} * (above - 2) as int))").alias("next")).distinct()
        asked = asked.select("tree", "next", F.shiftright("next", bits).alias("prefix"), F.col("next").bitwiseAND((1 << bits) - 1).cast("int").alias("digit"))
        steps = open_.join(asked, ["tree", "prefix"]).join(manifest.records, "digest").select(
            "tree", F.col("next").alias("prefix"), (F.col("height") - 1).alias("height"), "children", "levels", "digit", "steps")
        open_ = stored(steps.mapInArrow(_descend, "tree long, prefix long, height int, digest string, steps array<string>"), "ways")


def _answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.select(["children", "levels", "steps", "requests", "subroot", "root"]).to_pydict()
        out = []
        for children, levels, steps, requests, subroot, root in zip(*rows.values(), strict=True):
            grown = _grow(children, levels)
            for request in requests:
                way = _steps(grown, request["digit"]) + steps
                folded = fold(request["claim"], way)
                out.append({"tree": request["tree"], "rank": request["rank"], "key": request["key"], "leaf": children[request["digit"]],
                            "subroot": subroot, "root": root, "steps": way, "folded_root": folded, "verified": folded == root})
        yield pa.RecordBatch.from_pylist(out, _ANSWER)


_ANSWER = pa.schema([("tree", pa.int64()), ("rank", pa.int64()), ("key", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()),
                     ("root", pa.string()), ("steps", pa.list_(pa.string())), ("folded_root", pa.string()), ("verified", pa.bool_())])


def check_claims(manifest: Manifest, claims: DataFrame) -> DataFrame:
    """Prove claimed digests: ``(tree, rank, key, leaf, subroot, root, steps, folded_root, verified)``.

    ``claims`` has the ``tree`` and ``rank`` of all or some of ``manifest.leaves``, a number as ``key`` to know
    each by, and the digest that it is claimed to have, ``claim``. ``verified`` tells whether the claim and the
    row's steps lead to the root.
    """
    bits = manifest.bits
    root = manifest.root.select(F.col("digest").alias("root"), F.lit(0).cast("long").alias("tree"), "digest", "height")
    start = root.select(F.lit(1).cast("long").alias("tree"), "digest", "height", F.array().cast("array<string>").alias("steps"))
    # First to the groups, then on from their tops.
    groups = manifest.tops.select(F.lit(1).cast("long").alias("tree"), F.col("rank").alias("place"), F.col("tree").alias("member"),
                                  F.col("digest").alias("subroot"), F.col("height").alias("below"))
    last = _ways(manifest, start, groups.select("tree", F.shiftright("place", bits).alias("page")).distinct())
    found = last.join(groups.withColumn("prefix", F.shiftright("place", bits)), ["tree", "prefix"]).join(manifest.records, "digest", "left")
    way = found.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("prefix"), F.col("below").alias("height"),
                       _or_leaf("children", F.array("digest")), _or_leaf("levels", F.lit(0)), F.col("place").bitwiseAND((1 << bits) - 1).cast("int").alias("digit"), "steps")
    tops = stored(way.mapInArrow(_descend, "tree long, prefix long, height int, digest string, steps array<string>"), "ways").drop("prefix")

    rank = F.col("rank")
    requests = claims.select("tree", F.shiftright("rank", bits).alias("prefix"), F.struct(
        "tree", "rank", rank.bitwiseAND((1 << bits) - 1).cast("int").alias("digit"), F.col("key").cast("long").alias("key"), "claim").alias("request"))
    pages = requests.groupBy("tree", "prefix").agg(F.collect_list("request").alias("requests"))
    last = _ways(manifest, tops, pages.select("tree", F.col("prefix").alias("page")))
    subroots = manifest.tops.select("tree", F.col("digest").alias("subroot"))
    answers = (last.join(subroots, "tree").join(pages, ["tree", "prefix"]).join(manifest.records, "digest", "left")
               .crossJoin(F.broadcast(root.select("root")))  # one row
               .select(_or_leaf("children", F.array("digest")), _or_leaf("levels", F.lit(0)), "steps", "requests", "subroot", "root"))
    return answers.mapInArrow(_answer, "tree long, rank long, key long, leaf string, subroot string, root string, steps array<string>, "
                                       "folded_root string, verified boolean")


def _or_leaf(column: str, leaf: Column) -> Column:
    """A record's column, or that of a tree which is a single leaf and has no record of its own."""
    return F.when(F.col("height") == 0, leaf).otherwise(F.col(column)).alias(column)


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of the digests of a row's steps, from the row to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.substring(s, 2, 64)), ""), 256)
