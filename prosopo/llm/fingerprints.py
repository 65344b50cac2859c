"""SimHash fingerprints of documents, and a search for all fingerprints within a radius.

Every distinct word of a text votes on each bit by its hash, with its length as weight. Two
texts that share most words agree in most bits. For the search a fingerprint is cut into
blocks. If two differ in at most ``radius`` bits, some block differs in one bit at most, so
that they meet when every block is looked up as it is and with each of its bits flipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosopo.llm.tables import documents, stored
from prosopo.llm.text import hash_spans, mix, text_slices, utf8, word_bounds

BITS = 256
LONGEST = 12
_MARK = "part int, first boolean, last boolean, text string"


def fingerprint(texts: pa.Array) -> np.ndarray:
    """One row of 32 bytes for each text. A text without words has no votes: all bits are 0."""
    data, rows = utf8(texts)
    starts, ends, first = word_bounds(data, rows)
    words, weights = hash_spans(data, starts, ends), np.minimum(ends - starts, LONGEST).astype(np.float32)
    out = np.zeros((len(texts), BITS), bool)
    for row in range(len(texts)):
        terms, at = np.unique(words[first[row]:first[row + 1]], return_index=True)
        weight = weights[first[row]:first[row + 1]][at]
        total = np.zeros(BITS, np.float32)
        for a in range(0, len(terms), 1 << 12):
            part = terms[a:a + (1 << 12)]
            hashes = np.stack([mix(part + np.uint64(k)) for k in range(BITS // 64)], axis=1)
            votes = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
            total += weight[a:a + (1 << 12)] @ (2 * votes - 1)
        out[row] = total > 0
    return np.packbits(out, axis=1)


def _hex(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints]


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 1 - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) / BITS


def edited_text(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [edited_text(a, b) for a, b in zip(texts, following, strict=True)]
    own, changed, after = (fingerprint(pa.array(t, pa.large_string())) for t in (texts, edited, following))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(_hex(own)), pa.array(_hex(changed)),
         pa.array(_likeness(own, changed)), pa.array(_likeness(own, after))],
        ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _with_following(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next one of the partition; the ends wait for their neighbours."""
    part, held = TaskContext.get().partitionId(), None

    def marked(batch: pa.RecordBatch, is_first: bool, is_last: bool, text: str | None) -> pa.RecordBatch:
        n = batch.num_rows
        marks = [pa.array([part] * n, pa.int32()), pa.array([is_first] * n), pa.array([is_last] * n), pa.array([text] * n, pa.string())]
        return pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "part", "first", "last", "text"])

    for batch in text_slices(batches, "text"):
        ids, texts = batch.column("id"), [t or "" for t in batch.column("text").to_pylist()]
        if held:
            ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
        else:
            yield marked(_compared(ids[:1], texts[:1], [""]), True, False, texts[0])
        if len(texts) > 1:
            yield marked(_compared(ids[:-1], texts[:-1], texts[1:]), False, False, None)
        held = ids[-1:], texts[-1]
    if held:
        yield marked(_compared(held[0], [held[1]], [""]), False, True, held[1])


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        yield _compared(batch.column("id"), batch.column("text").to_pylist(), batch.column("following").to_pylist())


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited text and the next document's text, and compare them.

    The next document is the one with the next lower id; after the lowest comes the highest.
    Rows without an id come last, rows with equal ids in the order of their texts. A null text
    counts as empty. A single document is its own next one. Likeness is the share of equal bits.
    Columns: the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = (f"id {texts.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    order = F.desc_nulls_last("id")
    # Each partition compares within itself; its last text then meets the first one of the next.
    compared = stored(texts.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(
        _with_following, f"{fields}, {_MARK}"), "compared")
    firsts = compared.filter("first").select("part", F.col("text").alias("following"))
    parts = firsts.select("part").withColumn("next", F.lead("part").over(Window.orderBy("part")))
    lowest = firsts.agg(F.min("part").alias("lowest"))
    following = (parts.join(F.broadcast(lowest), F.lit(True)).select("part", F.coalesce("next", "lowest").alias("next"))
                 .join(firsts.withColumnRenamed("part", "next").hint("merge"), "next").select("part", "following"))
    ends = compared.filter("last").join(following.hint("merge"), "part").select("id", "text", "following").mapInArrow(_finish, fields)
    inside = compared.filter("not first and not last").drop("part", "first", "last", "text")
    return inside.union(ends).withColumnRenamed("id", id_col)


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 24, blocks: int | None = None) -> DataFrame:
    """All pairs ``(query, found, distance)`` of a fingerprint in ``queries`` and one in ``index``
    that differ in at most ``radius`` bits.

    Both have a column ``fingerprint`` of hexadecimal digits; repeats and nulls don't matter.
    There are as few ``blocks`` as let one differ in a single bit, but at least five. More
    blocks are shorter, hence more candidates; those beyond ``radius + 1`` aren't looked up."""
    blocks = blocks or max(5, radius // 2 + 1)
    digits = BITS // 4
    cuts = [round(i * digits / blocks) for i in range(blocks + 1)]
    widths = [b - a for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    # The blocks' tolerances, each plus one, add up to one more than the radius. The longest blocks are the tolerant ones.
    order = sorted(range(blocks), key=lambda b: -widths[b])[:radius + 1]
    if 2 * len(order) <= radius or max(widths) > 15:
        raise ValueError(f"{blocks} blocks don't suit a radius of {radius} bits")
    tolerant = order[:radius + 1 - len(order)]

    def lookups(b: int, flips: bool) -> Column:
        value = F.conv(F.substring("fingerprint", cuts[b] + 1, widths[b]), 16, 10).cast("long")
        masks = [0] + [1 << bit for bit in range(4 * widths[b]) if flips and b in tolerant]
        return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]),
                           lambda m: F.struct(F.lit(b).alias("block"), value.bitwiseXOR(m).alias("value")))

    def table(df: DataFrame, name: str, flips: bool) -> DataFrame:
        keys = [lookups(b, flips) for b in order]
        return (df.select("fingerprint").filter(F.col("fingerprint").isNotNull()).distinct()
                .select(F.col("fingerprint").alias(name), F.explode(F.concat(*keys)).alias("key")).select(name, "key.*"))

    part = [F.bit_count(F.conv(F.substring("query", i, 8), 16, 10).cast("long").bitwiseXOR(
        F.conv(F.substring("found", i, 8), 16, 10).cast("long"))) for i in range(1, digits, 8)]
    # Each query has hundreds of keys, which Spark's estimate of sizes doesn't see: never broadcast them.
    return (table(queries, "query", True).hint("merge").join(table(index, "found", False), ["block", "value"]).select("query", "found").distinct()
            .withColumn("distance", sum(part[1:], part[0])).filter(F.col("distance") <= radius))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus, compared with edited and neighbouring texts.

    ``n_close`` counts the documents whose fingerprints lie within 24 bits of the document's,
    itself included, for every document with an id divisible by 100."""
    compared = stored(compare_with_edited(documents(spark, data_dir)), "fingerprints")
    chosen = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    asked = compared.filter(chosen)
    sizes = compared.groupBy(F.col("fingerprint").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    close = within_radius(asked, compared).join(sizes.hint("merge"), "found").groupBy("query").agg(F.sum("n").alias("n_close"))
    counted = asked.select("doc_id", F.col("fingerprint").alias("query")).join(close.hint("merge"), "query").drop("query")
    return asked.join(counted.hint("merge"), "doc_id", "left").unionByName(compared.filter(~chosen), allowMissingColumns=True)
