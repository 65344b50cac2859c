"""Pack tokenised documents into training sequences of bounded length.

Pieces are dealt into groups that pack independently by best-fit decreasing. A lower bound
from dual-feasible functions certifies a group whose number of sequences cannot be beaten.
The sequences with room left in all other groups are exchanged between groups and packed
again, for as long as that saves sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.tables import documents, stored
from prosopo.llm.text import text_slices

LONG_RUN = 2000
#: How byte-level BPE vocabularies split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


@cache
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the byte-level BPE vocabulary in the tokenizer file ``path``.

    The name of a special token in a text gives that token. Two libraries give the same ids:
    the faster one takes all texts but those with such names, and those with very long
    unbroken runs, on which its time grows with the square of the run."""
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    steady = Tokenizer.from_file(path)
    names = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")

    def encode(text: str) -> np.ndarray:
        words = text.split()
        letters_in_words = sum(map(len, words))
        if max(map(len, words), default=0) > LONG_RUN or len(text) - letters_in_words > len(words) + LONG_RUN or names.search(text):
            return np.array(steady.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(text), np.uint32)
    return encode


def tokenized_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                     tokenizer: str | None = None, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token ids of every text, ended by ``end_id`` and cut into pieces of at most ``capacity``.

    Only longer documents are cut. All their pieces are full but the first, which takes the
    rest. Columns: the id, ``key`` (unique), ``piece``, ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if asked for, ``ids``.
    ``tokenizer`` is a file that every executor can open; by default ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names. A null text counts as empty: one piece, the end.
    """
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, key long, piece int, start long, length long, "
              "ids_crc32 long" + ", ids array<int>" * keep_ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        key = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, "text"):
            rows, out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append(row)
                    out.append((key, piece, a, b - a, zlib.crc32(ids[a:b])) + ((ids[a:b].astype(np.int32),) if keep_ids else ()))
                    key += 1
            names = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())),
                 *[pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]], ["id", *names])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest first, each into the bin with the least room that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room r
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            own, room, count = count, capacity, count + 1
        bins[item], offsets[item] = own, capacity - room
        if room > length:
            with_room[room - length].append(own)
            rooms |= 1 << (room - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int, steps: int = 20) -> int:
    """A number of bins that no packing can go below, by two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    small = np.arange(capacity // 2 + 1)  # items below it count nothing, those above capacity less it a whole bin
    large = number[-1] - number[capacity - small]
    middle = total[capacity - small] - np.where(small > 0, total[small - 1], 0)
    best = int((large + -(-middle // capacity)).max())
    for k in range(1, steps + 1):  # sizes rounded down to multiples of 1 / (k + 1), weighing 1 / k each
        parts = np.where((k + 1) * size % capacity == 0, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((parts * counts).sum()) // (k * capacity)))
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 25_000, rounds: int | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a unique ``key`` and a ``length``.

    A group holds about ``group_rows`` pieces whatever the input's size. An exchange moves
    whole sequences, so that a group that cannot improve keeps the packing it was given. The
    first exchange that saves no sequence is the last, unless ``rounds`` ends them earlier.
    """
    columns = pieces.columns
    schema = pieces.schema.simpleString()[7:-1] + ", sequence_id:long, offset:long, settled:boolean"

    def run(turn: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            before = rows["sequence_id"].nunique() if turn else len(rows) + 1
            count = int(bins.max()) + 1
            if count < before:
                rows = rows.assign(sequence_id=(turn << 48) + (int(group[0]) << 24) + bins, offset=offsets)
            filled = rows.groupby("sequence_id")["length"].transform("sum")
            done = min(count, before) == fewest_bins(lengths, capacity)
            return rows.assign(settled=done | (filled == capacity))[[*columns, "sequence_id", "offset", "settled"]]
        return pack

    todo = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    finished, spread, turn, before = [], "key", 0, None
    while True:
        groups = max(1, -(-todo.count() // group_rows))
        packed = stored(todo.withColumn("group", F.pmod(F.xxhash64(F.lit(turn), spread), F.lit(groups)))
                        .groupBy("group").applyInPandas(run(turn), schema), "packed")
        finished.append(packed.filter("settled"))
        left = packed.filter("not settled").drop("settled")
        if (groups == 1 or turn + 1 == rounds or left.isEmpty()
                or turn and packed.select("sequence_id").distinct().count() == before):
            finished.append(packed.filter("not settled"))
            break
        before = left.select("sequence_id").distinct().count()
        todo, spread, turn = left, "sequence_id", turn + 1
    out = finished[0]
    for part in finished[1:]:
        out = out.union(part)
    return out.drop("settled")


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                     tokenizer: str | None = None) -> DataFrame:
    """Training sequences: ``sequence_id``, ``length``, ``ids`` (token ids) and ``pieces``, the
    id, piece number and offset of the documents in it. An empty table gives none."""
    pieces = stored(tokenized_pieces(docs, id_col, text_col, capacity, tokenizer, keep_ids=True), "pieces")
    places = pack_pieces(pieces.select("key", "length"), capacity)
    part = F.struct("offset", F.col("id").alias(id_col), "piece", "ids")
    return (pieces.drop("length").join(places, "key").groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(part)).alias("parts"))
            .select("sequence_id", "length", F.flatten("parts.ids").alias("ids"),
                    F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of the whole corpus in sequences of at most 2048 tokens."""
    pieces = stored(tokenized_pieces(documents(spark, data_dir)), "pieces")
    return pack_pieces(pieces).select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
