"""Score texts by online logistic context mixing.

A text is read as its lower-case words, each followed by one byte. Every byte is a few yes-no
decisions in a code tree, shorter for frequent bytes. For each decision several predictors
look up how it went in the training texts after the same context: the last two bytes, the
last four, and the word so far. A gate picks weights by how much the predictors have seen;
the weighted sum of their log-odds is the prediction. Each text starts from weights fitted on
all training texts and refines them as it goes on, always after the decisions that they predicted.

What followed each context is counted over the whole corpus in a table that grows with it. The
task that scores a chunk of texts gets the counts of that chunk's contexts only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.tables import documents, stored
from prosopo.llm.text import text_slices, word_hashes

CONTEXTS = 3
CHUNK_BYTES = 12 << 20  # of text that one task scores together; a longer text is a chunk of its own
STRETCH, STEP = 1024, 0.02
PRIOR = 0.05  # of a decision that was never seen, for either outcome
LEVELS = (2, 6, 32)  # how often a decision was seen: hardly, a few times, often, very often
ROOM = 16  # places in a table for each byte that follows a context; with fewer, contexts disturb each other
_SLICE, _TABLE_SLICE = 1 << 16, 1 << 20
_GATES = (len(LEVELS) + 1) ** CONTEXTS


class Tree(NamedTuple):
    depth: np.ndarray  # decisions of each byte
    node: np.ndarray  # byte by place: which decision it is
    bit: np.ndarray  # and how it goes


def code_tree(counts: np.ndarray) -> Tree:
    """Huffman's tree for the byte counts; every byte has a place in it."""
    heap = [(int(n) + 1, b, b) for b, n in enumerate(counts)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    for node in range(256, 511):
        for bit in (0, 1):
            n, _, child = heapq.heappop(heap)
            parent[child] = (node, bit)
            total = n if bit == 0 else total + n
        heapq.heappush(heap, (total, node, node))
    paths = []
    for byte in range(256):
        path, at = [], byte
        while at in parent:
            path.append(parent[at])
            at = parent[at][0]
        paths.append(path[::-1])
    depth = np.array([len(p) for p in paths])
    node, bit = np.zeros((256, depth.max()), np.intp), np.zeros((256, depth.max()), np.uint8)
    for byte, path in enumerate(paths):
        node[byte, :len(path)], bit[byte, :len(path)] = zip(*path, strict=True)
    node[node > 0] -= 256
    return Tree(depth, node, bit)


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words in lower case with a space between them and a line break at the end of each text."""
    parts = [b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts.to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _history(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The four bytes before each byte."""
    before = np.concatenate([np.full(4, 10, np.uint8), data[:-1]]).astype(np.uint32) if len(data) else np.zeros(0, np.uint32)
    history = before[3:].copy()
    for back in (1, 2, 3):
        part = before[3 - back:len(before) - back].copy()
        for start in begin[:-1]:  # what stands before a text isn't its context
            part[start:start + back] = 10
        history |= part << np.uint32(8 * back)
    history[begin[:-1]] = 0x0A0A0A0A
    return history


def _contexts(history: np.ndarray, word: np.ndarray) -> list[np.ndarray]:
    """64-bit hashes of what each predictor knows before every byte: two bytes, four, the word so far."""
    out = []
    for i, context in enumerate((history & np.uint32(0xFFFF), history, word)):
        mixed = (context.astype(np.uint64) * np.uint64(4) + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)
        out.append((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
    return out


def _word_so_far(data: np.ndarray) -> np.ndarray:
    """Hash of the bytes since the last separator, before each byte."""
    end = (data == 32) | (data == 10)
    factor = 0x100000001B3
    powers = np.cumprod(np.full(len(data) + 1, factor, np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(data) + 1, pow(factor, -1, 1 << 64), np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
    start = np.zeros(len(data), np.int64)
    start[1:] = np.where(end[:-1], np.arange(1, len(data)), 0)
    start = np.maximum.accumulate(start)
    value = (sums[:-1] - sums[start]) * inverse[start]
    return value ^ (value >> np.uint64(32))


class Events(NamedTuple):
    """The distinct bytes of some text with all that the predictors know before them, in no order."""
    contexts: list[np.ndarray]
    byte: np.ndarray
    count: np.ndarray

    @staticmethod
    def of(data: np.ndarray, begin: np.ndarray) -> Events:
        history, word = _history(data, begin), _word_so_far(data)
        whole = (word + (history.astype(np.uint64) << np.uint64(8) | data)) * np.uint64(0x9E3779B97F4A7C15)
        whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # Sorting hashes that end with their place is much faster than sorting the places by hash.
        places = np.uint64((1 << len(data).bit_length()) - 1)
        at = (np.sort(whole & ~places | np.arange(len(data), dtype=np.uint64)) & places).astype(np.intp)
        whole = whole[at]
        first = np.flatnonzero(np.diff(whole, prepend=~whole[:1]) != 0)
        at, count = at[first], np.diff(first, append=len(data))
        return Events(_contexts(history[at], word[at]), data[at], count)

    @staticmethod
    def together(parts: list[Events]) -> Events:
        """The distinct events of several texts."""
        contexts = [np.concatenate(c) for c in zip(*[p.contexts for p in parts], strict=True)]
        byte, count = np.concatenate([p.byte for p in parts]), np.concatenate([p.count for p in parts])
        whole = ((contexts[1] + (contexts[2] >> np.uint64(1))) ^ byte) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(whole)
        first = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]) != 0)
        at = order[first]
        return Events([c[at] for c in contexts], byte[at], np.add.reduceat(count[order], first))

    def keys(self) -> np.ndarray:
        """Every byte after each of its contexts: 54 bits of the context, its number and the byte."""
        return np.concatenate([(c & ~np.uint64(1023)) | np.uint64(i << 8) | self.byte for i, c in enumerate(self.contexts)])


def _outcomes(tree: Tree, key: np.ndarray, n: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """How often each place's decision went no and yes, for a slice of a table's places at a time.

    The keys are in ascending order, and all decisions of one lie in the same slice."""
    places = _places(key, size)
    for start in range(0, size, _TABLE_SLICE):
        a, b = np.searchsorted(places, [start, start + _TABLE_SLICE])
        place, byte, count = places[a:b] - start, (key[a:b] & np.uint64(255)).astype(np.intp), n[a:b].astype(np.int32)
        table = np.zeros(2 * min(size, _TABLE_SLICE), np.int32)
        for step in range(tree.node.shape[1]):
            on = tree.depth[byte] > step
            place, byte, count = place[on], byte[on], count[on]
            np.add.at(table, 2 * (place ^ tree.node[byte, step]) + tree.bit[byte, step], count)
        yield start, table.reshape(-1, 2)


def _known(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Keys of each context in ascending order, their counts, and the size of a table with room for them."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    for i in range(CONTEXTS):
        own = (keys >> np.uint64(8)) & np.uint64(3) == i
        yield keys[own], counts[own], 1 << max(9, (ROOM * int(own.sum())).bit_length())


def fitted_weights(tree: Tree, events: Events, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of every gate by all decisions of some training text, and its number of decisions.

    A decision is left out of what its own contexts know. Each gate is a logistic regression drawn
    towards equal weights, by one pass of Newton steps whose curvature adds up."""
    depth = tree.depth[events.byte]
    first = np.cumsum(depth) - depth
    x, gate, bits = np.zeros((CONTEXTS, depth.sum()), np.float32), np.zeros(depth.sum(), np.uint8), np.zeros(depth.sum(), np.uint8)
    for i, (context, (key, n, size)) in enumerate(zip(events.contexts, _known(keys, counts), strict=True)):
        places = _places(context, size)
        order = np.argsort(places)
        places = places[order]
        for start, table in _outcomes(tree, key, n, size):
            a, b = np.searchsorted(places, [start, start + _TABLE_SLICE])
            event, place = order[a:b], places[a:b] - start
            for step in range(tree.node.shape[1]):
                on = depth[event] > step
                event, place = event[on], place[on]
                byte, at = events.byte[event], first[event] + step
                seen, bit = table[place ^ tree.node[byte, step]], tree.bit[byte, step]
                no, yes = np.maximum(seen[:, 0] - (bit == 0), 0), np.maximum(seen[:, 1] - (bit == 1), 0)
                x[i, at], bits[at] = np.log((yes + PRIOR) / (no + PRIOR)), bit
                gate[at] += (np.searchsorted(LEVELS, no + yes, "right") << 2 * i).astype(np.uint8)
    times = np.repeat(events.count, depth).astype(np.float64)
    weights, bend = np.full((CONTEXTS, _GATES), 0.4), np.tile(10 * np.eye(CONTEXTS), (_GATES, 1, 1))
    for start in range(0, len(gate), _SLICE):
        part = slice(start, start + _SLICE)
        own, v, n = gate[part], x[:, part].astype(np.float64), times[part]
        chance = 1 / (1 + np.exp(-np.clip((weights[:, own] * v).sum(axis=0), -30, 30)))
        missed, spread = n * (bits[part] - chance), n * chance * (1 - chance)
        slope = np.stack([np.bincount(own, missed * a, _GATES) for a in v], axis=1)
        for i in range(CONTEXTS):
            for j in range(i + 1):
                bend[:, i, j] += np.bincount(own, spread * v[i] * v[j], _GATES)
                bend[:, j, i] = bend[:, i, j]
        weights += np.clip(np.linalg.solve(bend, slope[:, :, None])[:, :, 0].T, -0.5, 0.5)
    return weights, np.bincount(gate, times, _GATES)


def _keep_memory() -> None:
    """Free one large block, after which the C library keeps smaller ones for the next slice of
    text instead of returning them to the system each time."""
    np.empty(31 << 20, np.uint8)


def _by_round(begin: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Decisions in the order in which they are predicted: the first ``STRETCH`` of every text, then the next ones.

    Also the texts that take part in each round, and with how many decisions."""
    sizes = np.diff(begin)
    times = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), times)
    number = np.arange(len(text)) - np.repeat(np.cumsum(times) - times, times)
    by_number = np.argsort(number, kind="stable")
    text, number = text[by_number], number[by_number]
    size = np.minimum(sizes[text] - number * STRETCH, STRETCH)
    order = np.repeat(begin[text] + number * STRETCH - np.cumsum(size) + size, size) + np.arange(begin[-1])
    edges = np.searchsorted(number, np.arange(times.max(initial=0) + 1))
    return order, [(text[a:b], size[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


class Mixer(NamedTuple):
    """What the training texts tell about the contexts of one chunk, and the weights to start with."""
    tree: Tree
    odds: list[np.ndarray]  # by context: log-odds of each place's decision, whose last two bits tell how often it was seen
    weights: np.ndarray  # by context and gate

    @staticmethod
    def of(tree: Tree, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> Mixer:
        """Tables with room for all contexts in ``keys``, each with every byte that followed it."""
        odds = []
        for key, n, size in _known(keys, counts):
            value = np.zeros(size, np.uint32)
            for start, table in _outcomes(tree, key, n, size):
                for low in range(0, len(table), _SLICE):
                    no, yes = table[low:low + _SLICE].T
                    odds_here = np.log((yes + PRIOR) / (no + PRIOR)).astype(np.float32).view(np.uint32)
                    value[start + low:start + low + _SLICE] = (
                        odds_here & ~np.uint32(3) | np.searchsorted(LEVELS, no + yes, "right").astype(np.uint32))
            odds.append(value.view(np.float32))
        return Mixer(tree, odds, weights)

    def _decisions(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """All decisions of some texts: how they go, their place in each context's table, and the
        first one of each word and of each text. Those of one context lie close together in a table."""
        data, begin = _plain(texts)
        depth = self.tree.depth[data]
        first = np.concatenate([[0], np.cumsum(depth)])
        path = np.repeat(data.astype(np.int64) * self.tree.node.shape[1] - first[:-1], depth) + np.arange(first[-1])
        # Every index is in range; clipping spares numpy a copy that its checks need.
        node, places = np.take(self.tree.node, path, mode="clip"), []
        for context, table in zip(_contexts(_history(data, begin), _word_so_far(data)), self.odds, strict=True):
            place = np.repeat(_places(context, len(table)), depth)
            place ^= node
            places.append(place)
        ends = np.flatnonzero((data == 32) | (data == 10)) + 1
        return np.take(self.tree.bit, path, mode="clip"), places, first[np.concatenate([[0], ends[:-1]])], first[begin]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log10 probability of every word with what ends it; an empty text has one word, its end."""
        bits, places, word, begin = self._decisions(texts)
        order, rounds = _by_round(begin)
        x = [np.take(table, np.take(place, order, mode="clip"), mode="clip") for table, place in zip(self.odds, places, strict=True)]
        gate = np.zeros(len(bits), np.uint32)
        for i, v in enumerate(x):
            gate |= (v.view(np.uint32) & np.uint32(3)) << np.uint32(2 * i)
        way, chance = np.take(bits, order, mode="clip").astype(np.float32) * 2 - 1, np.empty(len(bits), np.float32)
        weights, end = np.tile(self.weights.astype(np.float32)[:, None], (1, len(begin) - 1, 1)), 0
        for of, sizes in rounds:
            part = slice(end, end := end + int(sizes.sum()))
            key = np.repeat(np.arange(len(of)) * _GATES, sizes)
            key += gate[part]
            own, inputs, sign = weights[:, of].reshape(CONTEXTS, -1), [v[part] for v in x], way[part]
            total = np.take(own[0], key, mode="clip") * inputs[0]
            for w, v in zip(own[1:], inputs[1:], strict=True):
                total += np.take(w, key, mode="clip") * v
            total *= sign
            odds = np.exp(-np.maximum(total, -30, out=total))
            missed = odds / np.add(odds, 1, out=chance[part]) * sign
            seen = (np.bincount(key, minlength=own.shape[1]) + 32.0) / (32 * STEP)
            for w, v in zip(own, inputs, strict=True):
                w += (np.bincount(key, missed * v, own.shape[1]) / seen).astype(np.float32)
            weights[:, of] = own.reshape(CONTEXTS, len(of), _GATES)
        cost = np.empty(len(bits), np.float32)
        cost[order] = np.log(chance, out=chance)
        return -np.add.reduceat(cost, word, dtype=np.float64) / np.log(10) if len(word) else np.zeros(0)


def _places(contexts: np.ndarray, size: int) -> np.ndarray:
    return (contexts >> np.uint64(65 - size.bit_length())).astype(np.intp)


def _in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the chunks of a partition, so that none but a single text has more than ``CHUNK_BYTES``."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        numbers = []
        for n in pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist():
            if size and size + n > CHUNK_BYTES:
                chunk, size = chunk + 1, 0
            size += n + 64  # very short texts count too
            numbers.append(chunk)
        yield batch.append_column("chunk", pa.array(numbers, pa.int64()))


def _counted(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order with the sum of their counts."""
    value, count = np.concatenate(values), np.concatenate(counts)
    order = np.argsort(value)
    value, count = value[order], count[order]
    begin = np.flatnonzero(np.diff(value, prepend=~value[:1]) != 0)
    return value[begin], np.add.reduceat(count, begin) if len(begin) else count


def _packed(values: np.ndarray) -> bytes:
    """Numbers by significance of their bytes, compressed, after their size; ascending hashes as their differences.

    Spark compresses what it exchanges for speed, which leaves such numbers twice as large."""
    if not len(values):
        return b""
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    data = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return data.size.to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(value: pa.Buffer, kind: type) -> np.ndarray:
    if not value.size:
        return np.zeros(0, kind)
    data = np.frombuffer(pa.decompress(value.slice(8), int.from_bytes(value.slice(0, 8).to_pybytes(), "little"), "zstd"), np.uint8)
    numbers = np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(numbers, dtype=np.uint64) if kind is np.uint64 else numbers


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """What :func:`_packed` has packed."""
    return [_unpacked(v.as_buffer(), kind) for v in column]


class _Chunk:
    """Distinct words and contexts of a chunk, with their counts in its training texts."""

    def __init__(self) -> None:
        self.found: dict[str, tuple[list[np.ndarray], list[np.ndarray]]] = {"words": ([], []), "contexts": ([], [])}
        self.bytes = np.zeros(256, np.int64)

    def add(self, texts: pa.Array, training: bool) -> None:
        data, begin = _plain(texts)
        events = Events.of(data, begin)
        words = word_hashes(texts)[0]
        for (values, counts), found in zip(self.found.values(), (_counted([words], [np.ones(len(words), np.int64)]),
                                                                 _counted([events.keys()], [np.tile(events.count, CONTEXTS)])), strict=True):
            values.append(found[0])
            counts.append(found[1] * training)
        if training:
            self.bytes += np.bincount(data, minlength=256)

    def rows(self, chunk: int, buckets: int) -> pa.RecordBatch:
        columns = []
        for values, counts in self.found.values():
            value, n = _counted(values, counts)
            cut = np.searchsorted((value >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
            for array in (value, n.astype(np.int32)):
                columns.append([_packed(array[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)])
        kept = [i for i in range(buckets) if not i or columns[0][i] or columns[2][i]]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(kept), pa.int64()), pa.array(kept, pa.int32()), *[pa.array([c[i] for i in kept], pa.binary()) for c in columns],
             pa.array([self.bytes] + [None] * (len(kept) - 1), pa.list_(pa.int64()))], ["chunk", "bucket", *_COUNTS, "bytes"])


_COUNTS = ["words", "counts", "contexts", "context_counts"]


def _vocabularies(buckets: int):
    """Distinct words and contexts of each chunk with their training counts, dealt into hash ranges."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk = None, _Chunk()
        for batch in text_slices(batches, "text"):
            own = batch.column("chunk").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if own[a] != number:
                    if number is not None:
                        yield chunk.rows(number, buckets)
                    number, chunk = int(own[a]), _Chunk()
                part = batch.slice(a, b - a)
                for held_out in (False, True):
                    texts = part.column("text").filter(pc.equal(part.column("held_out"), held_out))
                    if len(texts):
                        chunk.add(texts, not held_out)
        if number is not None:
            yield chunk.rows(number, buckets)
    return run


def _totalled(table: pa.Table) -> pa.Table:
    """Corpus-wide training counts for the words and contexts of every chunk, in one range of hashes.

    A context comes with all bytes that follow it anywhere, not only those of the chunk."""
    words, contexts = _numbers(table.column("words"), np.uint64), _numbers(table.column("contexts"), np.uint64)
    value, total = _counted(words, [c.astype(np.int64) for c in _numbers(table.column("counts"), np.int32)])
    key, n = _counted(contexts, [c.astype(np.int64) for c in _numbers(table.column("context_counts"), np.int32)])
    key, n = key[n > 0], np.minimum(n[n > 0], np.iinfo(np.int32).max // 2)
    context, begin = np.unique(key >> np.uint64(8), return_index=True)
    size = np.diff(begin, append=len(key))
    columns: list[list[bytes]] = [[], [], []]
    for own_words, own_keys in zip(words, contexts, strict=True):
        wanted = np.isin(context, np.unique(own_keys >> np.uint64(8)), assume_unique=True)
        followed = np.repeat(wanted, size)
        for column, found in zip(columns, (total[np.searchsorted(value, own_words)], key[followed], n[followed].astype(np.int32)), strict=True):
            column.append(_packed(found))
    rest = [0] * (len(words) - 1)
    return pa.table({"chunk": table.column("chunk"), "words": table.column("words"), "counts": columns[0], "contexts": columns[1],
                     "context_counts": columns[2], "distinct": [*rest, int((total > 0).sum())], "tokens": [*rest, int(total.sum())],
                     "bytes": table.column("bytes")})


def _vocabulary(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Contexts with the bytes that follow them, and their counts."""
    keys, counts = (np.concatenate(_numbers(table.column(c), t)) for c, t in (("contexts", np.uint64), ("context_counts", np.int32)))
    return keys, counts


def _condensed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The plain bytes of a chunk's texts, compressed a few megabytes at a time."""
    for batch in text_slices(batches, "text"):
        own = batch.column("chunk").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
        parts = [_plain(batch.column("text").slice(a, b - a))[0] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[edges[:-1]]), pa.array([len(p) for p in parts], pa.int64()),
             pa.array([pa.compress(p, "zstd", asbytes=True) for p in parts], pa.binary())], ["chunk", "size", "plain"])


def _fitted(tree: Tree):
    """Starting weights by all training texts of a chunk."""
    def run(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        found = []
        for size, part in zip(texts.column("size").to_pylist(), texts.column("plain"), strict=True):
            data = np.frombuffer(pa.decompress(part.as_buffer(), size, "zstd"), np.uint8)
            found.append(Events.of(data, np.concatenate([[0], np.flatnonzero(data == 10) + 1])))
        if not found:
            return pa.table({"weights": pa.array([], pa.list_(pa.float64())), "n": pa.array([], pa.list_(pa.float64()))})
        weights, n = fitted_weights(tree, Events.together(found), *_vocabulary(vocabulary))
        return pa.table({"weights": [weights.ravel()], "n": [n]})
    return run


def starting_weights(texts: DataFrame, totals: DataFrame, tree: Tree) -> np.ndarray:
    """Weights of every gate, fitted on the training texts of each chunk and averaged by their decisions."""
    rows = stored(texts.filter(~F.col("held_out")).select("chunk", "text").mapInArrow(_condensed, "chunk long, size long, plain binary").groupBy("chunk")
                  .cogroup(totals.select("chunk", "contexts", "context_counts").groupBy("chunk"))
                  .applyInArrow(_fitted(tree), "weights array<double>, n array<double>"), "weights").collect()
    weights, n = np.full((CONTEXTS, _GATES), 0.4), np.zeros(_GATES) + 1e-9
    total = weights * n
    for row in rows:
        total, n = total + np.reshape(row.weights, (CONTEXTS, _GATES)) * row.n, n + row.n
    return total / n


def _scored(tree: Tree, weights: np.ndarray, tokens: int, distinct: int, ends: int):
    """Both scores of a chunk's texts. The end of a text is a token that every training text has."""
    def run(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        _keep_memory()
        mixer = Mixer.of(tree, *_vocabulary(vocabulary), weights)
        known, counts = (np.concatenate(_numbers(vocabulary.column(c), t)) for c, t in (("words", np.uint64), ("counts", np.int64)))
        order = np.argsort(known)
        known, counts, parts = known[order], counts[order], []
        for batch in text_slices(texts.to_batches(), "text", _SLICE):
            words, first = word_hashes(batch.column("text"))
            seen = counts[np.searchsorted(known, words)] if len(words) else np.zeros(0, np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            chance = np.log10((np.append(seen, ends) + 0.5) / (tokens + 0.5 * (distinct + 1)))
            # The mixer scores the end of an empty text as a word.
            last = np.cumsum(np.maximum(np.diff(first), 1))
            parts.append(pa.table({
                "id": batch.column("id"), "held_out": batch.column("held_out"), "n_tokens": np.diff(first) + 1,
                "n_known": np.bincount(row, seen > 0, batch.num_rows).astype(np.int64) + (ends > 0),
                "base_score": np.bincount(row, chance[:-1], batch.num_rows) + chance[-1],
                "score": np.add.reduceat(mixer.score(batch.column("text")), np.concatenate([[0], last[:-1]])),
                "n_bytes": np.diff(_plain(batch.column("text"))[1])}))
        return pa.concat_tables(parts)
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text by the context mixer, and by word counts for comparison.

    Both learn from all rows where ``held_out`` is false. Columns: the id, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (word counts, add one half), ``score`` and ``bits_per_byte``. A null text
    counts as empty and has only its end. Rows with equal or no ids are scored like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    texts = stored(rows.mapInArrow(_in_chunks, f"id {id_type}, held_out boolean, text string, chunk long"), "texts")
    size, ends = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.coalesce(F.sum((~F.col("held_out")).cast("int")), F.lit(0))).first()
    words = texts.select("chunk", "held_out", "text").mapInArrow(
        _vocabularies(-(-size // CHUNK_BYTES) or 1),
        "chunk long, bucket int, words binary, counts binary, contexts binary, context_counts binary, bytes array<long>")
    totals = stored(words.groupBy("bucket").applyInArrow(
        _totalled, "chunk long, words binary, counts binary, contexts binary, context_counts binary, distinct long, tokens long, bytes array<long>"),
        "totals")
    byte_counts = np.zeros(256, np.int64)
    for byte, n in totals.select(F.posexplode("bytes").alias("byte", "n")).groupBy("byte").agg(F.sum("n")).collect():
        byte_counts[byte] = n
    distinct, tokens = totals.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    distinct, tokens, tree = distinct + (ends > 0), tokens + ends, code_tree(byte_counts)
    weights = starting_weights(texts, totals, tree)
    scored = texts.groupBy("chunk").cogroup(totals.select("chunk", *_COUNTS).groupBy("chunk")).applyInArrow(
        _scored(tree, weights, tokens, distinct, ends),
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", (-F.col("score") * F.lit(np.log2(10).item()) / F.col("n_bytes")).alias("bits_per_byte"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole corpus, learnt from four fifths of it."""
    return score_texts(documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
