"""Toxicity scores from a small convolutional text classifier, trained with numpy.

The hashes of a word and of its first letters select its embedding, so that inflected forms
of a word count as one another. Filters over one, two and three neighbouring words
respond to it, each filter's highest response in the text is kept, and a logistic layer
turns these maxima into a probability. One strong phrase is enough, however long the text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosopo.llm.tables import documents
from prosopo.llm.text import hash_spans, mix, text_slices, utf8, word_bounds

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
#: Bytes of a word that have an embedding of their own beside the whole word's.
STEMS = (4, 6)
#: Most labelled documents that are fitted on; the model's size doesn't depend on the corpus.
SAMPLE = 10_000


class Model(NamedTuple):
    embeddings: np.ndarray  # a row for each bucket, and a last one of zeros for "no word"
    filters: np.ndarray  # one matrix of embedding by filter for each place in the window
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str | None, float]


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's buckets, with two empty words after every text so that no window spans two."""
    data, rows = utf8(texts)
    starts, ends, first = word_bounds(data, rows)
    parts = [hash_spans(data, starts, np.minimum(starts + n, ends)) for n in STEMS]
    words = np.stack([hash_spans(data, starts, ends), *[mix(p + np.uint64(n)) for n, p in zip(STEMS, parts, strict=True)]], axis=1)
    pad = max(WIDTHS) - 1
    begin = first + pad * np.arange(len(first))
    out = np.full((begin[-1] + 1, words.shape[1]), BUCKETS, np.int64)  # one more, so that every text has a row
    out[np.arange(len(words)) + pad * np.repeat(np.arange(len(first) - 1), np.diff(first))] = words % np.uint64(BUCKETS)
    return out, begin


def _all_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for many texts, a few megabytes at a time."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    words, begin, total = [], [np.zeros(1, np.int64)], 0
    for part in text_slices([batch], "text"):
        own, first = _buckets(part.column("text"))
        words.append(own[:-1])
        begin.append(first[1:] + total)
        total += first[-1]
    return np.concatenate([*words, own[-1:]]), np.concatenate(begin)


def _responses(model: Model, words: np.ndarray) -> np.ndarray:
    """Every filter's response to the window that begins at each word."""
    embedded = sum(model.embeddings[words[:, part]] for part in range(words.shape[1]))
    out = embedded @ model.filters[0] + model.bias
    for place in range(1, max(WIDTHS)):
        out[:-place] += embedded[place:] @ model.filters[place]
    return out


def _maxima(model: Model, words: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Highest response of each filter in each text; long texts are taken in parts."""
    out, pad, part = np.zeros((len(begin) - 1, model.bias.size), np.float32), max(WIDTHS) - 1, 1 << 15
    for a in range(0, begin[-1], part):
        b = min(a + part, begin[-1])
        response = _responses(model, words[a:b + pad])[:b - a]
        rows = np.arange(np.searchsorted(begin, a, "right") - 1, np.searchsorted(begin, b, "left"))
        out[rows] = np.maximum(out[rows], np.maximum.reduceat(response, np.maximum(begin[rows], a) - a, axis=0))
    return out


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic. A text without words gets the model's floor."""
    return _probability(_maxima(model, *_buckets(texts)) @ model.weights + model.offset)


def fit(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], epochs: int = 8, rate: float = 0.05,
        seed: int = 5) -> Model:
    """Train on labelled texts. A fifth of them only calibrates the probability and the
    thresholds: each language gets the one that parts its labels best."""
    rng = np.random.Generator(np.random.PCG64(seed))
    words, begin = _all_buckets(texts)
    mask = np.zeros((max(WIDTHS), 1, FILTERS * len(WIDTHS)), np.float32)
    for n, width in enumerate(WIDTHS):
        mask[:width, :, n * FILTERS:(n + 1) * FILTERS] = 1
    filters = rng.normal(0, 0.3, (max(WIDTHS), DIMENSIONS, mask.shape[2])).astype(np.float32) * mask
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[-1] = 0
    fold = rng.integers(0, 5, len(toxic))
    train = np.flatnonzero(fold > 0)
    embeddings[:-1, 0] = _evidence(words, begin, toxic, train)
    filters[0, 0, :] = np.abs(filters[0, 0, :]) + 0.3  # so that the first dimension starts as evidence for the label
    model = Model(embeddings, filters, np.full(mask.shape[2], -0.5, np.float32), np.full(mask.shape[2], 0.2, np.float32), -2.0, {})
    model = _descend(model, words, begin, toxic, train, mask, epochs, rate, rng)

    logit = _maxima(model, words, begin) @ model.weights + model.offset
    held = fold == 0 if 0 < toxic[fold == 0].sum() < (fold == 0).sum() else fold >= 0
    slope, shift = _calibrated(logit[held], toxic[held])
    model = model._replace(weights=(model.weights * slope).astype(np.float32), offset=float(model.offset * slope + shift))
    score = _probability(logit * slope + shift)
    thresholds: dict[str | None, float] = {None: _threshold(score[held], toxic[held])}
    for language in {x for x in languages if x is not None}:
        own = held & np.array([x == language for x in languages])
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= 10:
            thresholds[language] = _threshold(score[own], toxic[own])
    return model._replace(thresholds=thresholds)


def _evidence(words: np.ndarray, begin: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How far a bucket's words are over-represented in toxic texts, from -1 to 1; near 0 for rare words."""
    seen = np.zeros((2, BUCKETS + 1))
    for row in rows:
        seen[int(toxic[row]), np.unique(words[begin[row]:begin[row + 1]])] += 1
    expected = seen.sum(axis=0) * (toxic[rows].mean() if len(rows) else 0)
    return ((seen[1] - expected) / np.sqrt(expected + 1))[:-1].clip(-4, 4) / 4


def _descend(model: Model, words: np.ndarray, begin: np.ndarray, toxic: np.ndarray, rows: np.ndarray, mask: np.ndarray,
             epochs: int, rate: float, rng: np.random.Generator) -> Model:
    """Gradient steps over small batches. Only the windows of the maxima carry a gradient."""
    e, f, bias, weights, offset = model.embeddings, model.filters, model.bias, model.weights, model.offset
    weight = np.where(toxic > 0, 0.5 / max(toxic[rows].mean(), 0.01), 0.5 / max(1 - toxic[rows].mean(), 0.01)) if len(rows) else toxic
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            grads = [np.zeros_like(x) for x in (f, bias, weights)]
            for row in batch:
                own = words[begin[row]:begin[row + 1]]
                response = _responses(model._replace(embeddings=e, filters=f, bias=bias), own)
                at, top = response.argmax(axis=0), response.max(axis=0)
                active = np.maximum(top, 0)
                slope = (_probability(active @ weights + offset) - toxic[row]) * weight[row] / len(batch)
                back = slope * weights * (top > 0)
                grads[2] += slope * active
                grads[1] += back
                offset -= step * slope
                for place in range(max(WIDTHS)):
                    inside = at + place < len(own)
                    hit = own[np.minimum(at + place, len(own) - 1)]
                    grads[0][place] += (e[hit].sum(axis=1) * (back * inside)[:, None]).T
                    np.subtract.at(e, hit, step * (f[place] * back * inside).T[:, None, :])
                e[-1] = 0
            f, bias, weights = f - step * grads[0] * mask, bias - step * grads[1], weights - step * grads[2]
    return model._replace(embeddings=e, filters=f, bias=bias.astype(np.float32), weights=weights.astype(np.float32), offset=float(offset))


def _calibrated(logit: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the logistic of ``logit`` a probability, by Newton's method."""
    n = toxic.sum()
    goal = np.where(toxic > 0, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    x, theta = np.stack([logit, np.ones_like(logit)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = _probability(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - goal) + 1e-2 * (theta - [1, 0])), -1, 1)
    return float(max(theta[0], 0.05)), float(theta[1])


def _threshold(score: np.ndarray, toxic: np.ndarray) -> float:
    """Midway between the two neighbouring scores whose parting has the best F1, at least 0.3."""
    order = np.argsort(-score)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(toxic.sum(), 1))
    best = int(f1.argmax())
    below = score[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(max(0.3, (score[order[best]] + below) / 2))


def train_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` documents that ``labels`` (id, ``toxic`` 0 or 1) marks, drawn by
    the hash of their ids, in one task. Rows without an id or label don't count."""
    marked = labels.filter(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("mark"))
    chosen = marked.orderBy(F.xxhash64(id_col), id_col).limit(sample)
    rows = (docs.select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).join(F.broadcast(chosen), id_col)
            .groupBy(id_col).agg(F.first("text").alias("text"), F.first("lang").alias("lang"), F.first("mark").alias("mark")))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(id_col)
        texts, lang = table.column("text").combine_chunks(), table.column("lang").to_pylist()
        return pa.table({"model": [pickle.dumps(fit(texts, table.column("mark").to_numpy().astype(np.float64), lang))]})

    trained = rows.groupBy().applyInArrow(run, "model binary").first()
    return pickle.loads(trained["model"]) if trained else fit(pa.array([""]), np.zeros(1), [None], epochs=0)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``, by the threshold of the row's language.

    The score depends on the text alone. Null and empty texts get the lowest score. A language
    without a threshold of its own takes the common one. Columns of ``docs`` with these two
    names are replaced."""
    kept = [c for c in docs.columns if c not in ("toxicity", "is_toxic")]
    packed = docs.select(F.col(text_col).alias("text"), F.struct(*kept).alias("row"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = score_texts(model, batch.column("text")).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], ["row", "toxicity"])

    scored = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, toxicity double")
    limit = F.lit(model.thresholds.get(None, 0.3))
    for language, own in model.thresholds.items():
        if language is not None and lang_col:
            limit = F.when(F.col(f"row.{lang_col}") == language, own).otherwise(limit)
    return scored.select("row.*", "toxicity", (F.col("toxicity") >= limit).alias("is_toxic"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole corpus, learnt from three quarters of the labelled documents."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train_model(docs, labels.filter(fold != 2))
    return score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", (fold == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic")
