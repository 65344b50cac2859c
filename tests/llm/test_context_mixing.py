import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prosopo.llm.context_mixing import Events, _condensed, _counted, _fitted, _numbers, _packed, _plain, code_tree, score_texts


def _corpus(n):
    """Made-up texts of independent words, for which word counts are the best model there is."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ru", "te", "so", "na", "pe"]
    return [" ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 2))) for _ in range(rng.randint(0, 250))) for _ in range(n)]


def _base(rows):
    words = {i: (t or "").lower().split() for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in [*words[i], None])
    total, distinct = sum(counts.values()), len(counts)
    return {i: (len(w) + 1, sum(counts[x] > 0 for x in [*w, None]), total,
                sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in [*w, None])) for i, w in words.items()}


def test_scores_and_word_counts(spark):
    rows = [(i, t, i % 5 == 1) for i, t in enumerate([None, "", " ", "KA ka", *_corpus(300)])]
    rows += [(900, "".join(random.Random(1).choice("qxzwvj") for _ in range(600)), True), (901, rows[40][1], True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").withColumn("chunk", F.lit("x")).repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("held")).collect()}
    for i, (tokens, known, total, base) in _base(rows).items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (tokens, known, total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0
    held = [r for r in got.values() if r.held_out and r.doc_id < 900 and r.n_tokens > 20]
    assert sum(r.score for r in held) > 1.03 * sum(r.base_score for r in held)
    assert np.median([r.bits_per_byte for r in held]) < 2
    assert got[900].bits_per_byte > 4
    assert score_texts(docs.filter(F.lit(False)), F.col("held")).count() == 0
    assert score_texts(docs.filter("held"), F.col("held")).filter("n_known = 0").count() == docs.filter("held").count()


def test_every_byte_has_its_own_path():
    tree = code_tree(np.arange(256) ** 3)
    paths = {tuple(zip(tree.node[b, :d].tolist(), tree.bit[b, :d].tolist(), strict=True)) for b, d in enumerate(tree.depth)}
    assert len(paths) == 256
    assert sum(2.0 ** -int(d) for d in tree.depth) == 1


def test_starting_weights_learn_from_every_training_text():
    texts = pa.table({"chunk": [7] * 3000, "text": _corpus(3000)})
    data, begin = _plain(texts.column("text").combine_chunks())
    tree, events = code_tree(np.bincount(data, minlength=256)), Events.of(data, begin)
    keys, counts = _counted([events.keys()], [np.tile(events.count, 3)])
    assert counts.sum() == 3 * len(data) and len(data) > 1 << 20
    known = pa.table({"contexts": [_packed(keys)], "context_counts": [_packed(counts.astype(np.int32))]})
    assert sum(_fitted(tree)(pa.Table.from_batches(_condensed(texts.to_batches())), known).column("n")[0].as_py()) == tree.depth[data].sum()


def test_numbers_are_exchanged_in_little_room():
    counts = np.random.default_rng(1).geometric(0.7, 100_000).astype(np.int32)
    hashes = np.sort(np.random.default_rng(2).integers(0, 1 << 63, 100_000).astype(np.uint64))
    for values in (counts, hashes, counts[:0]):
        packed = _packed(values)
        assert (_numbers(pa.chunked_array([[packed]], pa.binary()), values.dtype.type)[0] == values).all()
        assert len(packed) <= 0.85 * values.nbytes
    assert len(_packed(counts)) < 0.1 * counts.nbytes
