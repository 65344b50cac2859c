import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from prosopo.llm.near_duplicates import near_duplicates, shared_counts

WORDS = [f"w{i}" for i in range(400)]


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _by_all_pairs(rows, size, percent):
    sets = {i: _shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((group[a], group[b]))
            group = {i: x if g == y else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _corpus():
    """Made-up texts: near copies at many distances, chains of edits, copies and odd rows."""
    rng = random.Random(4)
    texts = [None, "", " \t\n ", "one", "ONE", "one two", "Übung macht", "übung macht", "x " * 30000]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randint(20, 300))]
        texts += [" ".join(base), "\n".join(base).upper()]
        for edits in range(1, 12):
            base = list(base)
            for _ in range(edits // 2):
                base[rng.randrange(len(base))] = rng.choice(WORDS)
            texts.append("  ".join(base))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts, strict=True))


def _result(df, id_col="doc_id"):
    return {r[id_col]: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _result(near_duplicates(docs, size=4)) == _by_all_pairs(rows, 4, 80)
    assert _result(near_duplicates(docs)) == _by_all_pairs(rows, 5, 80)


def test_bucket_of_many_texts_that_are_not_alike_enough(spark):
    rng = random.Random(1)
    shared = [rng.choice(WORDS) for _ in range(60)]
    rows = [(i, " ".join(shared + [rng.choice(WORDS) for _ in range(22)])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _result(near_duplicates(docs, bands=60, rows=1)) == _by_all_pairs(rows, 5, 80)


def test_odd_ids_clashing_columns_and_empty_table(spark):
    text = " ".join(WORDS[:50])
    docs = spark.createDataFrame([(None, text, 1, "a"), (7, text, 2, "b"), (7, text, 2, "b"), (3, text, None, None)],
                                 "key long, body string, component_id int, bands string")
    got = sorted(near_duplicates(docs, "key", "body").collect(), key=str)
    assert [(r.key, r.component_id, r.kept) for r in got] == [(3, 3, True), (7, 3, False), (7, 3, False), (None, None, True)]
    assert near_duplicates(docs.filter(F.lit(False)), "key", "body").count() == 0


def test_groups_do_not_depend_on_the_block_size(spark, monkeypatch):
    monkeypatch.setattr("prosopo.llm.near_duplicates.BLOCK_ROWS", 5)
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _result(near_duplicates(docs, size=4)) == _by_all_pairs(rows, 4, 80)


def test_shared_counts_of_rare_and_frequent_values():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 300, rng.integers(1, 200))).astype(np.uint64) for _ in range(90)]
    want = [[0 if a is b else len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert shared_counts(sets).tolist() == want
