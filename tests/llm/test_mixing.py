import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prosopo.llm.mixing import count_words, mix_sources


def _targets(sizes, repeats=3):
    """Share and reshare step by step, as stated."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_:
        share = left / sum(weights[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += share * weights[s]
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = repeats * sizes[s]
                open_.discard(s)
    return target


def _docs(spark):
    rng = random.Random(5)
    sources = ["hot"] * 30 + ["a", "B", "ä", "z", None, "", "\U0001f600", "￮"]
    rows = [(i, rng.choice(sources), rng.randint(0, 40), "x") for i in range(3000)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, size long, target string").drop("target")


def test_sources_come_near_their_targets(spark):
    rows, docs = _docs(spark)
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    want, got = _targets(sizes), defaultdict(int)
    result = mix_sources(docs, slot_rows=100).collect()
    assert len(result) == len(rows)
    for r in result:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.copies <= 3 and (r["size"] > 0 or r.copies == 1)
        got[r.source] += r["size"] * r.copies
    assert all(abs(got[s] - want[s]) <= 80 for s in sizes)
    assert 0 <= sum(sizes.values()) - sum(got.values()) <= 40


def test_reruns_agree_whatever_the_partitions_and_extra_columns_stay(spark):
    _, docs = _docs(spark)
    docs = docs.withColumn("words", F.lit("kept"))
    first = {(r.doc_id, r.copies) for r in mix_sources(docs, slot_rows=100).collect()}
    again = mix_sources(docs.repartition(3, "source").orderBy(F.desc("doc_id")), slot_rows=100)
    assert first == {(r.doc_id, r.copies) for r in again.collect()}
    assert again.columns == [*docs.columns, "source_size", "target", "copies"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a", "one two"), (2, "a", "\x1f \x0b é x")],
                                 "doc_id long, source string, text string").withColumn("size", count_words("text"))
    assert sorted(r["size"] for r in docs.collect()) == [0, 0, 2, 2]
    assert mix_sources(docs).count() == 4
    assert mix_sources(docs.filter("size = 0")).filter("copies = 1").count() == 2
    assert mix_sources(docs.filter(F.lit(False))).count() == 0
