"""The insults here are made-up words, used to test the classifier."""

import random

import numpy as np
from pyspark.sql import functions as F

from prosopo.llm.toxicity import score_toxicity, train_model


def _corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randint(0, 3000)}" for _ in range(rng.randint(5, 300))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["blargh", "Snorkwit", "snorkwits!", "zzup"]))
        rows.append((i + 10_000 * seed, " ".join(words), rng.choice(["xx", "yy", None]), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    train, test = _corpus(900, 1), _corpus(400, 2)
    schema = "doc_id long, text string, lang string, toxic int"
    known = spark.createDataFrame(train, schema)
    model = train_model(known.drop("toxic"), known.select("doc_id", "toxic"))
    scored = score_toxicity(spark.createDataFrame(test, schema).withColumn("toxicity", F.lit("old")), model)
    assert scored.columns == ["doc_id", "text", "lang", "toxic", "toxicity", "is_toxic"]
    rows = scored.collect()
    hit = np.array([r.is_toxic for r in rows]), np.array([r.toxic == 1 for r in rows])
    assert (hit[0] & hit[1]).sum() >= 0.97 * hit[1].sum()
    assert (hit[0] & ~hit[1]).sum() <= 0.02 * (~hit[1]).sum()
    again = train_model(known.repartition(3).drop("toxic"), known.select("doc_id", "toxic"))
    assert all(np.array_equal(a, b) for a, b in zip(model[:4], again[:4], strict=True))


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", "xx"), (None, "blargh " * 50_000, "zz"), (2, "a b", "xx")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    for marks in (labels, labels.filter(F.lit(False))):
        rows = score_toxicity(docs, train_model(docs, marks)).collect()
        assert len(rows) == 4 and all(0 <= r.toxicity <= 1 for r in rows)
    assert score_toxicity(docs.filter(F.lit(False)), train_model(docs, labels)).count() == 0
