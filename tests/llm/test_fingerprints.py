import hashlib
import random

from pyspark.sql import functions as F

from prosopo.llm.fingerprints import compare_with_edited, edited_text, fingerprint_documents, within_radius


def _rows():
    """Made-up texts in two vocabularies, with odd ones between them."""
    rng = random.Random(8)
    texts = [None, "", "  ", "one", "é🙂ß", "same text", "same text", *[
        " ".join(f"{rng.choice('ab')}{rng.randint(0, 999)}" for _ in range(rng.randint(80, 400))) for _ in range(60)]]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_edited_texts_take_the_next_document_across_partitions(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, next string").repartition(5)
    got = {r.doc_id: r for r in compare_with_edited(docs).collect()}
    line = sorted(rows, reverse=True)
    assert sorted(got) == sorted(i for i, _ in rows)
    nearer = 0
    for (i, text), (_, following) in zip(line, line[1:] + line[:1], strict=True):
        edited = edited_text(text or "", following or "")
        assert len(edited) <= len(text or "")
        assert got[i].n_chars == len(text or "")
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        nearer += len(text or "") > 300 and got[i].near_edited > got[i].near_next
    assert nearer >= 59
    by_text = {t: got[i].fingerprint for i, t in rows}
    assert all(got[i].fingerprint == by_text[t] for i, t in rows)


def test_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "c"), (4, "c"), (None, None)], "doc_id long, text string")
    assert compare_with_edited(docs).count() == 4
    alone = compare_with_edited(docs.filter("text = 'a b'")).first()
    assert alone.near_next == 1.0
    assert compare_with_edited(docs.filter(F.lit(False))).count() == 0


def test_search_finds_all_fingerprints_within_the_radius(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(256) for _ in range(6)]
    for p in list(prints):
        for flips in range(1, 14):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(256), flips)))
    df = spark.createDataFrame([(f"{p:064x}",) for p in prints] + [(None,)], "fingerprint string")
    asked = df.limit(20)
    want = {(f"{a:064x}", f"{b:064x}", (a ^ b).bit_count()) for a in prints for b in prints if (a ^ b).bit_count() <= 8}
    queries = {r.fingerprint for r in asked.collect()}
    want = {w for w in want if w[0] in queries}
    for blocks in (None, 10):
        assert {tuple(r) for r in within_radius(asked, df, 8, blocks).collect()} == want


def test_near_copies_are_within_the_default_radius(spark):
    rng = random.Random(5)
    base = rng.getrandbits(256)
    near = [base ^ sum(1 << b for b in rng.sample(range(256), flips)) for flips in range(40)]
    df = spark.createDataFrame([(f"{p:064x}",) for p in near], "fingerprint string")
    got = {tuple(r) for r in within_radius(df.filter(F.col("fingerprint") == f"{base:064x}"), df).collect()}
    assert got == {(f"{base:064x}", f"{p:064x}", flips) for flips, p in enumerate(near) if flips <= 24}


def test_nothing_that_grows_with_the_corpus_is_broadcast(spark, tmp_path):
    rows = [(i, f"made up text {i // 2}") for i in range(0, 1000, 50)] + [(None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprint_documents(spark, str(tmp_path))
    got = {r.doc_id: r.n_close for r in found.collect()}
    assert len(got) == len(rows)
    assert all((n is not None) == (i is not None and i % 100 == 0) for i, n in got.items())
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
