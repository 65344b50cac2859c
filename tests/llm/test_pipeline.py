"""Every stage of the corpus pipeline on odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string, row string, doc string, copies string, size string, id string"


@pytest.fixture(scope="module")
def stage(spark, tmp_path_factory):
    """Runs a stage on ``(doc_id, text, source)`` rows, after 40 labelled documents of two kinds for the classifier."""
    rng = random.Random(3)
    kinds = {0: ["garden", "river", "bread", "music", "letter"], 1: ["vile", "scum", "filth", "idiot", "trash"]}
    taught = [(1000 + i, " ".join(rng.choices(kinds[i % 2], k=30)), "s") for i in range(40)]
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, 1, (i - 1000) % 2) for i, _, _ in taught], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    def run(name, rows, taught_too=False):
        docs = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), *"abcdef") for i, t, s in rows + taught * taught_too], SCHEMA)
        out = dict(pipeline.STAGES)[name](spark, docs, folder)
        if name != "packing":
            assert out.schema.simpleString() == docs.schema.simpleString()
            assert all(tuple(r)[5:] == tuple("abcdef") for r in out.collect())
        return out
    return run


LONG = " ".join(f"word{i}" for i in range(30_000))
ODD = [(1, None, None), (1, "", "s"), (2, "one and only text of six words", "s"), (2, "another text that has the same id", None),
       (None, "a text without any id at all", "t"), (3, LONG, "t")]


def _texts(rows):
    return sorted((r.doc_id or 0, r.text or "") for r in rows.filter("doc_id is null or doc_id < 1000").collect())


def test_toxic_documents_go(stage):
    rows = [*ODD, (7, "filth scum vile trash idiot scum vile filth", "s")]
    assert _texts(stage("toxicity", rows, taught_too=True)) == sorted((i or 0, t or "") for i, t, _ in ODD)


def test_one_of_each_group_stays_whatever_its_id(stage):
    copies = [(4, LONG + " end", "s"), (2, "one and only text of six words", "s"), (None, "a text without any id at all", "t")]
    got = _texts(stage("near_duplicates", ODD + copies))
    assert len(got) == len(ODD) and {t.removesuffix(" end") for _, t in got} == {t or "" for _, t, _ in ODD}


def test_personal_data_is_masked(stage):
    got = stage("personal_data", [*ODD, (9, "write to ann@mail.example.com", "s")])
    assert _texts(got) == sorted([*((i or 0, t or "") for i, t, _ in ODD), (9, "write to <email>")])
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.collect())


def test_the_mix_takes_whole_documents(stage):
    got = _texts(stage("mixing", ODD))
    assert set(got) <= {(i or 0, t or "") for i, t, _ in ODD} and all(got.count(row) <= 3 for row in got)


def test_every_text_is_packed(stage):
    got = stage("packing", ODD).collect()
    assert sum(r.piece == 0 for r in got) == len(ODD)
    ends = {(r.sequence_id, r.offset + r.length) for r in got} | {(r.sequence_id, 0) for r in got}
    assert all((r.sequence_id, r.offset) in ends for r in got) and max(end for _, end in ends) <= 2048


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES[1:]])
def test_empty_tables(stage, name):
    assert stage(name, []).isEmpty()
