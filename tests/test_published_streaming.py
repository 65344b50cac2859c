"""Published-table reloads and the two streaming jobs, on small made-up rows."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from prosopo.sources.published import TableStore, reload_scope
from prosopo.streaming.changes import live_offices, run_change_stream
from prosopo.streaming.documents import current_documents, quarantined_fetches, run_document_stream

OFFICE_SCHEMA = ("office_id long, person_id long, role_name string, date_begin string, date_end string, "
                 "diocese_name string, institution_name string, place_name string, note string, "
                 "monastery_id long, deleted boolean, changed_at timestamp_ntz")


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_reload_is_idempotent_and_scoped(spark):
    store = TableStore(spark, _scratch())
    rows = [(1, "bishop", "a"), (2, "canon", "old"), (3, "canon", "gone"), (4, None, "x")]
    store.commit({"office": spark.createDataFrame(rows, "office_id long, person_kind string, v string")})
    fresh = spark.createDataFrame([(2, "canon", "new"), (5, "canon", "added")], "office_id long, person_kind string, v string")
    reload_scope(store, "office", fresh, "person_kind", "canon")
    first = sorted(tuple(r) for r in store.read("office").collect())
    reload_scope(store, "office", fresh, "person_kind", "canon")
    second = sorted(tuple(r) for r in store.read("office").collect())
    assert first == second == sorted([(1, "bishop", "a"), (2, "canon", "new"), (5, "canon", "added"), (4, None, "x")])
    reload_scope(store, "office", fresh.limit(0), "person_kind", "canon")
    assert sorted(tuple(r) for r in store.read("office").collect()) == sorted([(1, "bishop", "a"), (4, None, "x")])
    assert len(store.versions()) == 4


def _office(i, t, deleted=False, role="Domherr"):
    return (i, 10 + i, role, "1450", None, None, None, None, None, None, deleted, dt.datetime(2020, 1, 1) + dt.timedelta(days=t))


def test_change_stream_any_order_and_replay(spark):
    changes = [_office(1, 1), _office(1, 5, role="Propst"), _office(1, 3, role="Dekan"),  # newest wins
               _office(2, 2), _office(2, 4, deleted=True), _office(2, 3, role="late"),  # delete, then a late stale change
               _office(3, 1), _office(3, 1)]  # exact repeat
    random.Random(7).shuffle(changes)
    src = _scratch()
    for k in range(0, len(changes), 2):
        spark.createDataFrame(changes[k:k + 2], OFFICE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"batch{k:02d}"))
    schema = spark.createDataFrame([], OFFICE_SCHEMA).schema
    root = _scratch()
    files = os.path.join(src, "*")
    store = run_change_stream(spark, files, schema, root, max_files_per_trigger=1)
    got = {r["office_id"]: r["role_name"] for r in live_offices(store).collect()}
    assert got == {1: "Propst", 3: "Domherr"}
    # A restart over the same folder applies nothing twice.
    n = len(store.versions())
    store = run_change_stream(spark, files, schema, root, max_files_per_trigger=1)
    assert len(store.versions()) == n
    assert {r["office_id"]: r["role_name"] for r in live_offices(store).collect()} == got


def test_document_stream_matches_batch(spark, small_dir):
    fetched = spark.read.parquet(os.path.join(small_dir, "fetched_doc.parquet"))
    src = _scratch()
    parts = fetched.randomSplit([1.0, 1.0, 1.0], seed=11)
    for k, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    root = _scratch()
    store = run_document_stream(spark, os.path.join(src, "*"), fetched.schema, root, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in store.read("current").collect())
    want = sorted(tuple(r) for r in current_documents(fetched).collect())
    assert got == want
    failed = quarantined_fetches(spark, root)
    n_failed = sum(r["n_failed"] for r in current_documents(fetched).collect())
    assert failed.count() == n_failed
    assert failed.filter(F.col("reason").isNull()).count() == 0
