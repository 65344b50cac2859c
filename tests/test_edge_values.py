"""Values at the edge of what the jobs accept; the damaged documents are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from prosopo.functions.cleaning import casefold
from prosopo.operators.spatial import nearest
from prosopo.plans import offices, persons
from prosopo.sources.documents import with_outcome
from prosopo.sources.published import TableStore
from prosopo.sources.sinks import read_delimited_back, write_delimited


@pytest.mark.parametrize(("body", "good"), [
    ('{"a":1}', True), ('\n {"a":1}', True), ('{"a":1,"a":2}', True), ('{"a":1} x', False), ('{"a":1},{"a":2}', False),
    ('{"a":', False), ("<html>", False), ("[1]", False), ("", False), (None, False)])
def test_only_whole_json_objects_are_good(spark, body, good):
    df = spark.createDataFrame([(200, body)], "http_status int, body string")
    assert with_outcome(df).first()["good"] is good


def test_delimited_report_keeps_blanks(spark, tmp_path):
    df = spark.createDataFrame([(1, "Kanoniker "), (2, " a;\"b\"\nc "), (3, None)], "id int, role string")
    write_delimited(df, str(tmp_path / "report"))
    assert sorted(read_delimited_back(df.schema, spark, str(tmp_path / "report")).collect()) == sorted(df.collect())


def test_case_folding_of_sharp_s(spark):
    df = spark.createDataFrame([("Straßburg", "STRASSBURG"), ("Köln", "KÖLN")], "a string, b string")
    assert df.filter(casefold("a") == casefold("b")).count() == 2


def test_question_marks_are_audited(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/office_source.parquet")
    want = raw.filter(F.trim("date_begin") == "?").count()
    row = offices.audit_dates(spark, small_dir).filter(
        "table_name = 'office_source' and column_name = 'date_begin' and text = '?'").collect()
    assert [(r.outcome, r.n) for r in row] == ([("none", want)] if want else [])


def test_commit_after_one_that_stopped(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit({"t": spark.range(2)})
    (tmp_path / "store" / "_manifests" / "v=000002" / "_temporary").mkdir(parents=True)
    assert store.commit({"t": spark.range(3)}) == 3
    assert store.read("t").count() == 3


def test_nearest_place_of_a_very_far_point(spark):
    points = spark.createDataFrame([(1, 4895.0, 52.0), (2, 5.0, 52.0), (3, float("inf"), 1.0)], "point_id long, p_lon double, p_lat double")
    places = spark.createDataFrame([(7, 5.1, 52.0), (8, 6.0, 52.0)], "place_id long, q_lon double, q_lat double")
    assert {(r.point_id, r.place_id) for r in nearest(points, places).collect()} == {(1, 8), (2, 7)}
    assert nearest(points, places.filter(F.lit(False))).count() == 0


def test_merge_chains_and_cycles(spark, monkeypatch):
    marks = spark.createDataFrame([(i, i + 1 if i < 40 else None) for i in range(1, 41)] + [(50, 51), (51, 52), (52, 50), (53, 50)],
                                  "id_canon long, merged_into_id long")
    monkeypatch.setattr(persons, "kept_canons", lambda *_: (None, None))
    monkeypatch.setattr(persons, "merge_marks", lambda _: marks)
    got = {r.id_canon: (r.final_id, r.hops, r.in_cycle) for r in persons.resolve_merge_chains(spark, "").collect()}
    assert got == {i: (40, 40 - i, False) for i in range(1, 41)} | {i: (None, None, True) for i in (50, 51, 52, 53)}
