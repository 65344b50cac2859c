"""Contradicting dates, changed documents and reloaded properties, with made-up rows."""

import datetime
import json

from made_up import canon, member, monastery, register_office, source_office
from prosopo.plans import findings, institutions


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dates_that_cannot_all_be_true(spark, make_tables):
    data_dir = make_tables(
        canon_source=[canon(1, date_birth="1450", date_death="1440"), canon(2, date_birth="1400", date_death="1450")],
        register_person=[member(3, date_death="1400")],
        office_source=[source_office(1, 2, date_begin="1460", date_end="1390"), source_office(2, 2, date_begin="1450", date_end="1450"), source_office(3, 2)],
        register_office=[register_office(4, 3, date_begin="1401")])
    assert _rows(findings.date_conflicts(spark, data_dir)) == [
        ("death_before_birth", "canon", 1, None, 10), ("office_after_death", "canon", 2, 1, 10), ("office_after_death", "register", 3, 4, 1),
        ("office_before_birth", "canon", 2, 1, 10), ("office_reversed", "canon", 2, 1, 70)]


def test_changes_between_fetches(spark, make_tables):
    def fetched(doc_id, day, name="Abtei", places=(), **more):
        doc = monastery(5, name, [{"monasteryLocationId": i, "placeName": p} for i, p in places])
        return doc | {"doc_id": doc_id, "fetched_at": datetime.datetime(2020, 1, day)} | more
    data_dir = make_tables(fetched_doc=[
        fetched(3, 3, "Stift", [(2, "Au"), (1, "Ulm"), (None, "x")]), fetched(1, 1, " Abtei ", [(1, " Ulm"), (1, "Ulm"), (4, "Bern")]),
        fetched(2, 2, "broken", body="{"), fetched(4, 4, "Stift", [(1, "Ulm "), (2, "Aue")]),
        fetched(5, 4, body=json.dumps({"id": 5, "name": "", "status": "online"}))])
    assert _rows(institutions.institution_changes(spark, data_dir).drop("object_id")) == _rows(spark.createDataFrame([
        (3, "name", None, "Abtei", "Stift"), (3, "location_added", 2, None, None), (3, "location_dropped", 4, None, None),
        (4, "location_changed", 2, None, None), (5, "name", None, "Stift", None), (5, "location_dropped", 1, None, None),
        (5, "location_dropped", 2, None, None)], "doc_id long, field string, location_id long, old_value string, new_value string"))
