"""Place records, place names, redirected ids and releases, with made-up rows and results expected by hand."""

import json

import pytest
from pyspark.sql import functions as F

from made_up import WHEN, bishop, canon, member, monastery, number, register_office, source_office
from prosopo.plans.place_records import load_place_records, resolve_place_names
from prosopo.plans.redirects import redirect_public_ids
from prosopo.plans.releases import publish_release, switch_release
from prosopo.session import new_work_dir
from prosopo.sources.published import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _place(geonames_id, name, latitude=50.0, longitude=8.0, **columns):
    return {"geonames_id": geonames_id, "name": name, "latitude": latitude, "longitude": longitude, "feature_class": "P"} | columns


def _fetched(doc_id, pid, identifier, *toponyms):
    body = {"@id": pid, "properties": {"pid": pid, "title": "Titel"}, "links": [{"type": "x", "identifier": identifier}],
            "names": [{"toponym": t} for t in toponyms]}
    return {"doc_id": doc_id, "endpoint": "place", "object_id": pid, "fetched_at": WHEN, "http_status": 200, "body": json.dumps(body)}


def test_place_records(spark, make_tables):
    def at(number, place, begin):
        return {"monasteryLocationId": number, "geonamesId": place, "beginTPQ": begin}
    data_dir = make_tables(
        gazetteer_place=[_place(1, "Speyer"), _place(2, "Au", 40.0), _place(3, "Wald", feature_class="T")],
        place_label=[{"label_id": 1, "geonames_id": 1, "lang": "la", "label": " Spira "}, {"label_id": 2, "geonames_id": 1, "lang": "xx", "label": "no"}],
        diocese_source=[{"diocese_id": 5, "name": "Speyer", "seat_place_id": 1}, {"diocese_id": 4, "name": "A", "seat_place_id": 1},
                        {"diocese_id": 6, "name": "B", "seat_place_id": 3}],
        fetched_doc=[monastery(70, "Domstift", [at(1, 1, 900), at(2, 1, 900), at(3, 1, 800), at(4, 99, 800)]),
                     _fetched(1, "p1", "gn:1", " Spira", "", "Nemetum"), _fetched(2, "p2", "gn:99", "x")],
        ordination=[{"entry_id": e, "priest_id": p, "toponym": "S", "birth_point": "Point (8 50)"} for e, p in ((1, 1), (2, 1), (3, 2))])
    root = new_work_dir(spark, "published")
    speyer, au = sorted(load_place_records(spark, data_dir, root).collect(), key=lambda r: r.geonames_id)
    assert speyer.asDict(recursive=True) == {
        "geonames_id": 1, "name": "Speyer", "kind": "place", "names": ["Nemetum", "Speyer", "Spira", "Titel"], "pids": ["p1"],
        "institutions": [{"institution_id": 70, "name": "Domstift", "num_date_begin": y, "num_date_end": None} for y in (800, 900)],
        "seat_of": [4, 5], "n_priests_born": 2}
    assert tuple(au) == (2, "Au", "place", ["Au"], [], [], [], 0)
    assert _rows(TableStore(spark, root).read("unknown_place/place")) == [("diocese", "6", 3), ("fetched_place", "p2", 99), ("institution", "70", 99)]


def test_place_names_by_diocese(spark, make_tables):
    data_dir = make_tables(
        gazetteer_place=[_place(1, "Au", 50.0), _place(2, "Au", 53.0), _place(3, "Berg"), _place(4, "Au", 50.0), _place(5, "Hof", feature_class="S", feature_code="MSTY")],
        place_label=[{"label_id": 1, "geonames_id": 2, "lang": "de", "label": "au"}],
        diocese_source=[{"diocese_id": 7, "name": "Nord", "latitude": 54.0, "longitude": 8.0}, {"diocese_id": 8, "name": "Mitte", "latitude": 51.0, "longitude": 8.0}],
        office_source=[source_office(1, 1, place_name=" Au", diocese_name="Bistum Nord"), source_office(2, 1, place_name="Au", diocese_name="nord"),
                       source_office(3, 1, place_name="Au"), source_office(4, 1, place_name="BERG"), source_office(5, 1, place_name="-"),
                       source_office(6, 1, place_name="Hof")],
        register_office=[register_office(1, 1, place_name="Au", diocese_name="Mitte")] * 2
        + [register_office(2, 1, place_name="Au", deleted=True), register_office(3, 1, place_name="BERG", diocese_name="Nirgends")])
    assert _rows(resolve_place_names(spark, data_dir)) == sorted([
        ("Au", 7, 2, 3, 2, 1.0), ("Au", 8, 1, 3, 1, 1.0), ("Au", None, 1, 3, None, None), ("BERG", None, 2, 1, 3, None), ("Hof", None, 1, 0, None, None)], key=repr)


@pytest.fixture(scope="module")
def people(make_tables):
    return make_tables(
        canon_source=[canon(1), canon(2, status="merged", merged_into="3"), canon(3, status="merged", merged_into="1"),
                      canon(4, merged_into="5"), canon(5, merged_into="4"), canon(6, status="offline"),
                      canon(7, gsn_id="000-00007-001", bishop_public_id="HPR-EPISC-00008-001", gnd_id="1X")],
        bishop_source=[bishop(8, ready=0), bishop(9, ready=0), bishop(10)],
        register_person=[member(1, published_number=12, deleted=True), member(2), member(3)], register_number=[number(2, "000-00007-001")],
        office_source=[source_office(1, 7), source_office(2, 99), source_office(3, 10, "bishop")],
        register_office=[register_office(1, 2), register_office(2, 3)],
        gazetteer_place=[_place(1, "Au")], fetched_doc=[monastery(70, "Domstift"), _fetched(1, "p1", "gn:1")],
        diocese_source=[{"diocese_id": 5, "name": "Speyer"}], ordination=[{"entry_id": 1, "priest_id": 1, "volume": 1, "page": 1, "church_function": "pastor"}])


def test_redirected_ids(spark, people):
    got = {(r.person_kind, r.person_id): (r.id_public, r.id_target, r.state) for r in redirect_public_ids(spark, people).collect()}
    ids = {(kind, n): f"HPR-{code}-{n:05}-001" for kind, code, numbers in (("canon", "CANON", range(1, 8)), ("bishop", "EPISC", (8, 9, 10))) for n in numbers}
    ids |= {("register", 1): "HPR-REG-00012-001", ("register", 2): "HPR-REG-00013-001"}
    leads = {("canon", 1): ("canon", 1), ("canon", 2): ("canon", 1), ("canon", 3): ("canon", 1), ("canon", 7): ("bishop", 8), ("bishop", 8): ("bishop", 8),
             ("bishop", 10): ("bishop", 10), ("register", 2): ("bishop", 8)}
    assert got == {key: (own, ids.get(leads.get(key)), "gone" if key not in leads else "current" if leads[key] == key else "moved") for key, own in ids.items()}


def test_release(spark, people):
    root = new_work_dir(spark, "release")
    got = {(r.table_name, r.kind): r.n_rows for r in publish_release(spark, people, root).collect()}
    assert got == {
        ("person", "canon"): 7, ("person", "bishop"): 3, ("person", "register"): 1, ("person", "register_bishop"): 0, ("person", "priest"): 1,
        ("office", "canon"): 1, ("office", "bishop"): 1, ("office", "register"): 1, ("office", "register_bishop"): 0, ("office", "priest"): 1,
        ("identifier", "canon"): 2, ("identifier", "bishop"): 0, ("identifier", "register"): 1, ("identifier", "register_bishop"): 0,
        ("link", "canon"): 4, ("link", "register"): 1, ("link", "bishop"): 1, ("place", "gazetteer"): 1, ("place", "fetched"): 1,
        ("diocese", None): 1, ("institution", None): 1, ("role", None): 1}
    release, build = TableStore(spark, root), TableStore(spark, new_work_dir(spark, "build"))
    build.adopt(release)
    build.commit({"office/canon": release.read("office/canon").withColumn("person_id", F.col("person_id") + 1000)})
    with pytest.raises(ValueError, match="office/canon"):
        switch_release(release, build)
    assert release.row_counts() == TableStore(spark, root).row_counts() and len(release.versions()) == 1
