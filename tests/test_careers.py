"""Series of offices, chapter members by decade and successions, with expected rows by hand."""

import pytest

from made_up import bishop, canon, member, monastery, number, register_office, source_office
from prosopo.operators.keys import positions_within
from prosopo.plans import careers, suggestions
from prosopo.plans.offices import person_offices

CHAPTER = 77


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_series_of_overlapping_years(spark):
    spans = [("a", 1400, 1410), ("a", 1410, 1412), ("a", 1400, 1402), ("a", 1405, 1406), ("a", 1413, 1413), ("a", None, None),
             ("a", None, None), ("b", 1300, 1500), ("b", 1350, 1360), ("b", 1499, 1501), (None, 1400, 1400)]
    got = careers.unbroken_series(spark.createDataFrame(spans, "role string, first int, last int"), ["role"])
    assert _rows(got) == _rows(spark.createDataFrame(
        [("a", 1400, 1412, 4), ("a", 1413, 1413, 1), ("a", None, None, 2), ("b", 1300, 1501, 3), (None, 1400, 1400, 1)],
        "role string, first int, last int, n_offices long"))


def test_positions_do_not_depend_on_ranges(spark):
    rows = [(g, (i * 7) % 50, i) for i in range(50) for g in (1, 2)] + [(3, 1, 1)]
    got = positions_within(spark.createDataFrame(rows, "g long, k long, id long"), "g", ["k", "id"], partitions=9)
    want = {(g, k, i): 1 + sum(r[0] == g and r < (g, k, i) for r in rows) for g, k, i in rows}
    assert {(r.g, r.k, r.id): r.position for r in got.collect()} == want


@pytest.fixture(scope="module")
def careers_dir(make_tables):
    return make_tables(
        canon_source=[canon(1, bishop_public_id="HPR-EPISC-00009-001", givenname="Karl", familyname="Stein"),
                      canon(2, givenname="Hans", familyname="von Au"), canon(3, givenname="Otto")],
        bishop_source=[bishop(9, ready=0, gsn_id="000-00005-001", givenname=" Karl "), bishop(8, familyname="Berg")],
        register_person=[member(5, givenname="Karl", familyname="Stein"),
                         member(6, givenname="Johann", givenname_variants="Hans", familyname="von Au"),
                         member(7, givenname="Hans", familyname="von Au"), member(4, givenname="Otto")],
        register_number=[number(5, "000-00005-001")],
        register_office=[register_office(1, 5, role_name="domherr", date_begin="1408", date_end="1415", monastery_id=CHAPTER),
                         register_office(1, 5, role_name="domherr", date_begin="1408", date_end="1415", monastery_id=CHAPTER),
                         register_office(2, 6, date_begin="1430", date_end="1440", monastery_id=CHAPTER, diocese_name="Bistum Speyer"),
                         register_office(3, 7, date_begin="1460", monastery_id=CHAPTER),
                         register_office(4, 4, date_begin="1435", monastery_id=CHAPTER),
                         register_office(5, 6, date_begin="1435", diocese_name="SPEYER")],
        office_source=[source_office(11, 1, date_begin="1400", date_end="1408", monastery_id=CHAPTER),
                       source_office(12, 1, date_begin="1420", monastery_id=CHAPTER), source_office(13, 1),
                       source_office(14, 2, date_begin="1440", date_end="1435", monastery_id=CHAPTER, diocese_name="speyer"),
                       source_office(15, 3, date_begin="1435", monastery_id=CHAPTER),
                       source_office(21, 8, "bishop", role_name="†bischof", date_begin="1410", date_end="1420", diocese_name="Speyer"),
                       source_office(22, 9, "bishop", role_name="Bischof", date_begin="1400", date_end="1412", diocese_name="speyer"),
                       source_office(23, 9, "bishop", role_name="Bischof", diocese_name="Speyer"),
                       source_office(24, 9, "bishop", role_name="Weihbischof", date_begin="1405", diocese_name="Speyer")],
        diocese_source=[{"diocese_id": 3, "name": "Speyer", "latitude": 49.3, "longitude": 8.4}],
        fetched_doc=[monastery(CHAPTER, "Domstift Speyer")])


def test_offices_of_wanted_persons_or_institutions(spark, careers_dir):
    every = person_offices(spark, careers_dir)
    persons = spark.createDataFrame([("register", 5), ("register", 5), ("canon", 1), ("bishop", 5)], "person_kind string, person_id long")
    want = _rows(every.filter("person_kind = 'register' and person_id = 5 or person_kind = 'canon' and person_id = 1"))
    assert want and _rows(person_offices(spark, careers_dir, wanted=persons)) == want
    chapter = spark.createDataFrame([(CHAPTER,)], "monastery_id long")
    assert _rows(person_offices(spark, careers_dir, wanted=chapter)) == _rows(every.filter(every.institution_id == CHAPTER))


def test_spans_join_the_offices_of_all_records(spark, careers_dir):
    got = careers.entity_office_spans(spark, careers_dir).filter("name_kind = 'bishop'")
    assert _rows(got) == [("bishop", 9, "Bischof", 1400, 1412, 1), ("bishop", 9, "Bischof", None, None, 1),
                          ("bishop", 9, "Domherr", 1400, 1415, 2), ("bishop", 9, "Domherr", 1420, 1420, 1),
                          ("bishop", 9, "Domherr", None, None, 1), ("bishop", 9, "Weihbischof", 1405, 1405, 1)]


def test_census_counts_persons_once(spark, careers_dir):
    # Canon 1 is bishop 9, who is offline; register person 5 shares only the bishop's number, so it stands for itself.
    assert _rows(careers.chapter_census(spark, careers_dir)) == [
        (CHAPTER, 1400, 2, 2), (CHAPTER, 1410, 1, 0), (CHAPTER, 1420, 1, 0), (CHAPTER, 1430, 4, 4), (CHAPTER, 1440, 2, 0),
        (CHAPTER, 1460, 1, 1)]


def test_succession(spark, careers_dir):
    assert _rows(careers.bishop_succession(spark, careers_dir)) == [
        (3, 1, 22, 9, "Karl", None, 1400, 1412, None, None), (3, 2, 21, 8, None, "Berg", 1410, 1420, 9, -2),
        (3, 3, 23, 9, "Karl", None, None, None, 8, None)]


def test_suggested_links_share_name_place_and_time(spark, careers_dir):
    # Person 7 served at another time; Otto has no family name. Both offices of person 6 meet canon 2's.
    assert _rows(suggestions.suggest_person_links(spark, careers_dir)) == [(2, 6, 1, 2, True)]


def test_steps_between_roles(spark, make_tables):
    offices = [(1, "Domherr", "1400"), (1, "Propst", "1410"), (1, "Propst", "1390"), (2, "Domherr", "1400"), (2, "Propst", "1404"),
               (3, "Domherr", "1400"), (3, "Propst", "1409"), (3, "Abt", "1409"), (4, "Abt", "?")]
    data_dir = make_tables(canon_source=[canon(i) for i in range(1, 5)],
                           office_source=[source_office(n, who, role_name=role, date_begin=year) for n, (who, role, year) in enumerate(offices)])
    assert _rows(careers.career_steps(spark, data_dir)) == [
        ("Domherr", "Abt", 1, 9.0), ("Domherr", "Propst", 2, 6.5), ("Propst", "Domherr", 1, 10.0)]


def test_chapters_that_share_canons(spark, make_tables):
    offices = [(1, 77, "1400", "1410"), (1, 78, "1410", None), (2, 77, "1400", "1410"), (2, 78, "1411", None), (3, 78, None, None), (3, 79, "1400", None)]
    data_dir = make_tables(canon_source=[canon(i) for i in range(1, 4)], fetched_doc=[monastery(i, f"Domstift {i}") for i in (77, 78)] + [monastery(79, "Abtei")],
                           office_source=[source_office(n, who, monastery_id=at, date_begin=b, date_end=e) for n, (who, at, b, e) in enumerate(offices)])
    assert _rows(careers.shared_canons(spark, data_dir)) == [(77, 78, 2, 1)]
