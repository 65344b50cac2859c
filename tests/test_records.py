"""Loads of register persons and priests, the role vocabulary, public records and the worklist,
with made-up rows and the results expected by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from made_up import bishop, canon, member, monastery, number, register_office, source_office
from prosopo.plans import exports, findings, priests, records, register, roles
from prosopo.session import new_work_dir
from prosopo.sources.published import TableStore

CHAPTER = 77


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def sources(make_tables):
    return make_tables(
        canon_source=[canon(1, gsn_id="000-00001-001", givenname=" Karl ", date_birth="1400", gnd_id="https://d-nb.info/gnd/11X"),
                      canon(2, bishop_public_id="HPR-EPISC-00404-001", merged_into="9"), canon(3, merged_into="0"),
                      canon(4, givenname="A"), canon(4, givenname="B"), canon(4, givenname="B")],
        bishop_source=[bishop(8, gsn_id="000-00012-001"), bishop(7, gsn_id="000-00002-001"), bishop(6, ready=0, gsn_id="000-00004-001")],
        register_person=[member(1, givenname="Karl", familyname="-", title=" Dr. ", religious_order="SJ", date_death="vor 1450", gnd_id="22", published_number=12),
                         member(2, givenname="\tHans", date_birth="um 1400", item_status=" Online"), member(3, familyname="Au"),
                         member(4, familyname="Berg"), member(5, published_number=40, deleted=True)],
        register_number=[number(1, "000-00001-001", 2), number(1, "000-00011-001", 1), number(2, "000-00012-001", 4), number(2, " 000-00002-001", 5),
                         number(4, "000-00004-001", 6)],
        register_citation=[{"item_id": 10, "book_id": b, "pages": p, "item_status": "online", "deleted": d}
                           for b, p, d in ((1, "<b>5</b>", False), (1, "<b>5</b>", False), (2, "6", False), (3, "<b>7</b>", True))],
        register_office=[register_office(1, 3, monastery_id=CHAPTER, role_name="†domherr"), register_office(2, 99, role_name=" Domherr"),
                         register_office(3, 1, role_name="-", deleted=True), register_office(4, 1, date_begin="1430", date_end="1440")],
        office_source=[source_office(1, 1, role_norm_id=5, date_begin="1420", diocese_name="Bistum Nirgends"), source_office(2, 1, role_norm_id=4, role_name="Dom-Herr"),
                       source_office(3, 50, role_name="Propst "), source_office(4, 7, "bishop", role_name="--")],
        place_label=[{"label_id": i, "geonames_id": 5, "label": "x"} for i in (1, 2)],
        fetched_doc=[monastery(CHAPTER, "Domstift Speyer")])


def test_register_persons(spark, sources):
    root = new_work_dir(spark, "published")
    got = register.load_register_persons(spark, sources, root)
    want = [(1, "HPR-REG-00012-001", "Karl", None, None, None, "SJ", None, "vor 1450", None, 1450, "000-00011-001", 1),
            (3, "HPR-REG-00041-001", None, None, "Au", None, None, None, None, None, None, None, 0)]
    assert _rows(got) == want
    store = TableStore(spark, root)
    assert _rows(store.read("property/register")) == [(1, "academic_title", "Dr.", 1)]
    assert _rows(store.read("identifier/register")) == [("register", 1, 1, "22"), ("register", 1, 200, "000-00011-001")]
    assert _rows(store.read("unknown_order/register")) == [("SJ", 1)]
    assert _rows(store.read("leavers/register")) == [(5, 40)]
    assert store.row_counts()["person/register"] == 2 and store.row_counts()["unknown_order/register"] == 1
    assert _rows(register.load_register_persons(spark, sources, root)) == want


def test_public_numbers_stay_when_the_cohort_changes(spark, make_tables):
    def source(*people):
        return make_tables(register_person=list(people), fetched_doc=[monastery(CHAPTER, "Domstift Speyer")],
                           register_office=[register_office(p["person_id"], p["person_id"], monastery_id=CHAPTER) for p in people])
    root = new_work_dir(spark, "published")

    def ids(data_dir):
        return dict(_rows(register.load_register_persons(spark, data_dir, root).select("person_id", "id_public")))
    assert ids(source(member(5), member(6))) == {5: "HPR-REG-00001-001", 6: "HPR-REG-00002-001"}
    # Person 6 has left, and person 1 would come first in a fresh numbering.
    assert ids(source(member(1), member(5))) == {1: "HPR-REG-00003-001", 5: "HPR-REG-00001-001"}
    assert ids(source(member(1), member(6), member(7)))[6] == "HPR-REG-00002-001"


def test_register_entries_on_bishops(spark, sources):
    # Person 2 has two numbers, cited by bishops 7 and 8; bishop 6, who cites person 4, is offline.
    assert _rows(register.load_register_bishops(spark, sources)) == [
        (2, 7, "000-00012-001", "Hans", None, None, "um 1400", None, 1395, None)]


def test_role_vocabulary(spark, sources):
    assert _rows(roles.load_roles(spark, sources)) == [
        (1, "Domherr", [" Domherr", "Dom-Herr", "Domherr", "†domherr"], [4, 5], 5), (2, "Propst", ["Propst "], [], 1)]


def test_public_records(spark, sources):
    got = {(r.name_kind, r.name_id): r for r in records.publish_entity_records(spark, sources).collect()}
    karl = got["canon", 1]
    assert karl[2:8] == ("HPR-CANON-00001-001", "Karl", None, None, 1400, 1450)
    assert [tuple(o) for o in karl.offices] == [
        (1420150, "Domherr", "Bistum Nirgends", None, 1420, None), (1430150, "Domherr", None, None, 1430, 1440),
        (9000900, "Dom-Herr", None, None, None, None)]
    assert [tuple(i) for i in karl.identifiers] == [(1, "11X"), (1, "22"), (200, "000-00001-001"), (200, "000-00011-001")]
    assert got["register", 3].id_public == "HPR-REG-00041-001" and got["canon", 3].offices == got["canon", 3].identifiers == []


def test_findings(spark, sources):
    assert _rows(findings.review_findings(spark, sources)) == _rows(spark.createDataFrame([
        ("conflicting_canon", None, "4", 2), ("unknown_person", "office_source", "3", 1), ("unknown_person", "register_office", "2", 1),
        ("unknown_diocese", None, "Bistum Nirgends", 1), ("unknown_place", None, "5", 2), ("unknown_bishop", None, "2", 1),
        ("lost_merge", None, "2", 1)], "kind string, source string, subject string, n long"))


def test_updates_of_changed_offices_only(spark, make_tables):
    data_dir = make_tables(register_person=[member(1)], register_office=[
        register_office(1, 1), register_office(2, 1, role_name=" Propst "), register_office(3, 1, diocese_name="-")])
    assert [r.office_id for r in exports.export_update_dump(spark, data_dir).orderBy("office_id").collect()] == [2, 3]
    held = spark.createDataFrame([(1, 1, "Abt"), (2, 1, "Propst")], "office_id long, person_id long, role_name string").withColumns(
        {c: F.lit(None).cast("string") for c in exports.UPDATED_COLUMNS[3:]})
    assert [tuple(r) for r in exports.export_update_dump(spark, data_dir, published=held).collect()] == [
        (1, "UPDATE `person_role` SET `person_id` = 1, `role_name` = 'Domherr', `diocese_name` = NULL, `institution_name` = NULL, "
            "`date_begin` = NULL, `date_end` = NULL WHERE `office_id` = 1;")]


def test_priest_records(spark, make_tables):
    day = datetime.date(1500, 1, 2)
    entry = {"priest_id": 7, "transcription": "x", "volume": 1, "grade": "presbyter", "givenname": " Jan ", "source": "s"}
    data_dir = make_tables(ordination=[
        entry | {"entry_id": 1, "page": 85, "patronym": "Pietersz", "ordination_date": day, "familyname": "Vos", "title": "mr."},
        entry | {"entry_id": 2, "page": 86, "grade": "diaconus", "church_function": "pastoor", "toponym": "Delft"},
        entry | {"entry_id": 3, "page": 86, "grade": "diaconus", "institution": "Oudmunster"}])
    root = new_work_dir(spark, "published")
    [got] = priests.load_priest_records(spark, data_dir, root).collect()
    assert (got.titles, got.patronyms, got.birthplaces) == (["mr."], ["Pietersz"], ["Delft"])
    assert [tuple(x) for x in got.ordinations] == [(None, "diaconus", None), (day, "presbyter", None)]
    assert [tuple(x) for x in got.offices] == [("pastoor", None)]
    assert [tuple(x) for x in got.citations] == [(1, None, "7"), (2, 86, None), (3, 85, None)]
    assert got.name_forms == ["Jan Pietersz Vos", "Jan Vos"]
    assert {r.gn_fn for r in TableStore(spark, root).read("name_lookup/priest").collect()} == {"Jan Pietersz Vos", "Jan Vos"}
