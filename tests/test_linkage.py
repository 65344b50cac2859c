"""Linkage of made-up records, one case for each step, with the rows expected by hand."""

import pytest

from made_up import bishop, canon, member, monastery, number, register_office
from prosopo.plans import linkage

CHAPTER = 77


@pytest.fixture(scope="module")
def linked(make_tables):
    # Register persons 1-7 hold a chapter office, so all of them are in the cohort.
    return make_tables(
        canon_source=[
            canon(101, bishop_public_id="HPR-EPISC-00201-001"),                        # 1: cites an offline bishop
            canon(102, bishop_public_id=" 201 ", gsn_id="000-00003-001"),              # 1: cites the same; own number loses
            canon(103, gsn_id="000-00002-001"),                                        # 2: shares a number with bishop 202
            canon(104, gsn_id="000-00003-00"),                                         # 3: shares one with a register person
            canon(105, bishop_public_id="HPR-EPISC-99999-001"),                        # 5: cites nobody known
            canon(106, status="offline", bishop_public_id="HPR-EPISC-00204-001"),      # offline: not linked
            canon(107, bishop_public_id="HPR-EPISC-00205-001", gsn_id="000-00006-001")],  # 1: the bishop has no number
        bishop_source=[
            bishop(201, ready=0, gsn_id="000-00001-001"), bishop(202, gsn_id="000-00002-001"),
            bishop(203, gsn_id="000-00004-001"),                                       # 4
            bishop(204, ready=None, gsn_id="000-00007-001"),                           # offline and not cited: no record
            bishop(205)],
        register_person=[member(i, published_number=i) for i in range(1, 8)],
        register_number=[number(i, f" 000-0000{i}-001") for i in range(1, 8)] + [number(5, "000-00001-001", 50, deleted=True)],
        register_office=[register_office(i, i, monastery_id=CHAPTER) for i in range(1, 8)],
        fetched_doc=[monastery(CHAPTER, "Domstift Speyer")])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edges_use_citations_of_any_bishop_and_numbers_of_online_ones(spark, linked):
    assert _rows(linkage.link_edges(spark, linked)) == [
        ("bishop_register", 202, 2), ("bishop_register", 203, 4),
        ("canon_bishop", 101, 201), ("canon_bishop", 102, 201), ("canon_bishop", 107, 205),
        ("canon_register", 102, 3), ("canon_register", 103, 2), ("canon_register", 104, 3), ("canon_register", 107, 6)]


def test_six_steps(spark, linked):
    assert _rows(linkage.link_entities(spark, linked).select("step", "name_kind", "name_id", "prio_role", "role_kind", "role_id")) == [
        (1, "bishop", 201, 1, "canon", 101), (1, "bishop", 201, 1, "canon", 102),
        (1, "bishop", 201, 2, "register", 1), (1, "bishop", 201, 3, "bishop", 201),
        (1, "bishop", 205, 1, "canon", 107), (1, "bishop", 205, 2, "register", 6), (1, "bishop", 205, 3, "bishop", 205),
        (2, "bishop", 202, 1, "canon", 103), (2, "bishop", 202, 2, "register", 2), (2, "bishop", 202, 3, "bishop", 202),
        (3, "canon", 104, 1, "canon", 104), (3, "canon", 104, 2, "register", 3),
        (4, "bishop", 203, 1, "register", 4), (4, "bishop", 203, 2, "bishop", 203),
        (5, "canon", 105, 1, "canon", 105),
        (6, "register", 5, 1, "register", 5), (6, "register", 7, 1, "register", 7)]


def test_crosswalk_has_a_row_for_every_link(spark, linked):
    got = linkage.entity_crosswalk(spark, linked).select("step", "canon_id", "register_person_id", "bishop_id", "id_public")
    assert sorted(map(tuple, got.collect()), key=repr) == [
        (1, 101, 1, 201, "HPR-EPISC-00201-001"), (1, 102, 1, 201, "HPR-EPISC-00201-001"),
        (1, 107, 6, 205, "HPR-EPISC-00205-001"), (2, 103, 2, 202, "HPR-EPISC-00202-001"),
        (3, 104, 3, None, "HPR-CANON-00104-001"), (4, None, 4, 203, "HPR-EPISC-00203-001"),
        (5, 105, None, None, "HPR-CANON-00105-001"),
        (6, None, 5, None, "HPR-REG-00005-001"), (6, None, 7, None, "HPR-REG-00007-001")]


def test_canonical_records(spark, linked):
    assert _rows(linkage.canonical_pairs(spark, linked)) == [
        ("bishop", 201, "bishop", 201), ("bishop", 202, "bishop", 202), ("bishop", 203, "bishop", 203), ("bishop", 205, "bishop", 205),
        ("canon", 101, "bishop", 201), ("canon", 102, "bishop", 201), ("canon", 103, "bishop", 202),
        ("canon", 104, "canon", 104), ("canon", 105, "canon", 105), ("canon", 107, "bishop", 205),
        ("register", 1, "register", 1), ("register", 2, "bishop", 202), ("register", 3, "canon", 102),
        ("register", 4, "bishop", 203), ("register", 5, "register", 5), ("register", 6, "canon", 107), ("register", 7, "register", 7)]


def test_conflicting_and_repeated_links_are_reported(spark, linked):
    assert _rows(linkage.link_conflicts(spark, linked)) == [(102, 201, 1, 3)]
    assert linkage.repeated_roles(spark, linked).isEmpty()
