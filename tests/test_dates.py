"""Golden values of the fuzzy-date rules: year bounds and chronological sort keys."""

import pytest

from prosopo.functions.dates import add_sort_key, add_year_bounds

BOUNDS = [
    ("15. Jh.", 1401, 1500, 12),
    ("15./16. Jh.", 1401, 1599, 1),
    ("15. oder 16. Jahrhundert", 1401, 1599, 1),
    ("erstes Viertel des 14. Jhs.", 1301, 1325, 2),
    ("4. Viertel 15. Jh.", 1476, 1500, 2),
    ("Anfang 16. Jh.", 1501, 1533, 3),
    ("Beginn 16. Jh.", 1534, 1566, 3),
    ("Mitte 16. Jh.", 1567, 1600, 3),
    ("Ende 12. Jh.", 1200, 1232, 3),
    ("1. Hälfte des 16. Jhs.", 1501, 1550, 4),
    ("2. HÄLFTE des 15. Jhs.", 1451, 1500, 4),
    ("zwischen 1401 und 1410", 1401, 1410, 5),
    ("Zwischen 1401 und 1410", 1401, 1401, 15),
    ("frühes 15. Jh.", 1401, 1420, 6),
    ("spätes 15. Jh.", 1481, 1500, 7),
    ("vor 1450", 1400, 1450, 8),
    ("vor 3. Mai 1300", 1250, 1300, 8),
    ("nach 1450", 1450, 1500, 9),
    ("um 1480", 1475, 1485, 10),
    ("ca. 1480", 1475, 1485, 11),
    ("1480", 1480, 1480, 13),
    ("erwählt 1480", 1480, 1480, 13),
    ("† 1480 ", 1480, 1480, 13),
    ("(vor) 1464", 1414, 1464, 8),
    ("s. Bemerkung 1510", 1510, 1510, 15),
    ("1. Drittel 15. Jh.", None, None, None),
    ("wohl im 16. Jahrhundert", None, None, None),
    ("unbekannt", None, None, None),
    ("?", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]

SORT_KEYS = [
    ("kurz vor 1200", 1200105),
    ("vor 1200", 1200100),
    ("15. Jh.", 1400800),
    ("zwischen 1401 und 1410", 1405150),
    ("15./16. Jh.", 1400850),
    ("1. Drittel 15. Jh.", 1400500),
    ("2. Drittel 15. Jh.", 1400570),
    ("wohl im 16. Jahrhundert", 1500810),
    ("Beginn 15. Jh.", 1400500),
    ("Ende 15. Jh.", 1400594),
    ("um 1480", 1480210),
    ("ca. 1480", 1480200),
    ("1480", 1480150),
    ("50", 50150),
    ("1480er Jahre", 1480310),
    ("Anfang der 1480er Jahre", 1480305),
    ("nach 1450", 1450309),
    ("kurz nach 1450", 1450303),
    ("erstmals erwähnt 1333", 1333110),
    ("unbekannt", 9000900),
    ("?", 9000900),
    ("(vor) 1464", 9000900),
    ("vor 3500", 9000900),
    (None, 9000900),
]


def test_year_bounds(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(BOUNDS)], "i int, t string")
    got = {r["i"]: (r["y_lower"], r["y_upper"], r["y_rule"]) for r in add_year_bounds(df, "t", "y").collect()}
    for i, (text, lo, hi, rule) in enumerate(BOUNDS):
        assert got[i] == (lo, hi, rule), text


def test_corrected_thirds(spark):
    df = spark.createDataFrame([("Beginn 16. Jh.",), ("Ende 16. Jh.",)], "t string")
    got = [(r["y_lower"], r["y_upper"]) for r in add_year_bounds(df, "t", "y", corrected=True).collect()]
    assert sorted(got) == [(1501, 1533), (1567, 1600)]


def test_sort_keys(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SORT_KEYS)], "i int, t string")
    got = {r["i"]: r["k"] for r in add_sort_key(df, "t", "k").collect()}
    for i, (text, key) in enumerate(SORT_KEYS):
        assert got[i] == key, text


@pytest.mark.parametrize(("text", "expected"), [
    ("((1480))", (1480, 1480, 13)), ("((((((vor) 1480)))))", (1430, 1480, 8)), ("(((", (None, None, None)), ("(um (1480)", (1480, 1480, 15))])
def test_nested_parentheses(spark, text, expected):
    r = add_year_bounds(spark.createDataFrame([(text,)], "t string"), "t", "y").first()
    assert (r["y_lower"], r["y_upper"], r["y_rule"]) == expected
