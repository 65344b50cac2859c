"""Text cleaning, name forms and identifier reduction on small rows with odd values."""

from pyspark.sql import functions as F

from prosopo.functions.cleaning import clean_strings
from prosopo.functions.identifiers import cited_bishop_number, fix_register_number, public_id, reduce_wikipedia
from prosopo.functions.names import name_forms
from prosopo.functions.points import wkt_point


def test_clean_strings(spark):
    rows = [("- a",), (" -a- ",), ("--",), (" x ",), ("a b",), ("\tKarl ",), ("",), (None,)]
    df = spark.createDataFrame([(i, t, i) for i, (t,) in enumerate(rows)], "i int, t string, n int")
    got = {r["i"]: (r["t"], r["n"]) for r in clean_strings(df).collect()}
    assert [got[i][0] for i in range(len(rows))] == [" a", "a", None, "x", "a b", "Karl", None, None]
    assert all(got[i][1] == i for i in range(len(rows)))


def test_identifiers(spark):
    df = spark.createDataFrame([
        ("https://de.encyclopedia.example/wiki/A_Bhttps://de.encyclopedia.example/wiki/A_B#", "x PPN=123",
         " 000-01488-00", "siehe HPR-EPISC-700052-001", 3650),
        ("#https://de.encyclopedia.example/wiki/C#", None, "000-01488-001", "00123 ", 123456),
        (None, None, None, "HPR-EPISC-?", 7),
    ], "w string, c string, g string, b string, n long")
    got = df.select(reduce_wikipedia("w").alias("w"), fix_register_number("g").alias("g"),
                    cited_bishop_number("b").alias("b"), public_id("CANON", "n", 5).alias("p")).collect()
    assert [r["w"] for r in got] == ["A_B", "C", None]
    assert [r["g"] for r in got] == ["000-01488-001", "000-01488-001", None]
    assert [r["b"] for r in got] == ["700052", "00123", None]
    assert [r["p"] for r in got] == ["HPR-CANON-03650-001", "HPR-CANON-123456-001", "HPR-CANON-00007-001"]


def test_wkt_points(spark):
    df = spark.createDataFrame([("Point (5.1 52.2)",), ("POINT(-3 40)",), ("point ( 4 5",), ("5 52",), ("",)],
                               "t string")
    got = [(r["p"]["longitude"], r["p"]["latitude"], r["p"]["valid"]) for r in df.select(wkt_point("t").alias("p")).collect()]
    assert got == [(5.1, 52.2, True), (-3.0, 40.0, True), (None, None, False), (None, None, False), (None, None, False)]


def test_name_forms(spark):
    # Made-up person names for the test.
    df = spark.createDataFrame([
        ("canon", 1, "Karl Heinrich", "Carl,Taufname: Karolus", "von", "von Bergen", "Berg; Berger"),
        ("canon", 2, None, None, "de", "Wit", None),
        ("canon", 3, "Jan", " ", None, None, ""),
    ], "k string, i long, g string, gv string, p string, f string, fv string")
    out = name_forms(df, "k", "i", "g", "gv", "p", "f", "fv")
    got = sorted((r["person_id"], r["gn_fn"], r["gn_prefix_fn"]) for r in out.collect())
    one = [x for x in got if x[0] == 1]
    # Given forms: "Karl Heinrich", "Karl", "Carl", "Karolus"; family forms: "von Bergen", "Berg", "Berger".
    assert len(one) == 12
    assert (1, "Karl von Bergen", None) in one
    assert (1, "Karolus Berger", "Karolus von Berger") in one
    assert [x for x in got if x[0] == 2] == [(2, "Wit", None)]
    assert [x for x in got if x[0] == 3] == [(3, "Jan", None)]
