"""Cleaning and date rules look at a text only as far as it can matter, with the same results."""

import re

from pyspark.sql import functions as F

from prosopo.functions.cleaning import clean
from prosopo.functions.dates import _bound_rules, _first_match, _sort_rules, add_sort_key, add_year_bounds
from prosopo.plans.offices import add_office_sort_key, role_clean

TEXTS = ["1472", "vor 3. Mai 1300", "VOR 1300", "um 1480", "2. Hälfte des 15. Jhs.", "2. hälfte des 15. jhs.", "14./15. Jahrhundert", "12", "99 v",
         "frühes 9. Jh.", "erwählt 1401", "zwischen 1294 und 1297", "(1300)", "1500er Jahre", "Anfang der 1500er Jahre", "wohl im 9. Jh", "x1450", "", "?", None,
         "um 1480", "bis 12", "kurz vor 1473", "Jh. 1300"]


def test_first_match_is_that_of_trying_every_pattern(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for patterns in ([r.pattern for r in _bound_rules()], [p for p, _, _ in _sort_rules()]):
        every = F.when(F.col("text").isNull() | F.col("text").isin("", "?"), 0)
        for k, pattern in enumerate(patterns, start=1):
            every = every.when(F.col("text").rlike(pattern), k)
        rows = _first_match(df, "text", patterns, ("", "?"), "found").withColumn("every", every.otherwise(0)).collect()
        assert [r.found for r in rows] == [r.every for r in rows]
        assert len({r.found for r in rows}) > 6


def test_numbers_are_those_of_the_first_match(spark):
    df = spark.createDataFrame([(t,) for t in [*TEXTS, "um 99999999999999999999", "zwischen 1294 und 99999999999999999999"]], "text string")
    for patterns in ([r.pattern for r in _bound_rules()], [p for p, _, _ in _sort_rules()]):
        for row in _first_match(df, "text", patterns, ("", "?"), "found").collect():
            if not row.found:
                assert (row.found_first, row.found_last) == (None, None)
                continue
            numbers = [int(n) for n in re.search(patterns[row.found - 1], row.text).groups()]
            first, last = numbers[0], numbers[-1]
            assert row.found_first == (first if first < 2**63 else None)
            assert row.found_last == (last if last < 2**63 else None)


def test_one_expression_tries_all_date_rules(spark):
    df = spark.createDataFrame([("um 1480",)], "text string")
    for dated in (add_year_bounds(df, "text", "y"), add_sort_key(df, "text", "k")):
        plan = dated._jdf.queryExecution().optimizedPlan().toString()
        assert sum(plan.count(name) for name in ("regexp_replace(", "regexp_extract(", "RLIKE")) < 15


def test_cleaning_by_hand(spark):
    texts = ["a", " a", "a ", "-a-", "- a", "a b", " ", "--", "", None, "a-\n", "a\n", "a -", "- -", "a\nb", "a "]

    def by_hand(t):
        t = re.sub(r"^-+|-+\Z", "", (t or "").strip())
        return t.replace(" ", " ") or None

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", clean("text").alias("got")).collect()
    assert [r.got for r in rows] == [by_hand(r.text) for r in rows]


def test_a_role_name_is_cleaned_once(spark):
    df = spark.createDataFrame([("Dom-Herr",), ("† domkapitular",), (" dekan ",), (None,)], "role string")
    found = df.select(role_clean("role").alias("r"))
    assert [r.r for r in found.collect()] == ["Domherr", "Domherr", "Dekan", None]
    assert found._jdf.queryExecution().analyzed().toString().count("^-+|-+$") <= 4


def test_the_end_gives_the_sort_key_only_where_the_begin_is_unknown(spark):
    df = spark.createDataFrame([("1480", "1490"), (None, "um 1490"), ("unbekannt", "1490"), ("1480", None), ("?", "")], "date_begin string, date_end string")
    assert [r.date_sort_key for r in add_office_sort_key(df).collect()] == [1480150, 1490210, 1490150, 1480150, 9000900]
