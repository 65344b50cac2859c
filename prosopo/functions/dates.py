"""Fuzzy German date phrases as column expressions.

Editors write dates such as ``um 1480``, ``2. Hälfte des 15. Jhs.`` or ``vor 3. Mai 1300``.
``add_year_bounds`` turns such text into the earliest and latest possible year plus the number of
the rule that decided; ``add_sort_key`` turns it into one chronological key,
``year * 1000 + qualifier``.

Both are ordered lists of regular-expression rules where the first match wins. They are
plain column expressions, so they run inside the scan stage with no shuffle and no Python,
however many rows or distinct phrases there are. One expression tries all rules, and what the
rule found means is looked up in short lists. A condition per rule would make so much code that
the JVM doesn't compile it, which takes several times as long.
"""

from __future__ import annotations

import re
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import col_of

# What the phrases are made of. A phrase below is plain text; ``_phrase`` makes its pattern.
_CENTURY = r"([1-9]\d?)\. J(?:ahr)?h"
_YEAR = r"([1-9]\d{2,})"
_MONTHS = ("Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August", "September", "Oktober", "November", "Dezember",
           "Jan.", "Feb.", "Mrz.", "Apr.", "Jun.", "Jul.", "Aug.", "Sep.", "Okt.", "Nov.", "Dez.")
_BEFORE = ("vor", "bis", "spätestens", "spät.", "v.")
_AFTER = ("nach", "frühestens", "seit", "ab")
_ABOUT = ("circa", "ca.", "wahrscheinlich", "wohl", "etwa", "evtl.")
_TAKEN_UP = ("erwählt", "belegt")  # said of the office that begins in the year
_NEUTER = ("erstes", "zweites", "drittes", "viertes")
_FEMININE = ("erste", "zweite")

NOT_FOUND_KEY = 9000900
UNKNOWN_KEY = NOT_FOUND_KEY
MAX_SORT_YEAR = 3000

# Characters stripped from both ends before parsing: the death cross and the plain space.
_STRIP = r"^[† ]+|[† ]+$"
_PARENS = r"\((.+)\)"


class Rule(NamedTuple):
    """A phrase, and the year bounds it means: its first number times ``unit`` plus ``first``, and its last one times ``unit`` plus ``last``."""

    number: int
    pattern: str
    unit: int
    first: int
    last: int


def _any_of(words: tuple[str, ...] | list[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def _phrase(words: tuple[str, ...] | list[str], number: str, between: str = "") -> str:
    """Any of the words, then the number, whatever the case. ``between`` may stand before the number."""
    return f"(?iu){_any_of(words)}{between} +{number}"


def _of_century(*words: str) -> str:
    return _phrase(words, _CENTURY, "(?: +des)?")


def _ordinals(n: int, names: tuple[str, ...], noun: str) -> list[str]:
    """``1. Viertel`` and ``erstes Viertel``, for the n-th of the names."""
    return [f"{n}. {noun}", f"{names[n - 1]} {noun}"]


_DAY_AND_MONTH = rf"(?: [1-9]\d?\.)?(?: {_any_of(_MONTHS)})?"
_TWO_CENTURIES = rf"(?iu)([1-9]\d?)\.(?:/| oder ){_CENTURY}"
_BETWEEN = f"zwischen {_YEAR} und {_YEAR}"
_LEADING_CENTURY = f"^ *{_CENTURY}"
_LEADING = f"^(?:{_any_of(_TAKEN_UP)} )?"


def _within(number: int, pattern: str, first: int, last: int) -> Rule:
    """Years ``first`` to ``last`` of the century named."""
    return Rule(number, pattern, 100, first - 100, last - 100)


def _around(number: int, pattern: str, earlier: int, later: int) -> Rule:
    return Rule(number, pattern, 1, -earlier, later)


def _bound_rules(corrected: bool = False) -> list[Rule]:
    """The ordered year-bound rules. ``corrected`` splits a century into equal thirds
    for ``Anfang``/``Beginn``, ``Mitte`` and ``Ende`` instead of the historical formula."""
    parts = {"Anfang": (1, 33), "Beginn": (34, 66), "Mitte": (67, 100), "Ende": (100, 132)}
    if corrected:
        parts = {"Anfang": (1, 33), "Beginn": (1, 33), "Mitte": (34, 66), "Ende": (67, 100)}
    return [
        Rule(1, _TWO_CENTURIES, 100, -99, -1),
        *[_within(2, _of_century(*_ordinals(q, _NEUTER, "Viertel")), 25 * q - 24, 25 * q) for q in (1, 2, 3, 4)],
        *[_within(3, _of_century(word), *years) for word, years in parts.items()],
        *[_within(4, _of_century(*_ordinals(h, _FEMININE, "Hälfte")), 50 * h - 49, 50 * h) for h in (1, 2)],
        _around(5, _BETWEEN, 0, 0),
        _within(6, _phrase(["frühes"], _CENTURY), 1, 20),
        _within(7, _phrase(["spätes"], _CENTURY), 81, 100),
        _around(8, _phrase(_BEFORE, _YEAR, _DAY_AND_MONTH), 50, 0),
        _around(9, _phrase(_AFTER, _YEAR), 0, 50),
        _around(10, _phrase(["um"], _YEAR), 5, 5),
        _around(11, _phrase(_ABOUT, _YEAR), 5, 5),
        _within(12, _LEADING_CENTURY, 1, 100),
        _around(13, _LEADING + _YEAR, 0, 0),
    ]


FALLBACK_RULE = 15
FALLBACK_PATTERN = r"([1-9]\d{2,3})"
PAREN_RULE = 14


def _ngroups(pattern: str) -> int:
    return re.compile(pattern.replace("(?iu)", "")).groups


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _STRIP, "")


def _grouped(pattern: str) -> str:
    """The pattern as a part of a larger one."""
    return f"(?iu:{pattern[5:]})" if pattern.startswith("(?iu)") else f"(?:{pattern})"


def _any_rule(rules) -> str:
    return "|".join(_grouped(r.pattern) for r in rules)


def _settled(s: Column, any_rule: str) -> Column:
    return s.isNull() | ~s.contains("(") | ~s.rlike(_PARENS) | s.rlike(any_rule) | s.isin("", "?")


def _needed(pattern: str) -> str:
    """What every text with the pattern holds: a century, a year after a space or any year."""
    if _CENTURY in pattern:
        return r"\. [Jj]"
    return r" [1-9]\d\d" if f" {_YEAR}" in pattern or f" +{_YEAR}" in pattern else r"[1-9]\d"


def _first_match(df: DataFrame, text: str, patterns: list[str], unknown: tuple[str, ...], out: str) -> DataFrame:
    """Adds ``out``, the 1-based position of the first pattern found in ``text``, else 0, and
    ``<out>_first`` and ``<out>_last``, the first and last number in what it found.

    All patterns stand in one, each looking ahead from the beginning of the text, so that their order decides.
    The text is replaced by the numbers of all patterns, of which only those of the pattern found are filled:
    how many commas lead tells which pattern that is. Patterns in a row that need the same are skipped together
    where the text lacks it."""
    ahead = []
    for needed, alike in groupby(patterns, _needed):
        tried = "|".join(f"(?={'' if p.startswith('^') else '(?s:.*?)'}{_grouped(p)})" for p in alike)
        ahead.append(f"(?=(?s:.*?){needed})(?:{tried})")
    owners = [k for k, p in enumerate(patterns, start=1) for _ in range(_ngroups(p))]
    s, numbers, filled = F.col(text), f"{out}_n", f"{out}_f"
    found = F.regexp_replace(s, f"^(?:{'|'.join(ahead)}|)(?s:.*)", "".join(f"${n}," for n in range(1, len(owners) + 1)))
    df = df.withColumn(numbers, F.when(~s.isin(*unknown), found))
    df = df.withColumn(filled, F.ltrim(numbers, F.lit(",")))
    # Casting an empty text costs far more than casting a null.
    first, second = [F.nullif(part, F.lit("")) for part in (
        F.substring_index(filled, ",", 1), F.substring_index(F.substring_index(filled, ",", 2), ",", -1))]
    position = F.get(F.lit(owners), F.length(numbers) - F.length(filled))
    return df.withColumns({out: F.coalesce(position, F.lit(0)), f"{out}_first": first.try_cast("bigint"),
                           f"{out}_last": F.coalesce(second, first).try_cast("bigint")}).drop(numbers, filled)


def _of_rule(values: list, position: Column) -> Column:
    """The value for the rule at a 1-based position, null for 0."""
    return F.get(F.lit([None, *values]), position)


def _without_parentheses(s: Column, any_rule: str) -> Column:
    """Drop the outer parentheses for as long as no rule matches; at most as often as there are any."""
    opened = F.length(s) - F.length(F.replace(s, F.lit("("), F.lit("")))
    return F.when(_settled(s, any_rule), s).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(opened, F.lit(1))), s,
        lambda text, _: F.when(_settled(text, any_rule), text).otherwise(_strip(F.regexp_replace(text, _PARENS, "$1")))))


def add_year_bounds(df: DataFrame, src, prefix: str, corrected: bool = False) -> DataFrame:
    """Adds ``<prefix>_lower``, ``<prefix>_upper`` and ``<prefix>_rule`` (int) for a free-text
    date column: null, empty and ``?`` give nulls; ``rule`` is the number of the rule that
    matched, 15 for the bare-number fallback, null when nothing matched.

    The text is stripped and, where nothing else matches, freed of its parentheses (rule 14).
    """
    rules = _bound_rules(corrected)
    text, stripped, idx = f"__{prefix}_t", f"__{prefix}_s", f"__{prefix}_i"
    df = df.withColumn(stripped, _strip(col_of(src)))
    df = df.withColumn(text, _without_parentheses(F.col(stripped), _any_rule(rules))).drop(stripped)
    rules.append(_around(FALLBACK_RULE, FALLBACK_PATTERN, 0, 0))
    df = _first_match(df, text, [r.pattern for r in rules], ("", "?"), idx).drop(text)
    i, unit = F.col(idx), _of_rule([r.unit for r in rules], F.col(idx))
    return df.withColumns({
        f"{prefix}_lower": (F.col(f"{idx}_first") * unit + _of_rule([r.first for r in rules], i)).try_cast("int"),
        f"{prefix}_upper": (F.col(f"{idx}_last") * unit + _of_rule([r.last for r in rules], i)).try_cast("int"),
        f"{prefix}_rule": _of_rule([r.number for r in rules], i)}).drop(idx, f"{idx}_first", f"{idx}_last")


def _sort_rules() -> list[tuple[str, int, str]]:
    """``(pattern, qualifier, meaning)`` in order; the phrase's numbers mean a ``year``, a ``century`` or a ``range`` of years."""
    between = [(_BETWEEN, 150)]
    centuries = [
        (_TWO_CENTURIES, 850),
        *[(_of_century(*_ordinals(n, _NEUTER, "Viertel")), q) for n, q in enumerate((530, 560, 580, 595), 1)],
        *[(_of_century(word), q) for word, q in (("Anfang", 500), ("Beginn", 500), ("Mitte", 570), ("Ende", 594))],
        *[(_of_century(*_ordinals(n, _NEUTER, "Drittel")), q) for n, q in enumerate((500, 570, 594), 1)],
        *[(_of_century(*_ordinals(n, _FEMININE, "Hälfte")), q) for n, q in enumerate((550, 590), 1)],
        (f"wohl im {_CENTURY}", 810),
        (_phrase(["frühes"], _CENTURY), 555),
        (_phrase(["spätes"], _CENTURY), 593),
        (_LEADING_CENTURY, 800),
    ]
    years = [
        (_phrase(["kurz vor"], _YEAR, _DAY_AND_MONTH), 105),
        (_phrase(_BEFORE, _YEAR, _DAY_AND_MONTH), 100),
        (_phrase(["um"], _YEAR), 210),
        (_phrase(_ABOUT, _YEAR), 200),
        (_phrase(["erstmals erwähnt"], _YEAR), 110),
        (_phrase(["kurz nach", "bald nach"], _YEAR), 303),
        (f"Anfang der {_YEAR}er Jahre", 305),
        (_phrase(_AFTER, _YEAR), 309),
        (f"{_YEAR}er Jahre", 310),
        (_LEADING + _YEAR, 150),
        (_LEADING + r"([1-9]\d+)", 150),
    ]
    meanings = {"range": between, "century": centuries, "year": years}
    return [(pattern, qualifier, meaning) for meaning, rules in meanings.items() for pattern, qualifier in rules]


def add_sort_key(df: DataFrame, src, out: str) -> DataFrame:
    """Adds ``out``, the chronological key ``year * 1000 + qualifier`` (int) of a free-text
    date column; 9000900 when unknown."""
    rules = _sort_rules()
    text, idx, year = f"__{out}_t", f"__{out}_i", f"__{out}_y"
    df = _first_match(df.withColumn(text, _strip(col_of(src))), text, [p for p, _, _ in rules], ("", "?", "unbekannt"), idx).drop(text)
    i, first, last = F.col(idx), F.col(f"{idx}_first"), F.col(f"{idx}_last")
    meaning = _of_rule([m for _, _, m in rules], i)
    df = df.withColumn(year, F.when(meaning == "range", F.floor((first + last) / 2)).when(meaning == "century", (first - 1) * 100).otherwise(first))
    y = F.col(year)
    key = F.when(y.isNull() | (y > MAX_SORT_YEAR), F.lit(NOT_FOUND_KEY)).otherwise(y * 1000 + _of_rule([q for _, q, _ in rules], i))
    return df.withColumn(out, key.cast("int")).drop(year, idx, f"{idx}_first", f"{idx}_last")


def period_key(begin_key: Column, end_key: Column, mode: str = "fallback") -> Column:
    """One key for a period: ``fallback`` takes the begin key unless it is unknown,
    ``earliest`` the smaller of both."""
    if mode == "fallback":
        return F.when(begin_key == NOT_FOUND_KEY, end_key).otherwise(begin_key)
    if mode == "earliest":
        return F.least(begin_key, end_key)
    raise ValueError(f"unknown mode {mode!r}")


def add_life_dates(df: DataFrame, birth: str = "date_birth", death: str = "date_death") -> DataFrame:
    """Adds ``num_date_birth`` (lower year of the birth text), ``num_date_death`` (upper year
    of the death text) and ``birth_upper`` (upper year of the birth text)."""
    df = add_year_bounds(add_year_bounds(df, birth, "__birth"), death, "__death")
    return df.withColumns({"num_date_birth": F.col("__birth_lower"), "num_date_death": F.col("__death_upper"),
                           "birth_upper": F.col("__birth_upper")}).drop(
        "__birth_lower", "__birth_upper", "__birth_rule", "__death_lower", "__death_upper", "__death_rule")
