"""Identifier texts as column expressions.

Editors paste identifiers as URLs, with padding, doubled between ``#`` marks, embedded in
sentences or with a digit cut off. These helpers reduce them to bare values so that they
can be compared and joined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import col_of, strip_blank

# Prefix of German encyclopedia article URLs; the article title follows it.
WIKIPEDIA_PREFIX = "https://de.encyclopedia.example/wiki/"
# Register numbers look like 000-01488-001.
REGISTER_NUMBER = r"^[0-9]{3}-[0-9]{5}-[0-9]{3}$"
# A bishop's public id as cited by canons: HPR-EPISC-<number>-001.
BISHOP_PUBLIC_ID = r"HPR-EPISC-([0-9]+)-001"
# Placeholder editors type for "to be completed".
PLACEHOLDER = "ergaenzen"


def public_id(kind: str, id_col, width: int = 5, prefix: str = "HPR", suffix: str = "-001") -> Column:
    """``<prefix>-<kind>-<id zero-padded to width>-001``; longer ids are never cut."""
    s = col_of(id_col).cast("string")
    padded = F.lpad(s, F.greatest(F.lit(width), F.length(s)), "0")
    return F.concat(F.lit(f"{prefix}-{kind}-"), padded, F.lit(suffix))


def reduce_wikipedia(c) -> Column:
    """Repair a pasted article URL and keep the article title.

    A URL pasted twice keeps its second copy (the text from a later ``http`` on, searched
    from the fifth character), ``#`` marks are trimmed and the encyclopedia prefix dropped.
    """
    s = col_of(c)
    pos = F.locate("http", s, 5)
    s = F.when(pos > 0, s.substr(pos, F.length(s))).otherwise(s)
    s = F.regexp_replace(s, r"^#+|#+$", "")
    return F.regexp_replace(s, "^" + WIKIPEDIA_PREFIX.replace(".", r"\."), "")


def catalogue_ppn(c) -> Column:
    """The text after ``PPN=`` in a catalogue URL, else null."""
    s = col_of(c)
    return F.when(s.contains("PPN="), F.regexp_extract(s, r"PPN=(.*)$", 1))


def fix_register_number(c) -> Column:
    """Trimmed register number with a final ``-00`` completed to ``-001``."""
    return F.regexp_replace(strip_blank(c), r"-00$", "-001")


def is_register_number(c) -> Column:
    return F.coalesce(col_of(c).rlike(REGISTER_NUMBER), F.lit(False))


def cited_bishop_number(c) -> Column:
    """Number of the bishop cited in free text: the number inside ``HPR-EPISC-<n>-001``,
    else the whole trimmed text when it is all digits, else null (as text)."""
    s = strip_blank(c)
    inner = F.regexp_extract(s, BISHOP_PUBLIC_ID, 1)
    return (F.when(s.rlike(BISHOP_PUBLIC_ID), inner)
            .when(s.rlike(r"^[0-9]+$"), s))


def last_path_segment(c) -> Column:
    """A value starting with ``http`` reduced to its last path segment; others unchanged."""
    s = col_of(c)
    return F.when(s.startswith("http"), F.substring_index(s, "/", -1)).otherwise(s)


def gazetteer_number(c) -> Column:
    """The GeoNames number of a ``gn:<n>`` link, else null."""
    s = col_of(c)
    return F.when(s.startswith("gn:"), F.regexp_extract(s, r"^gn:\s*([0-9]+)", 1).try_cast("bigint"))
