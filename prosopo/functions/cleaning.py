"""Text cleaning as column expressions.

Hand-edited sources carry padding, tabs, no-break spaces, dashes used as "empty" and
empty strings. ``clean`` normalises one text column; ``clean_strings`` applies it to
every string column of a frame in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space (tabs and no-break spaces included) at either end.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_EDGE_DASH = r"^-+|-+$"
_UNCLEAN = "(?U)^[\\s-]|[\\s-]$|\u00a0"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim white space, then trim dashes, empty to null, no-break space to space.

    There is deliberately no second trim: ``'- a'`` becomes ``' a'``. One look finds the texts
    that need any of this, which few do.
    """
    c = col_of(c)
    x = F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), _EDGE_DASH, "")
    return F.nullif(F.when(c.rlike(_UNCLEAN), F.regexp_replace(x, "\u00a0", " ")).otherwise(c), F.lit(""))


def strip_blank(c) -> Column:
    """Trim Unicode white space at both ends; an empty result becomes null."""
    x = F.regexp_replace(col_of(c), _EDGE_SPACE, "")
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean every string column (or the listed ones); other columns pass unchanged."""
    wanted = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted):
            out.append(clean(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def upper_first(c) -> Column:
    """Upper-case the first character only and keep the rest."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def casefold(c) -> Column:
    """Text for comparison without regard to case; ``ß`` equals ``ss``."""
    return F.replace(F.lower(col_of(c)), F.lit("ß"), F.lit("ss"))
