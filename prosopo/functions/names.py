"""Name parts and searchable name forms.

A person is found under every combination of a given-name form and a family-name form:
the name and each listed variant, a several-word given name also by its first word, with
and without the name prefix (``von``, ``de``). The forms are built as arrays and crossed
with two ``explode`` calls, so the whole expansion stays inside one narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import col_of


def name_part(c) -> Column:
    """Drop a label up to the first ``:`` (``Taufname: Karl``), trim; empty or ``NULL`` is null."""
    s = F.regexp_replace(col_of(c), r"^[^:]*:", "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return F.when((s == "") | (s == "NULL"), F.lit(None).cast("string")).otherwise(s)


def _part_sql(x: str) -> str:
    """SQL form of :func:`name_part` for use inside higher-order functions."""
    t = f"regexp_replace(regexp_replace({x}, '^[^:]*:', ''), '(?U)^\\\\s+|\\\\s+$', '')"
    return f"nullif(nullif({t}, ''), 'NULL')"


def _variants(c, sep: str) -> Column:
    """The variant list split on ``sep``; an absent or blank list gives no variants."""
    return (F.when(F.regexp_replace(c, r"(?U)\s", "") != "", F.split(c, sep))
            .otherwise(F.array().cast("array<string>")))


def forms_frame(df: DataFrame, kind_col: str, id_col: str, given: str, given_var: str | None,
                prefix: str, family: str, family_var: str | None, keep: list[str] | None = None) -> DataFrame:
    """One row per (record, given form, family form) with the prefix that applies."""
    keep = keep or []
    gv = F.col(given_var) if given_var else F.lit(None).cast("string")
    fv = F.col(family_var) if family_var else F.lit(None).cast("string")
    g_raw = F.concat(F.array(F.col(given)), _variants(gv, ","))
    f_raw = F.concat(F.array(F.col(family)), _variants(fv, "[,;]"))
    base = df.select(
        F.col(kind_col).alias("person_kind"), F.col(id_col).alias("person_id"), *keep,
        name_part(F.col(prefix)).alias("__prefix"),
        g_raw.alias("__g"),
        f_raw.alias("__f"),
    )
    base = base.select(
        "person_kind", "person_id", *keep, "__prefix",
        F.expr(f"flatten(transform(transform(__g, x -> {_part_sql('x')}), "
               "x -> CASE WHEN x RLIKE ' ' THEN array(x, split(x, ' +')[0]) ELSE array(x) END))").alias("__g"),
        F.expr(f"transform(__f, x -> {_part_sql('x')})").alias("__f"),
    )
    out = (base.select("*", F.explode("__g").alias("gn"))
           .select("*", F.explode("__f").alias("fn")))
    return out.drop("__g", "__f")


def name_forms(df: DataFrame, kind_col: str, id_col: str, given: str, given_var: str | None,
               prefix: str, family: str, family_var: str | None, keep: list[str] | None = None) -> DataFrame:
    """``(person_kind, person_id, *keep, gn_fn, gn_prefix_fn, ...)`` for every name form;
    repeats kept."""
    keep = keep or []
    x = forms_frame(df, kind_col, id_col, given, given_var, prefix, family, family_var, keep)
    p = F.col("__prefix")
    fn = F.col("fn")
    gn = F.col("gn")
    p_eff = F.when(fn.isNotNull() & p.isNotNull() & fn.contains(F.concat(p, F.lit(" "))),
                   F.lit(None).cast("string")).otherwise(p)
    return x.select(
        "person_kind", "person_id", *keep,
        F.when(gn.isNull() & fn.isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat_ws(" ", gn, fn)).alias("gn_fn"),
        F.concat(gn, F.lit(" "), p_eff, F.lit(" "), fn).alias("gn_prefix_fn"),
        gn.alias("given_form"), p_eff.alias("prefix_form"), fn.alias("family_form"),
    )
