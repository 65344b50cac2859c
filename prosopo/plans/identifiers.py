"""Identifier upkeep: public ids, stable register numbers, the current-number map,
normalised external identifiers and the long identifier and property tables.

Every job is a projection, an aggregation or a join over whole tables; the only value that
reaches the driver is the largest number ever issued, one scalar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean, strip_blank
from ..functions.identifiers import (PLACEHOLDER, catalogue_ppn, cited_bishop_number, fix_register_number,
                                     is_register_number, last_path_segment, public_id, reduce_wikipedia)
from ..operators.keys import stable_numbers
from ..sources.tables import load
from .persons import (WS, BISHOP_KIND, CANON_KIND, DIOCESE_KIND, bishop_records, canon_records, kept_canons,
                      live_numbers, online_bishops)

# ---------------------------------------------------------------- public ids


def public_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public id of every distinct canon, bishop and diocese id."""
    parts = [
        ("canon_source", "id_canon", CANON_KIND, 5),
        ("bishop_source", "id_bishop", BISHOP_KIND, 5),
        ("diocese_source", "diocese_id", DIOCESE_KIND, 3),
    ]
    out = None
    for table, col, kind, width in parts:
        ids = load(spark, data_dir, table).select(F.col(col).alias("id")).distinct()
        x = ids.select(F.lit(kind).alias("kind"), "id", public_id(kind, "id", width).alias("id_public"))
        out = x if out is None else out.unionByName(x)
    return out


# ---------------------------------------------------------------- register numbers


def assign_stable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published numbers kept, new persons numbered above the largest number ever issued."""
    persons = load(spark, data_dir, "register_person")
    floor = persons.agg(F.max("published_number")).first()[0] or 0
    return stable_numbers(persons.filter(~F.col("deleted")).select("person_id", "published_number"),
                          "person_id", "published_number", floor=floor) \
        .select("person_id", "public_number", "is_new")


def vanished_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: published numbers of deleted persons."""
    return (load(spark, data_dir, "register_person")
            .filter(F.col("deleted") & F.col("published_number").isNotNull())
            .select("person_id", "published_number"))


def current_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(item_id, gsn)``: the number on each item's lowest-``number_id`` live row."""
    return live_numbers(spark, data_dir).groupBy("item_id").agg(F.min(F.struct("number_id", "gsn")).alias("c")) \
        .select("item_id", "c.gsn")


def current_number_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live number with the number on its item's lowest-``number_id`` live row."""
    live = live_numbers(spark, data_dir)
    current = current_numbers(spark, data_dir).withColumnRenamed("gsn", "current_gsn")
    return live.join(current, "item_id").select(
        "number_id", "item_id", "gsn", "current_gsn",
        F.coalesce(F.col("gsn") == F.col("current_gsn"), F.lit(False)).alias("is_current"))


def _cited_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return canon_records(spark, data_dir).filter(F.col("gsn_id").isNotNull()) \
        .select("id_canon", F.col("gsn_id").alias("gsn_old"))


def refresh_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canon register numbers swapped for their items' current numbers; unknown numbers
    give no row (see :func:`unknown_canon_numbers`)."""
    m = current_number_map(spark, data_dir).groupBy(F.col("gsn").alias("gsn_old")) \
        .agg(F.min("current_gsn").alias("gsn_new"))
    return _cited_numbers(spark, data_dir).join(m, "gsn_old").select(
        "id_canon", "gsn_old", "gsn_new", (F.col("gsn_old") != F.col("gsn_new")).alias("changed"))


def unknown_canon_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: canons whose register number is not a live number."""
    live = live_numbers(spark, data_dir).select(F.col("gsn").alias("gsn_old"))
    return _cited_numbers(spark, data_dir).join(live, "gsn_old", "left_anti")


def inherit_register_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canons without a number take the number of the online bishop they cite."""
    canons = canon_records(spark, data_dir).select(
        "id_canon", F.col("gsn_id").alias("own"),
        cited_bishop_number("bishop_public_id").try_cast("bigint").alias("id_bishop"))
    bishops = online_bishops(spark, data_dir).select("id_bishop", F.col("gsn").alias("inherited_gsn"))
    x = canons.join(bishops, "id_bishop", "left")
    return x.select(
        "id_canon", F.coalesce("own", "inherited_gsn").alias("gsn"),
        (F.col("own").isNull() & F.col("inherited_gsn").isNotNull()).alias("inherited"),
    ).filter(F.col("gsn").isNotNull())


# ---------------------------------------------------------------- normalised identifiers


def _identifier_rows(df: DataFrame, kind: str, id_col: str, specs: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    """One row per ``(id_kind, raw, value, ok)`` spec with a non-null raw value."""
    rows = F.array(*[F.struct(F.lit(k).alias("id_kind"), raw.alias("raw"), val.alias("value"), ok.alias("ok"))
                     for k, raw, val, ok in specs])
    return df.select(F.lit(kind).alias("person_kind"), F.col(id_col).alias("person_id"),
                     F.inline(rows)).filter(F.col("raw").isNotNull())


def _generic(c: str) -> tuple[Column, Column]:
    v = last_path_segment(strip_blank(c))
    return v, v.isNotNull()


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier texts of every bishop and canon row reduced to bare values, with ``ok``."""
    def gsn(c):
        v = fix_register_number(c)
        return v, F.coalesce(is_register_number(v), F.lit(False))

    def wiki(c):
        v = reduce_wikipedia(F.col(c))
        return v, v.isNotNull()

    def ppn(c):
        v = catalogue_ppn(F.col(c))
        return v, v.isNotNull()

    def bishop_cite(c):
        v = cited_bishop_number(c)
        return v, v.isNotNull()

    def spec(name, col, fn):
        v, ok = fn(col)
        return (name, F.col(col), v, F.coalesce(ok, F.lit(False)))

    bishops = load(spark, data_dir, "bishop_source")
    canons = load(spark, data_dir, "canon_source")
    b = _identifier_rows(bishops, "bishop", "id_bishop", [
        spec("gnd_id", "gnd_id", _generic), spec("viaf_id", "viaf_id", _generic),
        spec("wikidata_id", "wikidata_id", _generic), spec("url_wikipedia", "url_wikipedia", wiki),
        spec("gsn_id", "gsn_id", gsn), spec("catalogue_entry", "catalogue_entry", ppn)])
    c = _identifier_rows(canons, "canon", "id_canon", [
        spec("gnd_id", "gnd_id", _generic), spec("viaf_id", "viaf_id", _generic),
        spec("wikidata_id", "wikidata_id", _generic), spec("url_wikipedia", "url_wikipedia", wiki),
        spec("gsn_id", "gsn_id", gsn), spec("bishop_public_id", "bishop_public_id", bishop_cite)])
    return b.unionByName(c)


# Authority numbers of the external identifier columns.
AUTHORITIES = {"gnd_id": 1, "wikidata_id": 2, "url_wikipedia": 3, "viaf_id": 4, "gsn_id": 200}


def authority_rows(df: DataFrame, kind: str, id_col: str, columns: tuple[str, ...] = tuple(AUTHORITIES)) -> DataFrame:
    """``(person_kind, person_id, authority_id, value)`` of one cleaned source."""
    cols = []
    for name, authority in ((c, AUTHORITIES[c]) for c in columns):
        v = F.col(name)
        v = F.when(v == PLACEHOLDER, F.lit(None).cast("string")).otherwise(v)
        v = reduce_wikipedia(v) if name == "url_wikipedia" else last_path_segment(v)
        cols.append(F.struct(F.lit(authority).alias("authority_id"), v.alias("value")))
    return (df.select(F.lit(kind).alias("person_kind"), F.col(id_col).alias("person_id"), F.inline(F.array(*cols)))
            .filter(F.col("value").isNotNull()))


def unpivot_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long identifier rows of every imported bishop and canon."""
    return authority_rows(canon_records(spark, data_dir), "canon", "id_canon").unionByName(
        authority_rows(bishop_records(spark, data_dir), "bishop", "id_bishop"))


# Property names and their type numbers.
PROPERTIES = {"academic_title": 1, "comment_name": 2, "comment_person": 3, "editor_note": 4}


def unpivot_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long property rows of every imported canon; long text kept whole."""
    return property_rows(kept_canons(spark, data_dir)[0])


def property_rows(canons: DataFrame) -> DataFrame:
    """One row per filled property of each canon."""
    props = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value"),
                               F.lit(t).alias("property_type_id")) for n, t in PROPERTIES.items()])
    return canons.select("id_canon", F.inline(props)).filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- comparisons and updates


def compare_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register numbers cited by the sources against live numbers: both, only cited, only live."""
    cited = (load(spark, data_dir, "canon_source").select(clean("gsn_id").alias("gsn"))
             .unionByName(load(spark, data_dir, "bishop_source").select(clean("gsn_id").alias("gsn")))
             .filter(F.col("gsn").isNotNull()).distinct().withColumn("__c", F.lit(True)))
    live = live_numbers(spark, data_dir).select("gsn").filter(F.col("gsn").isNotNull()).distinct() \
        .withColumn("__l", F.lit(True))
    x = cited.join(live, "gsn", "full")
    return x.select("gsn", F.when(F.col("__c") & F.col("__l"), "both").when(F.col("__c"), "cited_only")
                    .otherwise("live_only").alias("side"))


def _canon_register_pairs(spark: SparkSession, data_dir: str, canons: DataFrame) -> DataFrame:
    """``(id_canon, person_id)`` for canons whose cleaned number is a live register number."""
    numbers = live_numbers(spark, data_dir).select(F.col("gsn").alias("gsn_id"), "item_id")
    persons = load(spark, data_dir, "register_person").select("person_id", "item_id")
    return canons.join(numbers, "gsn_id").join(persons, "item_id").select("id_canon", "person_id")


def update_by_key(spark: SparkSession, data_dir: str, skip_nulls: bool = True) -> DataFrame:
    """Register persons' ``gnd_id`` and ``viaf_id`` overwritten from linked online canons."""
    canons = canon_records(spark, data_dir).filter("is_online").select("id_canon", "gsn_id", "gnd_id", "viaf_id")
    pairs = _canon_register_pairs(spark, data_dir, canons.select("id_canon", "gsn_id"))
    changes = (pairs.join(canons.select("id_canon", "gnd_id", "viaf_id"), "id_canon")
               .groupBy("person_id")
               .agg(F.min(F.struct("id_canon", "gnd_id", "viaf_id")).alias("c"))
               .select("person_id", F.col("c.gnd_id").alias("__gnd"), F.col("c.viaf_id").alias("__viaf"),
                       F.lit(True).alias("__matched")))
    target = load(spark, data_dir, "register_person").select("person_id", "gnd_id", "viaf_id")
    x = target.join(changes, "person_id", "left")

    def new(old: str, chg: str) -> Column:
        if skip_nulls:
            return F.coalesce(F.col(chg), F.col(old))
        return F.when(F.col("__matched"), F.col(chg)).otherwise(F.col(old))

    x = x.select("person_id", "gnd_id", "viaf_id", new("gnd_id", "__gnd").alias("__g"),
                 new("viaf_id", "__viaf").alias("__v"))
    changed = ~F.col("__g").eqNullSafe(F.col("gnd_id")) | ~F.col("__v").eqNullSafe(F.col("viaf_id"))
    return x.select("person_id", F.col("__g").alias("gnd_id"), F.col("__v").alias("viaf_id"), changed.alias("updated"))


DIFF_COLUMNS = ["givenname", "familyname", "prefixname", "date_birth", "date_death"]


def diff_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canon and linked register person pairs that disagree on a name part or life date."""
    from ..functions.cleaning import clean_strings

    canons = canon_records(spark, data_dir).select("id_canon", "gsn_id", *[F.col(c).alias(f"c_{c}") for c in DIFF_COLUMNS])
    pairs = _canon_register_pairs(spark, data_dir, canons.select("id_canon", "gsn_id"))
    reg = clean_strings(load(spark, data_dir, "register_person").select("person_id", *DIFF_COLUMNS)).select(
        "person_id", *[F.col(c).alias(f"r_{c}") for c in DIFF_COLUMNS])
    x = pairs.join(canons, "id_canon").join(reg, "person_id")
    flags = {f"diff_{c}": F.coalesce(F.col(f"c_{c}") != F.col(f"r_{c}"), F.lit(False)) for c in DIFF_COLUMNS}
    out = x.select("id_canon", "person_id", *[v.alias(k) for k, v in flags.items()])
    any_flag = None
    for k in flags:
        any_flag = F.col(k) if any_flag is None else any_flag | F.col(k)
    return out.filter(any_flag)


def preferred_references(spark: SparkSession, data_dir: str, keep_others: bool = False) -> DataFrame:
    """Distinct live register citations that mark a biography (``<b>`` in the pages);
    with ``keep_others``, items without one keep all their distinct live citations."""
    live = (load(spark, data_dir, "register_citation")
            .filter(~F.col("deleted") & (F.lower("item_status") == "online"))
            .select("item_id", "book_id", "pages", "id_in_book").distinct())
    bio = live.filter(F.col("pages").contains("<b>"))
    if not keep_others:
        return bio
    return bio.unionByName(live.join(bio.select("item_id"), "item_id", "left_anti"))


# What current_number_map returns, stated over the raw table.
CURRENT_NUMBER_MAP_SQL = f"""
WITH live AS (
  SELECT number_id, item_id, nullif(regexp_replace(gsn, '^{WS}+|{WS}+$', '', 'g'), '') AS gsn
  FROM register_number WHERE NOT deleted),
cur AS (SELECT item_id, arg_min(gsn, number_id) AS current_gsn FROM live GROUP BY item_id)
SELECT number_id, item_id, gsn, current_gsn, coalesce(gsn = current_gsn, false) AS is_current
FROM live JOIN cur USING (item_id)
"""

# What assign_stable_numbers returns, stated over the raw table.
ASSIGN_STABLE_NUMBERS_SQL = """
WITH top AS (SELECT coalesce(max(published_number), 0) AS m FROM register_person)
SELECT person_id, published_number AS public_number, false AS is_new
FROM register_person WHERE NOT deleted AND published_number IS NOT NULL
UNION ALL
SELECT person_id, (SELECT m FROM top) + row_number() OVER (ORDER BY person_id), true
FROM register_person WHERE NOT deleted AND published_number IS NULL
"""

# What public_ids returns, stated over the raw tables.
PUBLIC_IDS_SQL = """
WITH ids AS (
  SELECT DISTINCT 'CANON' AS kind, id_canon AS id, 5 AS w FROM canon_source
  UNION ALL SELECT DISTINCT 'EPISC', id_bishop, 5 FROM bishop_source
  UNION ALL SELECT DISTINCT 'DIOC', diocese_id, 3 FROM diocese_source)
SELECT kind, id, 'HPR-' || kind || '-' ||
       CASE WHEN length(CAST(id AS VARCHAR)) >= w THEN CAST(id AS VARCHAR) ELSE lpad(CAST(id AS VARCHAR), w, '0') END
       || '-001' AS id_public
FROM ids
"""

# What preferred_references returns (without keep_others), stated over the raw table.
PREFERRED_REFERENCES_SQL = """
SELECT DISTINCT item_id, book_id, pages, id_in_book
FROM register_citation
WHERE NOT deleted AND lower(item_status) = 'online' AND pages LIKE '%<b>%'
"""
