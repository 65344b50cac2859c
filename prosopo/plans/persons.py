"""Person sources: canons, bishops and the external register.

Each ``import_*`` function reads one raw source and returns its published person rows;
the other functions here are the building blocks they share (status flags, merge marks,
register numbers, the register cohort). All functions take ``(spark, data_dir)`` or
DataFrames and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean, clean_strings, strip_blank
from ..functions.dates import add_life_dates
from ..functions.identifiers import (catalogue_ppn, cited_bishop_number, fix_register_number,
                                     public_id, reduce_wikipedia)
from ..operators.keys import split_conflicts, stable_numbers
from ..sources.documents import latest_documents, monastery_documents
from ..session import materialize
from ..sources.tables import load

CANON_KIND = "CANON"
BISHOP_KIND = "EPISC"
DIOCESE_KIND = "DIOC"
REGISTER_KIND = "REG"
PRIEST_KIND = "PRIEST"
READY = 1
EDIT_DONE = "fertig"


def is_online_text(status) -> "F.Column":
    """Online when the cleaned status is exactly ``online`` (case matters); null is offline."""
    return F.coalesce(clean(status) == "online", F.lit(False))


def edit_status(ready) -> "F.Column":
    return F.when(F.col(ready) == READY, F.lit(EDIT_DONE))


# ---------------------------------------------------------------- canons

def kept_canons(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Canon rows after removing exact repeats, split into kept rows (one per id) and the
    quarantined rows of ids that still have differing rows. Both are cleaned."""
    kept, quarantined = split_conflicts(load(spark, data_dir, "canon_source"), "id_canon")
    return clean_strings(kept), clean_strings(quarantined)


def merge_marks(canons: DataFrame) -> DataFrame:
    """``(id_canon, merge_status, merged_into_id)`` over kept, cleaned canons.

    A canon is absorbed when its ``merged_into`` names another kept canon by id text
    (``"0"`` means not merged). Absorbed canons are ``parent`` with the target id; targets
    of an absorption are ``child``; ``parent`` wins; one hop only.
    """
    ids = canons.select(F.col("id_canon").alias("__target"),
                        F.col("id_canon").cast("string").alias("__target_text"))
    absorbed = (canons.filter(F.col("merged_into").isNotNull() & (F.col("merged_into") != "0"))
                .join(ids, F.col("merged_into") == F.col("__target_text"))
                .select("id_canon", F.col("__target").alias("merged_into_id")))
    targets = absorbed.select(F.col("merged_into_id").alias("id_canon")).distinct() \
        .withColumn("__is_target", F.lit(True))
    return (canons.select("id_canon")
            .join(absorbed, "id_canon", "left")
            .join(targets, "id_canon", "left")
            .select("id_canon",
                    F.when(F.col("merged_into_id").isNotNull(), F.lit("parent"))
                    .when(F.col("__is_target"), F.lit("child")).alias("merge_status"),
                    "merged_into_id"))


def canon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept canons with every cleaned source column plus status, merge and date columns."""
    canons, _ = kept_canons(spark, data_dir)
    return add_life_dates(canons.join(merge_marks(canons), "id_canon", "left")
                          .withColumns({
                              "id_public": public_id(CANON_KIND, "id_canon", 5),
                              "is_online": F.coalesce(F.col("status") == "online", F.lit(False)),
                              "edit_status": edit_status("ready"),
                          }))


IMPORT_CANON_COLUMNS = ["id_canon", "id_public", "is_online", "edit_status", "merge_status",
                        "merged_into_id", "givenname", "prefixname", "familyname", "date_birth",
                        "date_death", "num_date_birth", "num_date_death"]


def import_canons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One published person row per canon (conflicting ids quarantined)."""
    return canon_records(spark, data_dir).select(*IMPORT_CANON_COLUMNS)


def quarantined_canons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: the differing rows of canon ids that were not imported."""
    return kept_canons(spark, data_dir)[1]


def online_canons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online kept canons with their cleaned and normalised register number and cited
    bishop; only the columns linkage needs, so no merge or date work is planned."""
    canons, _ = kept_canons(spark, data_dir)
    return canons.filter(F.coalesce(F.col("status") == "online", F.lit(False))).select(
        "id_canon", public_id(CANON_KIND, "id_canon", 5).alias("id_public"), F.col("gsn_id").alias("gsn_clean"),
        fix_register_number("gsn_id").alias("gsn"),
        cited_bishop_number("bishop_public_id").try_cast("bigint").alias("cited_bishop"))


# ---------------------------------------------------------------- bishops

def bishop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    bishops = clean_strings(load(spark, data_dir, "bishop_source"))
    return add_life_dates(bishops).withColumns({
        "id_public": public_id(BISHOP_KIND, "id_bishop", 5),
        "is_online": F.coalesce(F.col("ready") == READY, F.lit(False)),
        "edit_status": edit_status("ready"),
        "gsn": fix_register_number("gsn_id"),
        "wikipedia": reduce_wikipedia("url_wikipedia"),
        "catalogue_ppn": catalogue_ppn("catalogue_entry"),
    })


IMPORT_BISHOP_COLUMNS = ["id_bishop", "id_public", "is_online", "edit_status", "givenname", "prefixname",
                         "familyname", "date_birth", "date_death", "num_date_birth", "num_date_death",
                         "gsn", "wikipedia", "catalogue_ppn"]


def import_bishops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One published person row per bishop."""
    return bishop_records(spark, data_dir).select(*IMPORT_BISHOP_COLUMNS)


def bishop_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bishop's normalised register number and online flag, without any date work."""
    return clean_strings(load(spark, data_dir, "bishop_source").select("id_bishop", "gsn_id", "ready")).select(
        "id_bishop", fix_register_number("gsn_id").alias("gsn"),
        F.coalesce(F.col("ready") == READY, F.lit(False)).alias("is_online"))


def online_bishops(spark: SparkSession, data_dir: str) -> DataFrame:
    return bishop_numbers(spark, data_dir).filter("is_online").select("id_bishop", "gsn")


# ---------------------------------------------------------------- register

def live_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register numbers not deleted, trimmed: ``(number_id, item_id, gsn)``."""
    return (load(spark, data_dir, "register_number").filter(~F.col("deleted"))
            .select("number_id", "item_id", strip_blank("gsn").alias("gsn")))


def register_online(c="item_status") -> "F.Column":
    """Register status is online ignoring case and surrounding blanks."""
    return F.coalesce(F.lower(strip_blank(c)) == "online", F.lit(False))


def chapter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutions that are cathedral chapters: the latest good document's name starts
    with ``Domstift``."""
    docs = monastery_documents(latest_documents(load(spark, data_dir, "fetched_doc"), "monastery"))
    return docs.filter(F.col("name").startswith("Domstift")).select(
        F.col("institution_id").alias("monastery_id")).distinct()


def register_cohort(spark: SparkSession, data_dir: str, cited_numbers: DataFrame | None = None,
                    issued: DataFrame | None = None) -> DataFrame:
    """Register persons to import as register canons, with stable public numbers.

    Qualifies: not deleted, online, and either holding a live office in a cathedral
    chapter or owning a live number that an online canon cites. ``cited_numbers`` gives
    these numbers as ``gsn`` where the caller has them already. ``issued``, ``(person_id,
    public_number)``, holds every number that earlier loads gave out: its persons keep theirs,
    and no other person gets one of them.
    """
    if cited_numbers is None:
        cited_numbers = online_canons(spark, data_dir).select(F.col("gsn_clean").alias("gsn"))
    persons = load(spark, data_dir, "register_person")
    floor = persons.agg(F.max("published_number")).first()[0] or 0
    if issued is not None:
        floor = max(floor, issued.agg(F.max("public_number")).first()[0] or 0)
        persons = persons.join(issued, "person_id", "left").withColumn(
            "published_number", F.coalesce("public_number", "published_number")).drop("public_number")
    live = persons.filter(~F.col("deleted") & register_online())
    offices = load(spark, data_dir, "register_office").filter(~F.col("deleted"))
    in_chapter = offices.join(chapter_ids(spark, data_dir), "monastery_id", "left_semi").select("person_id")
    cited = (live_numbers(spark, data_dir)
             .join(cited_numbers, "gsn", "left_semi")
             .select("item_id"))
    by_number = live.join(cited, "item_id", "left_semi").select("person_id")
    chosen = live.join(in_chapter.unionByName(by_number), "person_id", "left_semi")
    return stable_numbers(chosen.select("person_id", "item_id", "published_number"),
                          "person_id", "published_number", floor=floor) \
        .select("person_id", "item_id", "public_number", "is_new")


def cohort_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: published numbers whose persons are no longer in the cohort."""
    persons = load(spark, data_dir, "register_person").filter(F.col("published_number").isNotNull())
    return persons.join(register_cohort(spark, data_dir), "person_id", "left_anti").select(
        "person_id", "published_number")


def register_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned register persons with numeric life dates."""
    return add_life_dates(clean_strings(load(spark, data_dir, "register_person")))


# ---------------------------------------------------------------- cleaning, validity, status

CLEAN_CANON_COLUMNS = ["id_canon", "givenname", "prefixname", "familyname", "status", "merged_into",
                       "gsn_id", "religious_order"]


def clean_canon_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canon source row with its text columns cleaned; repeats kept."""
    return clean_strings(load(spark, data_dir, "canon_source")).select(*CLEAN_CANON_COLUMNS)


def _validity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load(spark, data_dir, "register_person")
    named = clean("givenname").isNotNull() | clean("familyname").isNotNull()
    reason = (F.when(F.col("deleted"), F.lit("deleted"))
              .when(~register_online(), F.lit("not online"))
              .when(~named, F.lit("no name")))
    return p.withColumn("__reason", reason)


def keep_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register persons that are not deleted, online and named; columns unchanged."""
    return _validity(spark, data_dir).filter(F.col("__reason").isNull()).select(
        "person_id", "item_id", "givenname", "familyname", "item_status")


def keep_valid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: ``(reason, n)``, the number of register persons dropped for each reason
    (the first failing test names the reason)."""
    return (_validity(spark, data_dir).filter(F.col("__reason").isNotNull())
            .groupBy(F.col("__reason").alias("reason")).agg(F.count(F.lit(1)).alias("n")))


def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online and edit flags of every canon and bishop source row (repeats kept)."""
    canons = load(spark, data_dir, "canon_source").select(
        F.lit("canon").alias("person_kind"), F.col("id_canon").alias("person_id"),
        F.coalesce(strip_blank("status") == "online", F.lit(False)).alias("is_online"),
        edit_status("ready").alias("edit_status"))
    bishops = load(spark, data_dir, "bishop_source").select(
        F.lit("bishop").alias("person_kind"), F.col("id_bishop").alias("person_id"),
        F.coalesce(F.col("ready") == READY, F.lit(False)).alias("is_online"),
        edit_status("ready").alias("edit_status"))
    return canons.unionByName(bishops)


# ---------------------------------------------------------------- merges and references

def mark_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge marks of every kept canon."""
    return merge_marks(kept_canons(spark, data_dir)[0])


def item_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """One citation per canon with a source, plus a copy on the merge target of every
    record whose status is ``merged``; identical rows once."""
    canons, _ = kept_canons(spark, data_dir)
    marks = merge_marks(canons)
    cited = canons.filter(F.col("source_ref").isNotNull()).select(
        "id_canon", "status", F.col("source_ref").alias("reference_id"), F.col("source_page").alias("page"),
        F.col("source_entry_id").alias("id_in_reference"))
    own = cited.select("id_canon", "reference_id", "page", "id_in_reference", F.lit(False).alias("copied"))
    copies = (cited.filter(F.col("status") == "merged")
              .join(marks.filter(F.col("merged_into_id").isNotNull()), "id_canon")
              .select(F.col("merged_into_id").alias("id_canon"), "reference_id", "page", "id_in_reference",
                      F.lit(True).alias("copied")))
    return own.unionByName(copies).distinct()


def resolve_merge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final surviving record of each canon by pointer doubling over merge edges.

    Each round replaces a canon's pointer by its pointer's pointer, so a chain of length L
    resolves in about log2(L) rounds of one join each. In every round some chain ends, so
    once as many pointers move as before, all of them lie on or lead into a cycle.
    """

    marks = merge_marks(kept_canons(spark, data_dir)[0])
    state = marks.select("id_canon", F.col("merged_into_id").alias("ptr"),
                         F.when(F.col("merged_into_id").isNotNull(), 1).otherwise(0).alias("hops"))
    moving = -1
    while True:
        nxt = state.select(F.col("id_canon").alias("__p"), F.col("ptr").alias("__pp"), F.col("hops").alias("__ph"))
        moved = materialize(
            state.join(nxt, F.col("ptr") == F.col("__p"), "left").select(
                "id_canon", F.coalesce("__pp", "ptr").alias("ptr"), F.col("__pp").isNotNull().alias("moved"),
                (F.col("hops") + F.coalesce("__ph", F.lit(0))).cast("bigint").alias("hops")))
        state, before, moving = moved.drop("moved"), moving, moved.filter("moved").count()
        if moving in (0, before):
            break
    tail = state.select(F.col("id_canon").alias("__id"), F.col("ptr").alias("__next"))
    x = state.join(tail, F.col("ptr") == F.col("__id"), "left")
    # Resolved: no pointer (a root itself) or pointing at a root.
    resolved = F.col("ptr").isNull() | (F.col("__id").isNotNull() & F.col("__next").isNull())
    return x.select(
        "id_canon",
        F.when(F.col("ptr").isNull(), F.col("id_canon")).when(resolved, F.col("ptr")).alias("final_id"),
        F.when(resolved, F.col("hops")).cast("int").alias("hops"),
        (~resolved).alias("in_cycle"))


# Unicode white space as one bracket expression, for SQL engines whose \s is ASCII only.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# What keep_valid returns, stated over the raw table.
KEEP_VALID_SQL = f"""
SELECT person_id, item_id, givenname, familyname, item_status
FROM register_person
WHERE NOT deleted
  AND lower(regexp_replace(item_status, '^{WS}+|{WS}+$', '', 'g')) = 'online'
  AND (nullif(regexp_replace(regexp_replace(givenname, '^{WS}+|{WS}+$', '', 'g'), '^-+|-+$', '', 'g'), '') IS NOT NULL
    OR nullif(regexp_replace(regexp_replace(familyname, '^{WS}+|{WS}+$', '', 'g'), '^-+|-+$', '', 'g'), '') IS NOT NULL)
"""

# What derive_status returns, stated over the raw tables.
DERIVE_STATUS_SQL = f"""
SELECT 'canon' AS person_kind, id_canon AS person_id,
       coalesce(regexp_replace(status, '^{WS}+|{WS}+$', '', 'g') = 'online', false) AS is_online,
       CASE WHEN ready = 1 THEN 'fertig' END AS edit_status
FROM canon_source
UNION ALL
SELECT 'bishop', id_bishop, coalesce(ready = 1, false), CASE WHEN ready = 1 THEN 'fertig' END
FROM bishop_source
"""
