"""Jobs over linked entities: eras, sort keys and the office lookup.

All of them start from the link table (one row per entity member) and join member records
and offices by ``(kind, id)``; aggregates are grouped by the entity, so a prolific person is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import add_year_bounds
from ..session import materialize
from .institutions import chapters
from .linkage import BISHOP, CANON, REGISTER, canonical_pairs, link_entities
from .offices import person_offices
from .persons import canon_records, register_records
from .spans import fill_span

ALL_CHAPTERS = "all"


def entity_members(links: DataFrame) -> DataFrame:
    """``(name_kind, name_id, person_kind, person_id)``: the distinct records of every entity, over all steps."""
    return links.select("name_kind", "name_id", F.col("role_kind").alias("person_kind"),
                        F.col("role_id").alias("person_id")).distinct()


def entity_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Era of every entity over its canon and register records: overall (``'all'``) and
    per cathedral chapter."""
    members = materialize(entity_members(link_entities(spark, data_dir)))
    return eras_of(spark, data_dir, members, person_offices(spark, data_dir, (CANON, REGISTER), members.select("person_kind", "person_id")))


def eras_of(spark: SparkSession, data_dir: str, members: DataFrame, all_offices: DataFrame) -> DataFrame:
    """:func:`entity_eras` of entities and offices that the caller has already computed."""
    links = members.filter(F.col("person_kind").isin(CANON, REGISTER))
    canons = add_year_bounds(add_year_bounds(canon_records(spark, data_dir), "date_first_attested", "__fa"),
                             "date_last_attested", "__la").select(
        F.lit(CANON).alias("person_kind"), F.col("id_canon").alias("person_id"), "num_date_birth", "num_date_death",
        F.col("__fa_lower").alias("att_start"), F.col("__la_upper").alias("att_end"))
    regs = register_records(spark, data_dir).select(
        F.lit(REGISTER).alias("person_kind"), "person_id", "num_date_birth", "num_date_death",
        F.lit(None).cast("int").alias("att_start"), F.lit(None).cast("int").alias("att_end"))
    records = canons.unionByName(regs)
    entity = ["name_kind", "name_id"]
    life = links.join(records, ["person_kind", "person_id"]).groupBy(*entity).agg(
        F.min("num_date_birth").alias("birth"), F.max("num_date_death").alias("death"),
        F.min("att_start").alias("att_start"), F.max("att_end").alias("att_end"))
    offices = links.join(all_offices, ["person_kind", "person_id"])
    span = offices.groupBy(*entity).agg(F.min("num_date_begin").alias("o_start"), F.max("num_date_end").alias("o_end"))
    groups = links.select(*entity).distinct()
    x = groups.join(life, entity, "left").join(span, entity, "left")
    start = F.coalesce(F.col("birth"), F.least("att_start", "o_start"))
    end = F.coalesce(F.col("death"), F.greatest("att_end", "o_end"))
    s, e = fill_span(start, end)
    overall = x.select(*entity, F.lit(ALL_CHAPTERS).alias("chapter"), s.alias("era_start"), e.alias("era_end"))
    per = (offices.join(chapters(spark, data_dir), "institution_id")
           .groupBy(*entity, "chapter").agg(F.min("num_date_begin").alias("s"), F.max("num_date_end").alias("e")))
    s2, e2 = fill_span(F.col("s"), F.col("e"))
    return overall.unionByName(per.select(*entity, "chapter", s2.alias("era_start"), e2.alias("era_end")))


def entity_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, from its priority-one record: smallest chapter name and date key."""
    links = materialize(link_entities(spark, data_dir))
    groups = links.select("name_kind", "name_id", "step").distinct()
    first = links.filter(F.col("prio_role") == 1).select(
        "name_kind", "name_id", "step", F.col("role_kind").alias("person_kind"), F.col("role_id").alias("person_id"))
    offices = person_offices(spark, data_dir, wanted=first.select("person_kind", "person_id")).join(chapters(spark, data_dir), "institution_id", "left")
    keys = (first.join(offices, ["person_kind", "person_id"])
            .groupBy("name_kind", "name_id", "step")
            .agg(F.min("chapter").alias("chapter_key"), F.min("date_sort_key").alias("date_key")))
    return groups.join(keys, ["name_kind", "name_id", "step"], "left").select(
        "name_kind", "name_id", F.col("step").cast("int").alias("step"), "chapter_key",
        F.col("date_key").cast("int").alias("date_key"))


def office_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canon and register offices keyed by the canonical record of their person, with the
    chapter name, plus a row with the normalised role name where it differs."""
    source = F.when(F.col("person_kind") == CANON, "office_source").otherwise("register_office")
    pairs = materialize(canonical_pairs(spark, data_dir))
    o = person_offices(spark, data_dir, (CANON, REGISTER), pairs.select("person_kind", "person_id")).withColumn("source", source)
    x = (o.join(pairs, ["person_kind", "person_id"])
         .join(chapters(spark, data_dir), "institution_id", "left"))
    columns = ["canon_kind", "canon_person_id", "source", "office_id", "role_name", "chapter"]
    repaired = x.filter(F.col("role").isNotNull() & ~F.col("role").eqNullSafe(F.col("role_name")))
    return x.select(*columns).unionByName(repaired.withColumn("role_name", F.col("role")).select(*columns))
