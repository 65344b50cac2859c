"""Careers over time: how long each person held a role, who sat in a chapter, who followed whom.

Offices are reduced to years before anything is compared. A person, a chapter or a diocese with
very many offices then leaves at most as many rows as there are years, or is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import positions_within
from ..session import materialize
from .entities import entity_members
from .institutions import chapters
from .linkage import BISHOP, CANON, REGISTER, canonical_pairs, link_entities
from .offices import person_offices, source_office_records, with_years
from .persons import import_bishops

BISHOP_ROLE = "Bischof"


def unbroken_series(spans: DataFrame, group: list[str]) -> DataFrame:
    """Spans of years that overlap, directly or through others, as one row each: ``(*group,
    first, last, n_offices)``.

    ``spans`` has ``first`` and ``last``, both null or neither. Spans without years form one
    row per group. Those that begin in the same year overlap, so they are combined first.
    """
    starts = spans.groupBy(*group, "first").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("n"))
    by_year = Window.partitionBy(*group).orderBy(F.col("first").asc_nulls_first())
    reached = F.max("last").over(by_year.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("first").isNull() | reached.isNull() | (F.col("first") > reached)
    return (starts.withColumn("__begins", begins.cast("int")).withColumn("__series", F.sum("__begins").over(by_year))
            .groupBy(*group, "__series").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                             F.sum("n").alias("n_offices"))
            .drop("__series"))


def entity_office_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years each linked entity spent in each role, one row per unbroken series of offices.

    Offices without any year form one more row per entity and role, with null years."""
    members = materialize(entity_members(link_entities(spark, data_dir)))
    offices = members.join(with_years(person_offices(spark, data_dir, wanted=members.select("person_kind", "person_id"))), ["person_kind", "person_id"])
    return unbroken_series(offices, ["name_kind", "name_id", "role"])


def chapter_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices held in cathedral chapters, with the years they ran and ``(who_kind, who_id)``:
    the record that represents the holder, so that someone known to two sources is one person."""
    wanted = materialize(chapters(spark, data_dir).select(F.col("institution_id").alias("monastery_id")).distinct())
    return with_canonical_person(spark, data_dir, with_years(person_offices(spark, data_dir, (CANON, REGISTER), wanted)))


def with_canonical_person(spark: SparkSession, data_dir: str, offices: DataFrame) -> DataFrame:
    """Adds ``who_kind`` and ``who_id``: the canonical record of the office's person, else the person's own."""
    pairs = materialize(canonical_pairs(spark, data_dir))
    return offices.join(pairs, ["person_kind", "person_id"], "left").withColumns({
        "who_kind": F.coalesce("canon_kind", "person_kind"), "who_id": F.coalesce("canon_person_id", "person_id")})


def _decade(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("int")


def chapter_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people held an office in each chapter in every decade, and how many
    of them for the first time."""
    offices = chapter_offices(spark, data_dir).filter(F.col("first").isNotNull())
    person = ["institution_id", "who_kind", "who_id"]
    decades = (offices.select(*person, _decade(F.col("first")).alias("d0"), _decade(F.col("last")).alias("d1")).distinct()
               .select(*person, F.explode(F.sequence("d0", "d1", F.lit(10))).alias("decade"))
               .groupBy(*person).agg(F.collect_set("decade").alias("decades")))
    return (decades.select("institution_id", F.array_min("decades").alias("first"), F.explode("decades").alias("decade"))
            .groupBy("institution_id", "decade")
            .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if(F.col("decade") == F.col("first")).alias("n_new")))


def bishop_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bishops of every diocese in order of office, with the bishop before and the years between.

    ``gap_years`` is negative where two terms overlap."""
    terms = source_office_records(spark, data_dir, BISHOP).filter(
        F.col("diocese_id").isNotNull() & (F.col("role") == BISHOP_ROLE)).select(
        "diocese_id", "date_sort_key", "office_id", "person_id", "num_date_begin", "num_date_end")
    order = materialize(positions_within(terms, "diocese_id", ["date_sort_key", "office_id"]))
    before = order.select("diocese_id", (F.col("position") + 1).alias("position"), F.col("person_id").alias("previous_person_id"),
                          F.col("num_date_end").alias("__until"))
    names = import_bishops(spark, data_dir).select(F.col("id_bishop").alias("person_id"), "givenname", "familyname")
    return order.join(before, ["diocese_id", "position"], "left").join(names, "person_id").select(
        "diocese_id", F.col("position").cast("int").alias("position"), "office_id", "person_id", "givenname", "familyname",
        "num_date_begin", "num_date_end", "previous_person_id", (F.col("num_date_begin") - F.col("__until")).alias("gap_years"))


def career_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people took up one role before another, for any two roles, and the median years between.

    A person takes up a role in the earliest year of their offices in it. Roles taken up in the same
    year have no order."""
    offices = with_canonical_person(spark, data_dir, with_years(person_offices(spark, data_dir)).filter(
        F.col("role").isNotNull() & F.col("first").isNotNull()))
    taken_up = materialize(offices.groupBy("who_kind", "who_id", "role").agg(F.min("first").alias("year")))
    later = taken_up.select("who_kind", "who_id", F.col("role").alias("to_role"), F.col("year").alias("to_year"))
    years = F.col("to_year") - F.col("year")
    return (taken_up.withColumnRenamed("role", "from_role").join(later, ["who_kind", "who_id"]).filter(years > 0)
            .groupBy("from_role", "to_role").agg(F.count(F.lit(1)).alias("n_persons"), F.median(years).alias("median_years")))


def shared_canons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people held offices in both of two chapters, and how many of them in both at once."""
    person = ["who_kind", "who_id"]
    seats = materialize(unbroken_series(chapter_offices(spark, data_dir), ["institution_id", *person]))
    a = seats.select(*person, F.col("institution_id").alias("chapter_a"), "first", "last")
    b = seats.select(*person, F.col("institution_id").alias("chapter_b"), F.col("first").alias("b_first"), F.col("last").alias("b_last"))
    at_once = F.coalesce((F.col("first") <= F.col("b_last")) & (F.col("b_first") <= F.col("last")), F.lit(False))
    return (a.join(b, person).filter("chapter_a < chapter_b").groupBy("chapter_a", "chapter_b", *person).agg(F.bool_or(at_once).alias("met"))
            .groupBy("chapter_a", "chapter_b").agg(F.count(F.lit(1)).alias("n_persons"), F.count_if("met").alias("n_at_once")))
