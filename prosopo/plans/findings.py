"""What editors have to look at: rows that imports and linking could not place or had to set aside,
and persons whose dates contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_strings
from ..functions.dates import add_life_dates
from ..functions.identifiers import cited_bishop_number
from ..operators.keys import split_conflicts
from ..session import materialize
from ..sources.tables import load
from .linkage import BISHOP, CANON, REGISTER, link_entities
from .offices import lookup_dioceses, offices_without_person, person_offices
from .persons import import_bishops, import_canons
from .places import labels_of_unknown_places


def _findings(rows: DataFrame, kind: str, subject: str, n: str | Column = "n", source: str | None = None) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), (F.col(source) if source else F.lit(None)).cast("string").alias("source"),
                       F.col(subject).cast("string").alias("subject"), (F.col(n) if isinstance(n, str) else n).cast("bigint").alias("n"))


def review_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finding: ``(kind, source, subject, n)``.

    ``conflicting_canon``: an id that several differing canon rows share; n counts the rows.
    ``unknown_person``: an office whose person is missing from its source.
    ``unknown_diocese``: a diocese name without a diocese; n counts its offices.
    ``unknown_place``: a place with labels that the gazetteer lacks; n counts the labels.
    ``unknown_bishop``: a canon citing a bishop who can't be found.
    ``lost_merge``: a canon merged into one that isn't there.
    ``shared_record``: a record that the linking gives to several persons; n counts them.
    """
    kept, conflicting = split_conflicts(load(spark, data_dir, "canon_source"), "id_canon")
    canons = materialize(clean_strings(kept).select("id_canon", "merged_into", "bishop_public_id"))
    one, count = F.lit(1), F.count(F.lit(1)).alias("n")
    bishops = load(spark, data_dir, "bishop_source").select(F.col("id_bishop").alias("cited"))
    citing = canons.filter(F.col("bishop_public_id").isNotNull()).withColumn(
        "cited", cited_bishop_number("bishop_public_id").try_cast("bigint"))
    merged = canons.filter(F.col("merged_into") != "0")
    targets = canons.select(F.col("id_canon").cast("string").alias("merged_into"))
    shared = (link_entities(spark, data_dir).groupBy("role_kind", "role_id")
              .agg(F.count_distinct("name_kind", "name_id").alias("n")).filter("n > 1"))
    return reduce(DataFrame.unionByName, [
        _findings(conflicting.groupBy("id_canon").agg(count), "conflicting_canon", "id_canon"),
        _findings(offices_without_person(spark, data_dir), "unknown_person", "office_id", one, "source"),
        _findings(lookup_dioceses(spark, data_dir).filter(F.col("diocese_id").isNull()), "unknown_diocese", "diocese_name"),
        _findings(labels_of_unknown_places(spark, data_dir).groupBy("geonames_id").agg(count), "unknown_place", "geonames_id"),
        _findings(citing.join(bishops, "cited", "left_anti"), "unknown_bishop", "id_canon", one),
        _findings(merged.join(targets, "merged_into", "left_anti"), "lost_merge", "id_canon", one),
        _findings(shared, "shared_record", "role_id", source="role_kind")])


def date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and offices whose years cannot all be true: ``(finding, person_kind, person_id, office_id, years)``.

    ``death_before_birth`` is about the person alone. An office can be ``office_reversed`` (it ends before it
    begins), ``office_before_birth`` and ``office_after_death``. ``years`` says by how much; a missing or equal
    year is no conflict."""
    members = add_life_dates(clean_strings(load(spark, data_dir, "register_person").filter(~F.col("deleted"))))
    parts = [(CANON, "id_canon", import_canons(spark, data_dir)), (BISHOP, "id_bishop", import_bishops(spark, data_dir)),
             (REGISTER, "person_id", members)]
    people = materialize(reduce(DataFrame.unionByName, [
        rows.select(F.lit(kind).alias("person_kind"), F.col(key).alias("person_id"), F.col("num_date_birth").alias("birth"),
                    F.col("num_date_death").alias("death")) for kind, key, rows in parts]))
    person = ["person_kind", "person_id"]
    begin, end = F.col("num_date_begin"), F.col("num_date_end")
    tests = {"office_reversed": begin - end, "office_before_birth": F.col("birth") - end, "office_after_death": begin - F.col("death")}
    found = F.array(*[F.struct(F.lit(name).alias("finding"), years.alias("years")) for name, years in tests.items()])
    offices = person_offices(spark, data_dir).join(people, person).select(*person, "office_id", F.inline(found))
    lives = people.select(*person, F.lit(None).cast("bigint").alias("office_id"), F.lit("death_before_birth").alias("finding"),
                          (F.col("birth") - F.col("death")).alias("years"))
    return offices.unionByName(lives).filter("years > 0").select("finding", *person, "office_id", "years")
