"""Suggested links: canons and register persons without a shared number who may be one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .linkage import CANON, REGISTER, link_entities
from .names import all_source_records, forms_of
from .offices import lookup_dioceses, person_offices, with_years

CANONS_LEFT, MEMBERS_LEFT = 5, 6  # cascade steps of records that nothing links


def suggest_person_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a canon and a register person, both unlinked, with a full name in common and
    offices at the same institution or in the same diocese at the same time.

    Candidates must agree on name form, place and decade at once, so neither a busy chapter nor
    a common name alone brings records together; only candidates have their offices compared.
    ``n_names`` counts the shared forms, ``n_offices`` the pairs of offices that meet.
    """
    person = ["person_kind", "person_id"]
    alone = materialize(link_entities(spark, data_dir).filter(F.col("step").isin(CANONS_LEFT, MEMBERS_LEFT)).select(
        F.col("role_kind").alias("person_kind"), F.col("role_id").alias("person_id")).distinct())
    names = materialize(forms_of(all_source_records(spark, data_dir).join(alone, person, "left_semi")).filter(
        F.col("given_form").isNotNull() & F.col("family_form").isNotNull()).select(*person, F.col("gn_fn").alias("name")).distinct())
    dioceses = lookup_dioceses(spark, data_dir).select("diocese_name", "diocese_id")
    # Offices alike in place and years count as one row with their number.
    offices = materialize(
        with_years(person_offices(spark, data_dir, (CANON, REGISTER), alone)).filter(F.col("first").isNotNull())
        .join(dioceses, "diocese_name", "left")
        .filter(F.coalesce("institution_id", "diocese_id").isNotNull())
        .groupBy(*person, "institution_id", "diocese_id", "first", "last").agg(F.count(F.lit(1)).alias("n")))

    places = F.array(F.struct(F.lit("institution").alias("place_kind"), F.col("institution_id").alias("place")),
                     F.struct(F.lit("diocese").alias("place_kind"), F.col("diocese_id").alias("place")))
    seen = (offices.select(*person, F.explode(F.expr("sequence(first div 10, last div 10)")).alias("decade"), F.inline(places))
            .filter(F.col("place").isNotNull()).distinct())
    keys = seen.join(names, person)

    def side(rows: DataFrame, kind: str, prefix: str) -> DataFrame:
        return reduce(lambda df, c: df.withColumnRenamed(c, prefix + c), ["person_id", "institution_id", "diocese_id", "first", "last", "n"],
                      rows.filter(F.col("person_kind") == kind).drop("person_kind"))

    pairs = materialize(side(keys, CANON, "c_").join(side(keys, REGISTER, "r_"), ["name", "place_kind", "place", "decade"])
                        .select("c_person_id", "r_person_id").distinct())
    shared = (pairs.join(side(names, CANON, "c_"), "c_person_id").join(side(names, REGISTER, "r_"), ["r_person_id", "name"])
              .groupBy("c_person_id", "r_person_id").agg(F.count(F.lit(1)).alias("n_names")))
    same_institution = F.coalesce(F.col("c_institution_id") == F.col("r_institution_id"), F.lit(False))
    same_diocese = F.coalesce(F.col("c_diocese_id") == F.col("r_diocese_id"), F.lit(False))
    met = (pairs.join(side(offices, CANON, "c_"), "c_person_id").join(side(offices, REGISTER, "r_"), "r_person_id")
           .filter((same_institution | same_diocese) & (F.col("c_first") <= F.col("r_last")) & (F.col("r_first") <= F.col("c_last")))
           .groupBy("c_person_id", "r_person_id")
           .agg(F.sum(F.col("c_n") * F.col("r_n")).alias("n_offices"), F.bool_or(same_institution).alias("same_institution")))
    return shared.join(met, ["c_person_id", "r_person_id"]).select(
        F.col("c_person_id").alias("id_canon"), F.col("r_person_id").alias("person_id"), "n_names", "n_offices", "same_institution")
