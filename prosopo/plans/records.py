"""Public records: everything known about one linked person in a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_strings
from ..functions.identifiers import public_id
from ..session import materialize
from ..sources.tables import load
from .entities import ALL_CHAPTERS, entity_members, eras_of
from .identifiers import authority_rows, current_numbers, unpivot_identifiers
from .linkage import BISHOP, CANON, REGISTER, link_entities, link_inputs
from .offices import person_offices
from .persons import REGISTER_KIND, import_bishops, import_canons
from .register import AUTHORITY_COLUMNS

ENTITY = ["name_kind", "name_id"]
OFFICE_FIELDS = ["date_sort_key", "role_name", "diocese_name", "institution_id", "num_date_begin", "num_date_end"]


def name_records(spark: SparkSession, data_dir: str, cohort: DataFrame) -> DataFrame:
    """``(name_kind, name_id, id_public, givenname, prefixname, familyname)`` of every record that
    can name an entity. ``cohort`` has the register persons ``r`` and their ``public_number``."""
    columns = ["id_public", "givenname", "prefixname", "familyname"]
    members = clean_strings(load(spark, data_dir, "register_person")).join(
        cohort.select(F.col("r").alias("person_id"), public_id(REGISTER_KIND, "public_number", 5).alias("id_public")), "person_id")
    parts = [(CANON, "id_canon", import_canons(spark, data_dir)), (BISHOP, "id_bishop", import_bishops(spark, data_dir)),
             (REGISTER, "person_id", members)]
    canons, bishops, others = [rows.select(F.lit(kind).alias("name_kind"), F.col(key).alias("name_id"), *columns)
                               for kind, key, rows in parts]
    return canons.union(bishops).union(others)


def identifiers_of_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(person_kind, person_id, authority_id, value)`` over all three sources of persons."""
    people = clean_strings(load(spark, data_dir, "register_person").select("person_id", "item_id", "gnd_id", "viaf_id"))
    numbered = people.join(current_numbers(spark, data_dir).withColumnRenamed("gsn", "gsn_id"), "item_id", "left")
    return unpivot_identifiers(spark, data_dir).unionByName(authority_rows(numbered, REGISTER, "person_id", AUTHORITY_COLUMNS))


def publish_entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per linked person: public id, name, era, offices in time order, identifiers.

    The record carries the name of the entity's name record, and the offices and identifiers of
    all its records. Both lists are sorted by their fields, nulls first, and empty where there is
    nothing; equal offices are kept."""
    inputs = link_inputs(spark, data_dir)
    members = materialize(entity_members(link_entities(spark, data_dir, inputs)))
    person = ["person_kind", "person_id"]
    all_offices = person_offices(spark, data_dir, wanted=members.select(*person))
    offices = members.join(all_offices, person).groupBy(*ENTITY).agg(F.sort_array(F.collect_list(F.struct(*OFFICE_FIELDS))).alias("offices"))
    known = members.join(identifiers_of_records(spark, data_dir), person).groupBy(*ENTITY).agg(
        F.sort_array(F.collect_set(F.struct("authority_id", "value"))).alias("identifiers"))
    eras = eras_of(spark, data_dir, members, all_offices).filter(F.col("chapter") == ALL_CHAPTERS).drop("chapter")
    records = (members.select(*ENTITY).distinct().join(name_records(spark, data_dir, inputs.cohort), ENTITY)
               .join(eras, ENTITY, "left").join(materialize(offices), ENTITY, "left").join(materialize(known), ENTITY, "left"))
    lists = {name: F.coalesce(F.col(name), F.array().cast(records.schema[name].dataType)) for name in ("offices", "identifiers")}
    return records.withColumns(lists).select(*ENTITY, "id_public", "givenname", "prefixname", "familyname", "era_start", "era_end",
                                             "offices", "identifiers")
