"""The register's persons as published records: the cohort of canons, and entries on known bishops.

Both loads publish all tables of their source together. A public number never changes: each load
reads the numbers that earlier ones gave out and adds its own to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_strings
from ..functions.dates import add_life_dates
from ..functions.identifiers import public_id
from ..session import materialize
from ..sources.tables import load
from .identifiers import authority_rows, current_numbers, preferred_references
from .linkage import BISHOP, REGISTER
from .offices import import_register_offices
from .persons import REGISTER_KIND, live_numbers, online_bishops, register_cohort, register_online
from .publishing import item_rows, name_tables, open_store, publish
from .reports import insert_missing_orders

REGISTER_BISHOP = "register_bishop"
NAMES = ["givenname", "prefixname", "familyname"]
LIFE = ["date_birth", "date_death", "num_date_birth", "num_date_death"]
PERSON_COLUMNS = ["person_id", "id_public", *NAMES, "name_suffix", "religious_order", *LIFE, "gsn", "n_references"]
BISHOP_COLUMNS = ["person_id", "id_bishop", "gsn", *NAMES, *LIFE]
AUTHORITY_COLUMNS = ("gnd_id", "viaf_id", "gsn_id")
TITLE_TYPE = 1


def _records(spark: SparkSession, data_dir: str, chosen: DataFrame) -> DataFrame:
    """The cleaned register rows of ``chosen`` persons (with its further columns), their life
    dates, current number (``gsn``, also as ``gsn_id``) and count of biographies."""
    people = clean_strings(load(spark, data_dir, "register_person").join(chosen, "person_id"))
    cited = preferred_references(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_references"))
    return materialize(
        add_life_dates(people).join(current_numbers(spark, data_dir), "item_id", "left").join(cited, "item_id", "left")
        .withColumns({"n_references": F.coalesce("n_references", F.lit(0)), "gsn_id": F.col("gsn")}))


def _biographies(spark: SparkSession, data_dir: str, people: DataFrame) -> DataFrame:
    return people.select("person_id", "item_id").join(preferred_references(spark, data_dir), "item_id").drop("item_id")


def _publish_cohort(spark: SparkSession, data_dir: str, root: str | None, main: str) -> DataFrame:
    store = open_store(spark, root)
    numbers = f"issued_number/{REGISTER}"
    issued = store.read(numbers) if store.has(numbers) else None
    cohort = materialize(register_cohort(spark, data_dir, issued=issued))
    given = cohort.select("person_id", "public_number")
    people = _records(spark, data_dir, given).withColumn("id_public", public_id(REGISTER_KIND, "public_number", 5))
    published = load(spark, data_dir, "register_person").filter(F.col("published_number").isNotNull())
    known = insert_missing_orders(spark, data_dir).filter(~F.col("is_new")).select(F.col("abbreviation").alias("religious_order"))
    return publish(store, REGISTER, {
        "cohort": cohort,
        "person": people.select(*PERSON_COLUMNS),
        "item": item_rows(people, REGISTER, "person_id"),
        "property": people.filter(F.col("title").isNotNull()).select(
            "person_id", F.lit("academic_title").alias("name"), F.col("title").alias("value"), F.lit(TITLE_TYPE).alias("property_type_id")),
        "reference": _biographies(spark, data_dir, people),
        "identifier": authority_rows(people, REGISTER, "person_id", AUTHORITY_COLUMNS),
        **name_tables(people, REGISTER),
        "issued_number": given if issued is None else given.union(issued.join(given, "person_id", "left_anti")),
        "leavers": published.join(cohort, "person_id", "left_anti").select("person_id", "published_number"),
        "unknown_order": people.filter(F.col("religious_order").isNotNull()).join(known, "religious_order", "left_anti")
        .groupBy("religious_order").agg(F.count(F.lit(1)).alias("n_persons"))}, main)


def load_register_cohort(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The register persons to publish as canons with their public numbers; all their tables
    are published with them. Published numbers whose persons have left are reported in ``leavers``."""
    return _publish_cohort(spark, data_dir, root, "cohort")


def load_register_persons(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The person rows of the register cohort: names, life dates, public id, current register
    number and number of biographies. Religious orders that the vocabulary lacks are reported in
    ``unknown_order``."""
    return _publish_cohort(spark, data_dir, root, "person")


def register_bishops(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(person_id, id_bishop)``: live, named register persons one of whose numbers an online
    bishop cites and who aren't in the cohort; of several such bishops the smallest id."""
    numbers = live_numbers(spark, data_dir).select("item_id", "gsn")
    citing = (online_bishops(spark, data_dir).join(numbers, "gsn").groupBy("item_id").agg(F.min("id_bishop").alias("id_bishop")))
    people = clean_strings(load(spark, data_dir, "register_person").filter(~F.col("deleted") & register_online())
                           .select("person_id", "item_id", "givenname", "familyname"))
    return (people.filter(F.coalesce("givenname", "familyname").isNotNull()).join(citing, "item_id")
            .join(register_cohort(spark, data_dir).select("person_id"), "person_id", "left_anti").select("person_id", "id_bishop"))


def load_register_bishops(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The register's entries on known bishops as persons of their own, without public ids.

    Those loaded with the cohort are left out. The persons can't be searched by name (the bishop
    can), so no name lookup is written."""
    people = _records(spark, data_dir, register_bishops(spark, data_dir)).withColumn("id_public", F.lit(None).cast("string"))
    return publish(open_store(spark, root), REGISTER_BISHOP, {
        "person": people.select(*BISHOP_COLUMNS),
        "item": item_rows(people, REGISTER_BISHOP, "person_id"),
        "reference": _biographies(spark, data_dir, people),
        "identifier": authority_rows(people, REGISTER_BISHOP, "person_id", AUTHORITY_COLUMNS),
        "name_variant": name_tables(people, REGISTER)["name_variant"],
        "office": import_register_offices(spark, data_dir, people.select("person_id")),
        "same_person": people.select("person_id", F.lit(BISHOP).alias("kind"), F.col("id_bishop").alias("id"))})
