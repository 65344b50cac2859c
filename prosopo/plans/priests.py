"""Priests of the ordination list: one full record each, and the tables it is made of.

An ordination entry names its priest anew every time, so a priest's titles, places and citations
are gathered over all entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_strings
from ..functions.names import name_forms
from ..session import materialize
from ..sources.tables import load
from .places import import_ordinations
from .publishing import item_rows, open_store, publish

PRIEST = "priest"
# The bibliography's numbers: the priest register itself, then its printed volumes.
REGISTER_REFERENCE, LATER_VOLUME, FIRST_VOLUME = 1, 2, 3
LAST_PAGE_OF_FIRST_VOLUME = 85
PROPERTIES = {"titles": "title", "patronyms": "patronym", "birthplaces": "toponym"}


def _ascending(values: Column) -> Column:
    """The distinct non-null values in ascending order."""
    return F.sort_array(F.collect_set(values))


def _citations() -> Column:
    """What an entry cites: the priest in the register, and the page of the printed volume."""
    volume = F.when(F.col("page") <= LAST_PAGE_OF_FIRST_VOLUME, FIRST_VOLUME).otherwise(LATER_VOLUME)
    no_page, no_id = F.lit(None).cast("int"), F.lit(None).cast("string")
    return F.array(*[F.struct(reference.cast("int").alias("reference_id"), page.cast("int").alias("page"), entry.alias("id_in_reference"))
                     for reference, page, entry in ((F.lit(REGISTER_REFERENCE), no_page, F.col("priest_id").cast("string")),
                                                    (volume, F.col("page"), no_id))])


def priest_names(priests: DataFrame) -> DataFrame:
    """``(person_kind, person_id, gn_fn, gn_prefix_fn)``: the name forms of priests. The patronym
    counts as a second given name."""
    named = priests.select("priest_id", F.lit(PRIEST).alias("kind"), F.nullif(F.concat_ws(" ", "givenname", "patronym"), F.lit("")).alias("given"),
                           F.lit(None).cast("string").alias("prefix"), "familyname")
    return name_forms(named, "kind", "priest_id", "given", None, "prefix", "familyname", None).select(
        "person_kind", "person_id", "gn_fn", "gn_prefix_fn").filter(F.col("gn_fn").isNotNull()).distinct()


def gather_priests(entries: DataFrame, names: DataFrame) -> DataFrame:
    """One record per priest with all its lists, each of distinct elements in ascending order."""
    office = F.when(F.col("church_function").isNotNull(), F.struct("church_function", "institution"))
    gathered = entries.groupBy("priest_id").agg(
        _ascending(F.struct("ordination_date", "grade", "location")).alias("ordinations"), _ascending(office).alias("offices"),
        *[_ascending(F.col(column)).alias(name) for name, column in PROPERTIES.items()],
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(_citations())))).alias("citations"))
    forms = names.groupBy(F.col("person_id").alias("priest_id")).agg(_ascending(F.col("gn_fn")).alias("name_forms"))
    return gathered.join(forms, "priest_id", "left").withColumn(
        "name_forms", F.coalesce("name_forms", F.array().cast("array<string>")))


def _publish(spark: SparkSession, data_dir: str, root: str | None, main: str) -> DataFrame:
    entries = clean_strings(load(spark, data_dir, "ordination"))
    priests = materialize(import_ordinations(spark, data_dir))
    names = priest_names(priests)
    records = materialize(gather_priests(entries, names))
    properties = F.array(*[F.struct(F.lit(column).alias("name"), F.col(name).alias("found")) for name, column in PROPERTIES.items()])
    return publish(open_store(spark, root), PRIEST, {
        "person": priests,
        "item": item_rows(priests, PRIEST, "priest_id"),
        "record": records,
        "property": records.select("priest_id", F.inline(properties)).select("priest_id", "name", F.explode("found").alias("value")),
        "role": records.select("priest_id", F.inline("ordinations")),
        "office": records.select("priest_id", F.inline("offices")),
        "reference": records.select("priest_id", F.inline("citations")),
        "name_lookup": names}, main)


def load_ordinations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One person row per priest, with the span and number of its ordinations; all tables of the
    priests are published with it."""
    return _publish(spark, data_dir, root, "person")


def load_priest_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every priest's ordinations, offices, titles, places, citations and search names as one record."""
    return _publish(spark, data_dir, root, "record")
