"""Load each source into the published tables.

Every ``load_*`` job writes all tables that a source feeds, together with its reports of rows
that could not be used, and returns the source's main table as published. ``root`` is the
folder of the published tables; without it a fresh one below the work folder is used. The
loads of register persons are in :mod:`prosopo.plans.register`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import load
from . import identifiers, institutions, offices, persons, places
from .linkage import BISHOP, CANON, REGISTER
from .publishing import item_rows, name_tables, open_store, publish


def _filled(records: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``(id, name, value)`` of every filled column."""
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])
    return records.select(id_col, F.inline(values)).filter(F.col("value").isNotNull())


def load_canons(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Canons, one person row each; ids with conflicting rows are reported in ``quarantine``."""
    canons = materialize(persons.canon_records(spark, data_dir))
    return publish(open_store(spark, root), CANON, {
        "person": canons.select(*persons.IMPORT_CANON_COLUMNS),
        "item": item_rows(canons, CANON, "id_canon"),
        "identifier": identifiers.authority_rows(canons, CANON, "id_canon"),
        "property": identifiers.property_rows(canons),
        "reference": persons.item_references(spark, data_dir),
        **name_tables(canons, CANON),
        "quarantine": persons.quarantined_canons(spark, data_dir)})


def load_bishops(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bishops, one person row each."""
    bishops = materialize(persons.bishop_records(spark, data_dir))
    return publish(open_store(spark, root), BISHOP, {
        "person": bishops.select(*persons.IMPORT_BISHOP_COLUMNS),
        "item": item_rows(bishops, BISHOP, "id_bishop"),
        "identifier": identifiers.authority_rows(bishops, BISHOP, "id_bishop"),
        "property": _filled(bishops, "id_bishop", ["religious_order", "catalogue_entry"]),
        **name_tables(bishops, BISHOP)})


def load_canon_offices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Offices of canons, with reports of unknown persons and unmatched diocese names."""
    return publish(open_store(spark, root), CANON, {
        "office": offices.import_canon_offices(spark, data_dir),
        "office_unknown_person": offices.offices_of_unknown_persons(spark, data_dir, CANON),
        "office_unknown_diocese": offices.unmatched_diocese_names(spark, data_dir, CANON)})


def load_bishop_offices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Offices of bishops, with a report of those whose bishop is unknown."""
    return publish(open_store(spark, root), BISHOP, {
        "office": offices.import_bishop_offices(spark, data_dir),
        "office_unknown_person": offices.offices_of_unknown_persons(spark, data_dir, BISHOP)})


def load_register_offices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live offices of register persons."""
    return publish(open_store(spark, root), REGISTER, {"office": offices.import_register_offices(spark, data_dir)})


def load_institutions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Institutions with their places, with a report of documents that can't be read."""
    located = materialize(institutions.import_institutions(spark, data_dir))
    return publish(open_store(spark, root), "monastery", {
        "institution_place": located,
        "institution": located.select("institution_id", "name", "is_chapter").distinct(),
        "unusable_document": institutions.unusable_documents(spark, data_dir)})


def load_place_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Places of the fetched documents with their links and names."""
    return publish(open_store(spark, root), "feature", {
        "place": institutions.import_place_features(spark, data_dir),
        "place_link": institutions.flatten_place_links(spark, data_dir),
        "place_name": institutions.flatten_place_names(spark, data_dir),
        "unusable_document": institutions.unusable_documents(spark, data_dir)})


def load_gazetteer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gazetteer places and the countries they lie in."""
    return publish(open_store(spark, root), "gazetteer", {
        "place": places.import_gazetteer(spark, data_dir),
        "country": places.gazetteer_countries(spark, data_dir)})


def load_dioceses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Dioceses with their authority numbers."""
    dioceses = places.import_dioceses(spark, data_dir)
    return publish(open_store(spark, root), "diocese", {
        "diocese": dioceses,
        "item": item_rows(dioceses, "diocese", "diocese_id"),
        "identifier": _filled(load(spark, data_dir, "diocese_source"), "diocese_id", ["gnd_id", "wikidata_id"])})
