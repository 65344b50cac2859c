"""Name variants and the searchable name lookup, per source record and per linked entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean
from ..functions.names import name_forms
from ..session import materialize
from ..sources.tables import load
from .linkage import BISHOP, CANON, REGISTER, link_entities

# Name columns of each source: id, given name, given variants, prefix, family name, family variants.
NAME_COLUMNS = {
    CANON: ("canon_source", "id_canon", "givenname", "givenname_variant", "prefixname", "familyname",
            "familyname_variant"),
    BISHOP: ("bishop_source", "id_bishop", "givenname", "givenname_variants", "prefixname", "familyname",
             "familyname_variant"),
    REGISTER: ("register_person", "person_id", "givenname", "givenname_variants", "prefixname", "familyname",
               "familyname_variants"),
}


def explode_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per given-name and family-name variant of every register person."""
    return variant_rows(load(spark, data_dir, "register_person"), REGISTER)


def variant_rows(persons: DataFrame, kind: str) -> DataFrame:
    """The name variants of one source's persons, each with its position in its list."""
    _, id_col, _, given_col, _, _, family_col = NAME_COLUMNS[kind]
    given = persons.filter(F.col(given_col).isNotNull()).select(
        id_col, F.lit("given").alias("kind"), F.posexplode(F.split(given_col, ",")))
    family = persons.filter(F.col(family_col).isNotNull()).select(
        id_col, F.lit("family").alias("kind"), F.posexplode(F.split(family_col, "[,;]")))
    return given.unionByName(family).select(
        id_col, "kind", (F.col("pos") + 1).cast("int").alias("pos"),
        F.regexp_replace(F.col("col"), r"(?U)^\s+|\s+$", "").alias("name"))


def source_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Every row of one source with its name columns under common names."""
    table, id_col, g, gv, p, f, fv = NAME_COLUMNS[kind]
    return load(spark, data_dir, table).select(
        F.lit(kind).alias("person_kind"), F.col(id_col).alias("person_id"), F.col(g).alias("givenname"),
        F.col(gv).alias("given_variants"), F.col(p).alias("prefixname"), F.col(f).alias("familyname"),
        F.col(fv).alias("family_variants"))


def all_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for kind in NAME_COLUMNS:
        x = source_records(spark, data_dir, kind)
        out = x if out is None else out.unionByName(x)
    return out


def forms_of(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every name form of :func:`all_source_records` rows, with its given and family part."""
    return name_forms(records, "person_kind", "person_id", "givenname", "given_variants", "prefixname",
                      "familyname", "family_variants", keep=keep)


def build_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every given-name form crossed with every family-name form, per source record."""
    return forms_of(all_source_records(spark, data_dir)).select(
        "person_kind", "person_id", "gn_fn", "gn_prefix_fn")


def entity_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name forms of every linked record keyed by its entity, with cleaned name parts."""
    links = materialize(link_entities(spark, data_dir).select(
        "name_kind", "name_id", F.col("role_kind").alias("person_kind"), F.col("role_id").alias("person_id")))
    records = all_source_records(spark, data_dir).join(
        links.select("person_kind", "person_id").distinct(), ["person_kind", "person_id"], "left_semi")
    records = records.withColumns({"__cg": clean("givenname"), "__cp": clean("prefixname"), "__cf": clean("familyname")})
    forms = forms_of(records, ["__cg", "__cp", "__cf"])
    return links.join(forms, ["person_kind", "person_id"]).select(
        "name_kind", "name_id", F.col("person_kind").alias("role_kind"), F.col("person_id").alias("role_id"),
        F.col("__cg").alias("givenname"), F.col("__cp").alias("prefixname"), F.col("__cf").alias("familyname"),
        "gn_fn", "gn_prefix_fn")


def unmatched_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: linked records found other than exactly once in their source."""
    links = link_entities(spark, data_dir).select(
        F.col("role_kind").alias("person_kind"), F.col("role_id").alias("person_id")).distinct()
    counts = all_source_records(spark, data_dir).groupBy("person_kind", "person_id").agg(
        F.count(F.lit(1)).alias("n_found"))
    return links.join(counts, ["person_kind", "person_id"], "left").select(
        "person_kind", "person_id", F.coalesce("n_found", F.lit(0)).alias("n_found")).filter(F.col("n_found") != 1)

