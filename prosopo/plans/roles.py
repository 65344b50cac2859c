"""The vocabulary of offices, made from the role names in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import dense_rank
from ..sources.tables import load
from .offices import role_clean
from .publishing import open_store, publish

ROLE = "role"


def role_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per repaired role name: its spellings, its norm numbers and how many offices bear it.

    Offices are counted by spelling first. Names are then repaired once per spelling, and the
    most common one no longer gathers its offices anywhere."""
    listed = load(spark, data_dir, "office_source").select("role_name", F.col("role_norm_id").cast("int").alias("norm_id"))
    live = load(spark, data_dir, "register_office").filter(~F.col("deleted"))
    exported = live.groupBy("office_id").agg(F.min("role_name").alias("role_name")).select(
        "role_name", F.lit(None).cast("int").alias("norm_id"))
    spelled = listed.union(exported).groupBy("role_name", "norm_id").agg(F.count(F.lit(1)).alias("n"))
    names = (spelled.withColumn("name", role_clean("role_name")).groupBy("name").agg(
        F.sort_array(F.collect_set("role_name")).alias("spellings"), F.sort_array(F.collect_set("norm_id")).alias("norm_ids"),
        F.sum("n").alias("n_offices")).filter(F.col("name") != ""))
    return dense_rank(names, "name", "role_id", start=1).select(
        F.col("role_id").cast("int").alias("role_id"), "name", "spellings", "norm_ids", "n_offices")


def load_roles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the vocabulary; names with several norm numbers are reported in ``ambiguous_norm``."""
    roles = role_vocabulary(spark, data_dir)
    return publish(open_store(spark, root), ROLE, {
        "role": roles,
        "item": roles.select(F.lit(ROLE).alias("item_kind"), F.col("role_id").cast("bigint").alias("item_id"),
                             F.lit(None).cast("string").alias("id_public")),
        "ambiguous_norm": roles.filter(F.size("norm_ids") > 1).select("role_id", "name", "norm_ids")})
