"""Where every public id leads today, so that old links and citations keep working."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import public_id
from ..session import materialize
from ..sources.tables import load
from .linkage import BISHOP, CANON, REGISTER, canonical_pairs, link_inputs
from .persons import REGISTER_KIND, import_bishops, import_canons, resolve_merge_chains

PERSON = ["person_kind", "person_id"]


def issued_ids(spark: SparkSession, data_dir: str, cohort: DataFrame) -> DataFrame:
    """``(person_kind, person_id, id_public)`` of every record that has or had a public id.

    ``cohort`` has the register persons ``r`` and their ``public_number``; others of the register,
    deleted ones too, keep the number they were published with."""
    people = load(spark, data_dir, "register_person").select("person_id", "published_number")
    given = cohort.select(F.col("r").alias("person_id"), "public_number")
    numbered = people.join(given, "person_id", "left").withColumn("number", F.coalesce("public_number", "published_number"))
    parts = [(CANON, "id_canon", import_canons(spark, data_dir)), (BISHOP, "id_bishop", import_bishops(spark, data_dir)),
             (REGISTER, "person_id", numbered.filter(F.col("number").isNotNull()).withColumn("id_public", public_id(REGISTER_KIND, "number", 5)))]
    canons, bishops, members = [rows.select(F.lit(kind).alias("person_kind"), F.col(key).alias("person_id"), "id_public")
                                for kind, key, rows in parts]
    return canons.union(bishops).union(members)


def redirect_public_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(person_kind, person_id, id_public, id_target, state)``: the public id that answers for each
    one ever issued.

    An absorbed canon leads to the end of its chain of merges, any other record to the one that
    represents it. A register person can lead to a canon who leads on to a bishop, so the step is
    taken twice; bishops represent themselves. ``state`` is ``current``, ``moved``, or ``gone`` where
    the way ends at a record that isn't public or goes round in a circle."""
    inputs = link_inputs(spark, data_dir)
    ids = materialize(issued_ids(spark, data_dir, inputs.cohort))
    pairs = canonical_pairs(spark, data_dir, inputs)
    survivors = resolve_merge_chains(spark, data_dir).select(F.lit(CANON).alias("person_kind"), F.col("id_canon").alias("person_id"), "final_id", "hops")
    merged = survivors.filter(~F.col("hops").eqNullSafe(F.lit(0))).withColumn("absorbed", F.lit(True)).drop("hops")
    # Each record's end of merges (null in a circle), then the record that represents it.
    ends = ids.select(*PERSON).union(pairs.select("canon_kind", "canon_person_id")).distinct().join(merged, PERSON, "left").select(
        *PERSON, F.when(F.col("absorbed"), F.col("final_id")).otherwise(F.col("person_id")).alias("end_id"))
    step = materialize(ends.join(pairs.select(F.col("person_kind"), F.col("person_id").alias("end_id"), "canon_kind", "canon_person_id"),
                                 ["person_kind", "end_id"], "left").select(*PERSON, "canon_kind", "canon_person_id"))
    onward = step.toDF("canon_kind", "canon_person_id", "target_kind", "target_id")
    targets = ids.toDF("target_kind", "target_id", "id_target")
    led = (ids.join(step, PERSON, "left").join(onward, ["canon_kind", "canon_person_id"], "left")
           .join(targets, ["target_kind", "target_id"], "left"))
    state = (F.when(F.col("id_target").isNull(), "gone")
             .when((F.col("target_kind") == F.col("person_kind")) & (F.col("target_id") == F.col("person_id")), "current").otherwise("moved"))
    return led.select(*PERSON, "id_public", "id_target", state.alias("state"))
