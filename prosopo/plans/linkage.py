"""Record linkage of the three person sources: canons, bishops and register persons.

Edges are equi-joins on shared keys (a canon's cited bishop id, a record's register number
matched to a live number owned by a cohort person). Citations count for every bishop, shared
numbers only for online ones; the first step alone also asks for the register person of a
cited bishop who is offline. The six-step cascade is a fixed series of joins and anti-joins
over those edge tables, each step skipping records placed by the steps before; it is not a
connected-components search. Records and edges are checkpointed once, because every step
reads them again.

Kinds are spelled ``'canon'``, ``'register'`` and ``'bishop'`` throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import public_id
from ..session import materialize
from .persons import (BISHOP_KIND, CANON_KIND, REGISTER_KIND, bishop_numbers, live_numbers, online_canons,
                      register_cohort)

CANON, REGISTER, BISHOP = "canon", "register", "bishop"
KIND_ORDER = {CANON: 1, REGISTER: 2, BISHOP: 3}
# The record whose name an entity carries, by cascade step.
NAME_KIND = {1: BISHOP, 2: BISHOP, 3: CANON, 4: BISHOP, 5: CANON, 6: REGISTER}


@dataclass
class LinkInputs:
    """The three record sets and the edge tables, each computed once and checkpointed,
    because every cascade step reads them again."""
    canons: DataFrame     # (c)
    bishops: DataFrame    # (b): online or cited by an online canon
    cohort: DataFrame     # (r, item_id, public_number)
    cb: DataFrame         # (c, b)
    cr: DataFrame         # (c, r)
    br: DataFrame         # (b, r), online bishops
    br_cited: DataFrame   # (b, r), bishops of cb, online or not


def link_inputs(spark: SparkSession, data_dir: str) -> LinkInputs:
    canons = materialize(online_canons(spark, data_dir).select(
        F.col("id_canon").alias("c"), "gsn_clean", F.col("gsn").alias("c_gsn"), F.col("cited_bishop").alias("cited")))
    bishops = materialize(bishop_numbers(spark, data_dir).select(
        F.col("id_bishop").alias("b"), F.col("gsn").alias("b_gsn"), "is_online"))
    cohort = materialize(register_cohort(spark, data_dir, canons.select(F.col("gsn_clean").alias("gsn"))).select(
        F.col("person_id").alias("r"), "item_id", "public_number"))
    numbers = materialize(live_numbers(spark, data_dir).join(cohort.select("r", "item_id"), "item_id")
                          .select("gsn", "r").distinct())
    cb = canons.join(bishops, F.col("cited") == F.col("b")).select("c", "b").distinct()
    cr = canons.join(numbers, F.col("c_gsn") == F.col("gsn")).select("c", "r").distinct()
    br = bishops.join(numbers, F.col("b_gsn") == F.col("gsn")).select("b", "r", "is_online").distinct()
    cb, cr, br = materialize(cb), materialize(cr), materialize(br)
    cited = cb.select("b").distinct()
    return LinkInputs(canons.select("c"), bishops.filter("is_online").select("b").union(cited).distinct(), cohort,
                      cb, cr, br.filter("is_online").select("b", "r"), br.select("b", "r").join(cited, "b", "left_semi"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of records sharing a register number, or a canon citing a bishop:
    ``(edge_kind, from_id, to_id)``."""
    li = link_inputs(spark, data_dir)

    def edges(kind, pairs):
        return pairs.toDF("from_id", "to_id").select(F.lit(kind).alias("edge_kind"), "from_id", "to_id")

    return (edges("canon_bishop", li.cb).unionByName(edges("canon_register", li.cr))
            .unionByName(edges("bishop_register", li.br)))


def _citations(li: LinkInputs) -> DataFrame:
    """Canons citing a bishop, with the register persons of both: ``(c, b, r_b, r_c)``."""
    return (li.cb.join(li.br_cited.withColumnRenamed("r", "r_b"), "b", "left")
            .join(li.cr.withColumnRenamed("r", "r_c"), "c", "left").select("c", "b", "r_b", "r_c"))


def cascade(li: LinkInputs) -> DataFrame:
    """``(step, c, r, b)``: the member tuples of every cascade step."""
    cr, br = li.cr, li.br
    canons, cohort = li.canons, li.cohort.select("r")

    s1 = _citations(li).select("c", F.coalesce("r_b", "r_c").alias("r"), "b").distinct()
    s2 = cr.join(br, "r").join(s1.select("c"), "c", "left_anti").select("c", "r", "b").distinct()
    placed_c = s1.select("c").unionByName(s2.select("c"))
    s3 = cr.join(placed_c, "c", "left_anti").select("c", "r", F.lit(None).cast("bigint").alias("b"))
    placed_b = s1.select("b").unionByName(s2.select("b"))
    s4 = br.join(placed_b, "b", "left_anti").select(F.lit(None).cast("bigint").alias("c"), "r", "b")
    s5 = canons.join(placed_c.unionByName(s3.select("c")), "c", "left_anti").select(
        "c", F.lit(None).cast("bigint").alias("r"), F.lit(None).cast("bigint").alias("b"))
    placed_r = (s1.select("r").unionByName(s2.select("r")).unionByName(s3.select("r"))
                .unionByName(s4.select("r")).filter(F.col("r").isNotNull()))
    s6 = cohort.join(placed_r, "r", "left_anti").select(
        F.lit(None).cast("bigint").alias("c"), "r", F.lit(None).cast("bigint").alias("b"))
    steps = [s1, s2, s3, s4, s5, s6]
    out = None
    for i, s in enumerate(steps, start=1):
        x = s.select(F.lit(i).alias("step"), "c", "r", "b")
        out = x if out is None else out.unionByName(x)
    return out


def _with_name(t: DataFrame) -> DataFrame:
    name_id = (F.when(F.col("step").isin(1, 2, 4), F.col("b"))
               .when(F.col("step").isin(3, 5), F.col("c")).otherwise(F.col("r")))
    name_kind = (F.when(F.col("step").isin(1, 2, 4), F.lit(BISHOP))
                 .when(F.col("step").isin(3, 5), F.lit(CANON)).otherwise(F.lit(REGISTER)))
    return t.withColumns({"name_kind": name_kind, "name_id": name_id})


def link_entities(spark: SparkSession, data_dir: str, inputs: LinkInputs | None = None) -> DataFrame:
    """``(name_kind, name_id, role_kind, role_id, prio_role, step)``.

    Each group (name record and step) lists its members in the order canon, register,
    bishop; ``prio_role`` numbers the kinds present in the group from 1.
    """
    t = _with_name(cascade(inputs or link_inputs(spark, data_dir)))
    members = F.array(*[F.struct(F.lit(k).alias("role_kind"), F.col(col).alias("role_id"))
                        for k, col in ((CANON, "c"), (REGISTER, "r"), (BISHOP, "b"))])
    rows = t.select("name_kind", "name_id", "step", F.inline(members)).filter(F.col("role_id").isNotNull()).distinct()
    group = ["name_kind", "name_id", "step"]
    kinds = rows.groupBy(*group).agg(
        F.max((F.col("role_kind") == CANON).cast("int")).alias("__hc"),
        F.max((F.col("role_kind") == REGISTER).cast("int")).alias("__hr"))
    prio = (F.when(F.col("role_kind") == CANON, 1)
            .when(F.col("role_kind") == REGISTER, 1 + F.col("__hc"))
            .otherwise(1 + F.col("__hc") + F.col("__hr")))
    return rows.join(kinds, group).select("name_kind", "name_id", "role_kind", "role_id",
                                          prio.cast("int").alias("prio_role"), F.col("step").cast("int").alias("step"))


def link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: canons citing a bishop whose register person differs from the canon's own."""
    return _citations(link_inputs(spark, data_dir)).filter(F.col("r_b").isNotNull() & F.col("r_c").isNotNull() & (F.col("r_b") != F.col("r_c"))) \
        .select(F.col("c").alias("id_canon"), F.col("b").alias("id_bishop"),
                F.col("r_b").alias("register_of_bishop"), F.col("r_c").alias("register_of_canon")).distinct()


def repeated_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: role records that appear in more than one group."""
    e = link_entities(spark, data_dir)
    return (e.groupBy("role_kind", "role_id")
            .agg(F.count_distinct("name_kind", "name_id", "step").alias("n_groups"))
            .filter(F.col("n_groups") > 1))


def entity_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per link: the canon, register person and bishop placed together, the
    group they belong to and the link's public id (the bishop's, else the canon's, else the
    register person's)."""
    li = link_inputs(spark, data_dir)
    links = _with_name(cascade(li)).select("name_kind", "name_id", F.col("step").cast("int").alias("step"),
                                           F.col("c").alias("canon_id"), "r", F.col("b").alias("bishop_id")).distinct()
    pid = (F.when(F.col("bishop_id").isNotNull(), public_id(BISHOP_KIND, "bishop_id", 5))
           .when(F.col("canon_id").isNotNull(), public_id(CANON_KIND, "canon_id", 5))
           .otherwise(public_id(REGISTER_KIND, "public_number", 5)))
    return links.join(li.cohort.select("r", "public_number"), "r", "left").select(
        "name_kind", "name_id", "step", "canon_id", F.col("r").alias("register_person_id"), "bishop_id",
        pid.alias("id_public"))


def canonical_pairs(spark: SparkSession, data_dir: str, inputs: LinkInputs | None = None) -> DataFrame:
    """Every record mapped to the record that represents it: its bishop, else its canon,
    else itself. Several candidates in one stage: the smallest id wins."""
    li = inputs or link_inputs(spark, data_dir)
    cb, cr, br = li.cb, li.cr, li.br

    def pairs(df, kind, canon_kind, key, target):
        return df.groupBy(F.col(key).alias("person_id")).agg(F.min(target).alias("canon_person_id")).select(
            F.lit(kind).alias("person_kind"), "person_id", F.lit(canon_kind).alias("canon_kind"), "canon_person_id")

    s1 = pairs(br, REGISTER, BISHOP, "r", "b")
    s2 = pairs(cb.unionByName(cr.join(br, "r").select("c", "b")), CANON, BISHOP, "c", "b")
    s3 = pairs(cr.join(s1.select(F.col("person_id").alias("r")), "r", "left_anti"), REGISTER, CANON, "r", "c")
    mapped = s1.unionByName(s2).unionByName(s3)
    records = (li.canons.select(F.lit(CANON).alias("person_kind"), F.col("c").alias("person_id"))
               .unionByName(li.cohort.select(F.lit(REGISTER).alias("person_kind"), F.col("r").alias("person_id")))
               .unionByName(li.bishops.select(F.lit(BISHOP).alias("person_kind"), F.col("b").alias("person_id"))))
    selves = (records
              .join(mapped.select("person_kind", "person_id"), ["person_kind", "person_id"], "left_anti")
              .select("person_kind", "person_id", F.col("person_kind").alias("canon_kind"),
                      F.col("person_id").alias("canon_person_id")))
    return mapped.unionByName(selves)
