"""Editors' reports: repeated keys, column profiles, a listing page and vocabulary upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, IntegerType, LongType, ShortType, StringType)

from ..functions.cleaning import clean
from ..operators.keys import dense_rank
from ..sources.tables import load
from .persons import import_canons


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canon ids used by several rows, and coordinates shared by several gazetteer ids."""
    canons = load(spark, data_dir, "canon_source")
    rows = canons.groupBy("id_canon").agg(F.count(F.lit(1)).alias("n"))
    distinct = canons.dropDuplicates().groupBy("id_canon").agg(F.count(F.lit(1)).alias("n_distinct"))
    ids = (rows.filter(F.col("n") > 1).join(distinct, "id_canon")
           .select(F.lit("canon_id").alias("kind"), F.col("id_canon").cast("string").alias("key"), "n", "n_distinct"))
    g = load(spark, data_dir, "gazetteer_place")
    coords = (g.groupBy("latitude", "longitude")
              .agg(F.count_distinct("geonames_id").alias("n"))
              .filter(F.col("n") > 1)
              .select(F.lit("coordinates").alias("kind"),
                      F.concat_ws(",", F.col("latitude").cast("string"), F.col("longitude").cast("string")).alias("key"),
                      "n", F.col("n").alias("n_distinct")))
    return ids.unionByName(coords)


_INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: counts, nulls, exact distinct values, extremes as text, longest
    text and integer sums.

    Typed statistics come from one aggregation pass. Exact distinct counts come from one
    more: every value is stacked as ``(column, text)`` and de-duplicated by a shuffle on
    that pair, instead of one distinct aggregation per column (which would expand every row
    once per column).
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        is_text = isinstance(f.dataType, StringType)
        is_int = isinstance(f.dataType, _INTEGER_TYPES) and not isinstance(f.dataType, BooleanType)
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.min(c).cast("string").alias(f"mn{i}"),
            F.max(c).cast("string").alias(f"mx{i}"),
            (F.max(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"ml{i}"),
            (F.sum(c.cast("decimal(38,0)")).cast("string") if is_int else F.lit(None).cast("string")).alias(f"sm{i}"),
        ]
    one = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("__i"), F.lit(f.name).alias("column_name"), F.col("n_rows").alias("n_rows"),
                 (F.col("n_rows") - F.col(f"nn{i}")).alias("n_null"),
                 F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"),
                 F.col(f"ml{i}").cast("int").alias("max_length"), F.col(f"sm{i}").alias("sum_value"))
        for i, f in enumerate(fields)])
    stats = one.select(F.inline(rows))
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.col(f"`{f.name}`").cast("string").alias("v")) for i, f in enumerate(fields)])))
    distinct = (stacked.filter(F.col("v").isNotNull()).distinct()
                .groupBy("__i").agg(F.count(F.lit(1)).alias("n_distinct")))
    return stats.join(distinct, "__i", "left").select(
        "column_name", "n_rows", "n_null", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value", "max_value", "max_length", "sum_value")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the register office export, repeats included."""
    return profile(load(spark, data_dir, "register_office"))


def person_listing_page(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = 50) -> DataFrame:
    """Ranks ``offset + 1`` to ``offset + limit`` of the canons sorted by family name, given
    name (code-point order, missing last) and id.

    The page is a top-k selection (each task keeps its best ``offset + limit`` rows), so no
    global sort of the whole listing is needed; only the page itself is numbered.
    """
    order = [F.col("familyname").asc_nulls_last(), F.col("givenname").asc_nulls_last(), F.col("id_canon").asc()]
    page = import_canons(spark, data_dir).select("id_canon", "familyname", "givenname") \
        .orderBy(*order).offset(offset).limit(limit)
    rank = (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint")
    return page.select(rank.alias("rank"), "id_canon", "familyname", "givenname")


# The order vocabulary as first delivered: abbreviation and id.
ORDER_VOCABULARY = [("OSB", 1), ("OCist", 2), ("OP", 3), ("OFM", 4)]


def insert_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order vocabulary plus every unseen order named in the person sources, numbered
    consecutively after the largest id in code-point order of the abbreviation."""
    vocab = spark.createDataFrame(ORDER_VOCABULARY, "abbreviation string, order_id bigint")
    incoming = None
    for table in ("canon_source", "bishop_source", "register_person"):
        t = load(spark, data_dir, table).select(clean("religious_order").alias("abbreviation"))
        incoming = t if incoming is None else incoming.unionByName(t)
    fresh = (incoming.filter(F.col("abbreviation").isNotNull()).distinct()
             .join(vocab, "abbreviation", "left_anti"))
    top = max(i for _, i in ORDER_VOCABULARY)
    fresh = dense_rank(fresh, "abbreviation", "order_id", start=top + 1)
    return (vocab.withColumn("is_new", F.lit(False))
            .unionByName(fresh.withColumn("is_new", F.lit(True)))
            .select("order_id", "abbreviation", "is_new"))


# What duplicate_keys returns, stated over the raw tables.
DUPLICATE_KEYS_SQL = """
SELECT 'canon_id' AS kind, CAST(id_canon AS VARCHAR) AS key, n, n_distinct
FROM (SELECT id_canon, count(*) AS n FROM canon_source GROUP BY id_canon HAVING count(*) > 1) r
JOIN (SELECT id_canon, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM canon_source) d GROUP BY id_canon) USING (id_canon)
UNION ALL
SELECT 'coordinates', CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR), count(DISTINCT geonames_id),
       count(DISTINCT geonames_id)
FROM gazetteer_place GROUP BY latitude, longitude HAVING count(DISTINCT geonames_id) > 1
"""
