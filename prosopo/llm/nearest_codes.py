"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and each has a table from its value to the codes that
hold it. If two codes differ in at most ``segments * (radius + 1) - 1`` bits, one of their
segments differs in at most ``radius`` bits. So looking up all segment values within a
radius finds every code within that distance. The radius grows for the queries that have
too few neighbours so far, until the last one wanted is provably covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosopo.llm.tables import stored

BITS, SEGMENTS = 64, 4
_WIDTH = BITS // SEGMENTS


def sign_code(vector: str) -> Column:
    """64 bits of a vector column: the signs of its components, summed every 64 if it is longer.

    Null for a null or empty vector; a null component counts as 0."""
    folded = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.aggregate(
        F.transform(F.sequence(i, F.greatest(i, F.size(vector) - 1), F.lit(BITS)), lambda at: F.coalesce(
            F.get(vector, at), F.lit(0.0)).cast("double")), F.lit(0.0), lambda a, x: a + x))
    bits = F.transform(folded, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    return F.when(F.size(vector) > 0, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


def _segments(code: str) -> Column:
    mask = (1 << _WIDTH) - 1
    return F.array(*[F.shiftrightunsigned(code, _WIDTH * s).bitwiseAND(F.lit(mask)).cast("int") for s in range(SEGMENTS)])


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for every row of ``queries``: ``(query, rank, id, distance)``.

    Both have the columns ``id`` and ``code``. Distance is the number of differing bits; ties
    go to the smaller id. A row isn't its own neighbour, nor are other rows with its id. With
    fewer than ``k`` others all are returned. Rows without a code or an id don't take part.
    Rows of ``codes`` that share a code are searched once.
    """
    spark = codes.sparkSession
    known = codes.select("id", "code").dropna().distinct()
    asked = stored(queries.select("id", "code").dropna().distinct(), "queries")
    # Of many rows with one code, only the smallest ids can be among the nearest.
    members = stored(known.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id")))
                     .filter(F.col("n") <= k + 1), "members")
    classes = members.filter("n = 1").select("code", F.col("id").alias("lowest"))
    table = stored(classes.select("code", "lowest", F.posexplode(_segments("code")).alias("segment", "value")), "segments")
    held = members.groupBy("code").agg(F.count(F.lit(1)).alias("held"))
    # 2 ** 16 differences of two segment values, however large the input.
    flips = spark.range(1 << _WIDTH).select(F.col("id").cast("int").alias("flip"), F.bit_count("id").alias("flipped"))

    left, found = asked.select(F.col("code").alias("query")).distinct(), None
    for radius in range(_WIDTH + 1):
        reach = SEGMENTS * (radius + 1) - 1 if radius < _WIDTH else BITS
        probes = (left.select("query", _segments("query").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("flipped"))
                  .select("query", "flipped", F.posexplode("own").alias("segment", "own")))
        probes = probes.join(F.broadcast(flips), "flipped").select(
            "query", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        near = (probes.alias("p").join(table.alias("t"), (F.col("p.segment") == F.col("t.segment")) & (
            F.col("p.value") == F.col("t.value")) & (distance <= reach))
            .select("query", "code", "lowest", distance.alias("distance")).distinct())
        near = stored(near.join(held, "code"), "near")
        full = near.groupBy("query").agg(F.sum("held").alias("n")).filter((F.col("n") > k) | F.lit(reach >= BITS)).select("query")
        nearest = near.join(full, "query").withColumn("n", F.row_number().over(
            Window.partitionBy("query").orderBy("distance", "lowest"))).filter(F.col("n") <= k + 1).drop("n", "held", "lowest")
        found = nearest if found is None else found.union(nearest)
        left = stored(left.join(full, "query", "left_anti"), "left")
        if left.isEmpty():
            break
    best = found.join(members.select("code", "id"), "code")
    best = best.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))).filter(F.col("n") <= k + 1)
    pairs = asked.select(F.col("id").alias("own"), F.col("code").alias("query")).join(best.drop("n", "code"), "query").filter("own <> id")
    rank = F.row_number().over(Window.partitionBy("own").orderBy("distance", "id"))
    return (pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("own").alias("query"), "rank", "id", F.col("distance").cast("int").alias("distance")))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings by sign code for every one whose id is divisible by 100."""
    codes = stored(spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")), "codes")
    return nearest_codes(codes.filter("id % 100 = 0"), codes).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "distance")
