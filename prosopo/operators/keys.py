"""Keys: exact-repeat removal, quarantine of conflicting keys, first row per key, dense
repeatable numbering and stable public numbers.

Numbering never uses a global window or ``monotonically_increasing_id``. Spark deals the rows
out by ranges of the key, each range is counted, a running sum over the counts gives every
range its offset, and ``row_number`` inside the range completes the rank. The result only
depends on the key order, never on where the ranges end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def drop_repeats(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.dropDuplicates()


def split_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Drop exact repeats, then separate keys that still have several differing rows.

    Returns ``(kept, quarantined)``: kept has one row per key, quarantined every distinct
    row of a conflicting key. Rows of one key are all equal when the smallest is the largest,
    which one partial aggregation finds without gathering them. Rows without a key are dropped.
    """
    row = F.struct(*df.columns)
    extremes = df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(
        F.min(row).alias("__row"), F.max(row).alias("__last"))
    same = F.col("__row").eqNullSafe(F.col("__last"))
    conflicting = extremes.filter(~same).select(F.col("__key").alias(key))
    return extremes.filter(same).select("__row.*"), df.join(conflicting, key, "left_semi").dropDuplicates()


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order`` (ascending; wrap columns to reverse), computed as
    one partial aggregation over a struct, so no key gathers all its rows in one task."""
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*cols).alias("__row"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("__p"))
            .select(*keys, *[F.col(f"__p.__row.{c}").alias(c) for c in cols]))


def last_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The last row per key by ``order`` (ties broken on the whole row), as one partial
    aggregation over a struct."""
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*cols).alias("__row"))
    return (df.groupBy(*keys).agg(F.max(packed).alias("__p"))
            .select(*keys, *[F.col(f"__p.__row.{c}").alias(c) for c in cols]))


def dense_rank(df: DataFrame, key: str, rank_col: str = "rank", start: int = 0, partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = ``start`` + 0-based position of ``key`` in ascending order.

    ``key`` must be unique and non-null; numbers and strings (code-point order) both work.
    ``partitions`` fixes the number of key ranges; otherwise Spark chooses it.
    """
    ranges = materialize(df.repartitionByRange(*filter(None, [partitions]), key).withColumn("__range", F.spark_partition_id()))
    counts = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, so this window and the broadcast are small.
    offsets = counts.select(
        "__range", (F.sum("__n").over(Window.orderBy("__range")) - F.col("__n")).alias("__offset"))
    within = F.row_number().over(Window.partitionBy("__range").orderBy(key)) - 1
    return (ranges.join(F.broadcast(offsets), "__range")
            .withColumn(rank_col, (F.col("__offset") + within + F.lit(start)).cast("bigint"))
            .drop("__range", "__offset"))


def positions_within(df: DataFrame, group: str, order: list[str], position: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``position``: the 1-based place of every row in its group, by ``order`` (unique within a group).

    Ranges of ``(group, *order)`` are numbered apart and then shifted by what the ranges before
    hold of the same group, so a group with most of the rows is spread over many tasks.
    """
    ranges = materialize(df.repartitionByRange(*filter(None, [partitions]), group, *order)
                         .withColumn("__range", F.spark_partition_id()))
    counts = ranges.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(group).orderBy("__range")) - F.col("__n")
    within = F.row_number().over(Window.partitionBy("__range", group).orderBy(*order))
    return (ranges.withColumn("__within", within).join(counts.select(group, "__range", before.alias("__before")), [group, "__range"])
            .withColumn(position, F.col("__before") + F.col("__within")).drop("__range", "__within", "__before"))


def stable_numbers(people: DataFrame, key: str, published: str, number_col: str = "public_number",
                   floor: int | None = None) -> DataFrame:
    """Keep published numbers; number the rest above ``floor`` in ``key`` order.

    ``floor`` is the largest number ever issued (pass it from the full table, deleted rows
    included, so that a retired number is never reissued).
    """
    if floor is None:
        floor = people.agg(F.max(published)).first()[0] or 0
    known = people.filter(F.col(published).isNotNull()).withColumns(
        {number_col: F.col(published), "is_new": F.lit(False)})
    fresh = dense_rank(people.filter(F.col(published).isNull()), key, "__r", start=int(floor) + 1)
    fresh = fresh.withColumns({number_col: F.col("__r"), "is_new": F.lit(True)}).drop("__r")
    return known.unionByName(fresh)
