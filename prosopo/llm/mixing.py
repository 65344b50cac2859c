"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source's documents stand in a shuffled line that starts again when it ends. A copy
finishes at the words its source has then given, divided by the source's target. Taking
all copies in order of finish time up to the word budget gives every source its share at
any point of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosopo.llm.tables import documents, stored
from prosopo.llm.text import WORD
from prosopo.operators.keys import dense_rank


def count_words(text: str) -> Column:
    """Number of words of a text column; none in null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """``weight`` 1, 2, ... ``cycle``, repeating, for distinct sources by code point, null last."""
    named = dense_rank(sources.filter(F.col(source_col).isNotNull()), source_col, "_rank")
    count = named.count()
    rest = sources.filter(F.col(source_col).isNull()).withColumn("_rank", F.lit(count).cast("long"))
    return named.unionByName(rest).withColumn("weight", F.pmod("_rank", F.lit(cycle)) + 1.0).drop("_rank")


def _targets(sources: DataFrame, total: int, repeats: int) -> DataFrame:
    """Share ``total`` by weight; no source gets over ``repeats`` times its size, and what is
    left over goes to the others by weight until all of it is given."""
    cap, level, capped = F.col("source_size") * repeats, 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        n, given, weight = sources.agg(F.sum(full.cast("int")), F.sum(F.when(full, cap)),
                                       F.sum(F.when(~full, F.col("weight")))).first()
        if n is None or n == capped or not weight:
            break
        capped, level = n, (total - (given or 0)) / weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size", repeats: int = 3, seed: int = 1, slot_rows: int = 10_000) -> DataFrame:
    """How often the mix takes each document: ``docs`` with ``source_size``, ``target`` and ``copies``.

    ``weights`` has a row ``(source, weight)`` for each source, by default 1, 2, 3, repeating.
    The mix has as many words as ``docs``. The order is drawn from ``seed``, the id and the
    size, so reruns agree. Null is a source of its own. A document without words costs
    nothing and is taken once. Rows with the same id take their own places in the line. An
    empty table gives none. Columns of ``docs`` with the new columns' names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    narrow = docs.select(id_col, source_col, F.coalesce(size_col, F.lit(0)).cast("long").alias("_size"))
    line = stored(_line(narrow, id_col, source_col, seed), "line")
    count, total = line.agg(F.count(F.lit(1)), F.coalesce(F.sum("_size"), F.lit(0))).first()
    slots = max(1, -(-count // slot_rows))
    line = _into_slots(line, slots)

    by_slot = stored(line.groupBy("_named", "_name", "_slot").agg(F.sum("_size").alias("words")), "slots")
    sources = by_slot.groupBy("_named", "_name").agg(F.sum("words").alias("source_size"))
    own = F.when(F.col("_named"), F.col("_name"))
    weights = weights if weights is not None else cycling_weights(sources.select(own.alias(source_col)), source_col)
    weights = weights.select(F.col(source_col).isNotNull().alias("_named"), F.coalesce(source_col, F.lit("")).alias("_name"),
                             F.col("weight").cast("double"))
    sources = stored(_targets(stored(sources.join(weights, ["_named", "_name"]), "sources"), total, repeats), "targets")
    before = F.sum("words").over(Window.partitionBy("_named", "_name").orderBy("_slot")) - F.col("words")
    starts = stored(by_slot.withColumn("_before", before).drop("words").join(sources, ["_named", "_name"]), "starts")

    lined = stored(_through(line, starts, id_col), "through")
    reached, cut = _cut(lined, total, repeats, max(1, -(-count // slot_rows)))
    wanted = docs.withColumn("_size", F.coalesce(size_col, F.lit(0)).cast("long"))
    # The narrow table serves when there is nothing else to carry along.
    again = lined if set(docs.columns) <= {id_col, source_col, size_col} else _through(
        _into_slots(_line(wanted, id_col, source_col, seed), slots), starts, id_col)
    copies = sum(F.when(_taken(F.lit(turn), reached, cut, slots), 1).otherwise(0) for turn in range(repeats))
    out = again.withColumn("copies", F.when(F.col("_size") == 0, 1).otherwise(copies).cast("int"))
    if again is lined:
        out = out.withColumn(size_col, F.col("_size"))
    return out.select(*docs.columns, "source_size", "target", "copies")


def _line(docs: DataFrame, id_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.withColumns({
        "_named": F.col(source_col).isNotNull(), "_name": F.coalesce(source_col, F.lit("")),
        "_place": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col("_size")), 11)})


def _into_slots(line: DataFrame, slots: int) -> DataFrame:
    """Neighbours in the shuffled line share a slot, so that a large source spreads over many tasks."""
    return line.withColumn("_slot", F.floor(F.col("_place") * F.lit(slots / 2**53)))


def _through(line: DataFrame, starts: DataFrame, id_col: str) -> DataFrame:
    """Words of the source up to and with each document."""
    order = Window.partitionBy("_named", "_name", "_slot").orderBy("_place", id_col, "_size").rowsBetween(
        Window.unboundedPreceding, 0)
    return line.withColumn("_within", F.sum("_size").over(order)).join(
        starts, ["_named", "_name", "_slot"]).withColumn("_through", F.col("_before") + F.col("_within"))


def _finish(turn: Column) -> Column:
    return (turn * F.col("source_size") + F.col("_through")) / F.greatest("target", F.lit(1e-9))


def _stretch(finish: Column, slots: int) -> Column:
    """Stretches of finish time that hold about as many words each."""
    return F.when(finish < 2, F.floor(finish * slots)).otherwise(2 * slots + F.floor(F.log2(finish))).cast("long")


def _rank(turn: Column) -> Column:
    return F.struct(_finish(turn).alias("finish"), (~F.col("_named")).alias("unnamed"), F.col("_name").alias("name"),
                    turn.cast("int").alias("turn"), F.col("_through").alias("through"))


def _cut(lined: DataFrame, total: int, repeats: int, slots: int) -> tuple[int, object]:
    """The stretch in which the budget ends, and the last copy taken there."""
    copies = (lined.filter("_size > 0").withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumns({"rank": _rank(F.col("_turn")), "stretch": _stretch(_finish(F.col("_turn")), slots)})
              .select("stretch", "rank", "_size"))
    sums = copies.groupBy("stretch").agg(F.sum("_size").alias("words"))
    ends = sums.withColumn("end", F.sum("words").over(Window.orderBy("stretch"))).filter(F.col("end") >= total)
    first = ends.orderBy("stretch").first()
    if first is None:
        return 1 << 62, None
    room = total - (first["end"] - first["words"])
    inside = copies.filter(F.col("stretch") == first["stretch"]).withColumn(
        "sum", F.sum("_size").over(Window.partitionBy("stretch").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))
    return first["stretch"], inside.filter(F.col("sum") <= room).agg(F.max("rank")).first()[0]


def _taken(turn: Column, reached: int, cut: object, slots: int) -> Column:
    stretch = _stretch(_finish(turn), slots)
    if cut is None:
        return stretch < reached
    last = F.struct(F.lit(cut["finish"]).alias("finish"), F.lit(cut["unnamed"]).alias("unnamed"), F.lit(cut["name"]).alias("name"),
                    F.lit(cut["turn"]).alias("turn"), F.lit(cut["through"]).cast("long").alias("through"))
    return (stretch < reached) | ((stretch == reached) & (_rank(turn) <= last))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from each document of the whole corpus."""
    docs = documents(spark, data_dir).select("doc_id", "source", count_words("text").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
