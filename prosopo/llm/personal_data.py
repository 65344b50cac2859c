"""Personal data in texts, by fixed forms and by contexts learnt from them.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual forms are
found by patterns and checks. They are also seeds: the words around them become lexical
patterns, and a pattern is trusted as far as what it surrounds is known to be of one kind.
Trusted patterns then reveal identifiers in other forms, which in turn support more
patterns. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prosopo.llm.tables import documents, stored

KINDS = ("email", "ip", "card", "phone")

# Forms of the four kinds. Possessive quantifiers and the anchors before the first part
# change no match; they keep the search linear in texts with very long unbroken runs.
_FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A run of words that looks like an identifier: it begins with one that has a digit or an @,
#: and goes on with words that begin with a digit.
_MENTION = (r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
            r"(?:\x20\(?[0-9][^\x20\x09-\x0D]*+)*+")
# Forms that an identifier of each kind can also take, once its context speaks for it.
_LOOSE = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){3,7}$",
    "card": r"^[0-9]{4}(?:[./_][0-9]{4}){3}$",
    "phone": r"^\(?[0-9][0-9() ./-]{5,18}[0-9]$",
}


def _digits(value: str | Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: str) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = F.transform(F.split(value, "[.]"), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(part, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _last_words(text: Column, n: int) -> Column:
    return F.substring_index(F.rtrim(F.regexp_replace(text, r"[\x20\x09-\x0D]++", " ")), " ", -n)


def _first_word(text: Column) -> Column:
    return F.regexp_extract(text, r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++)", 1)


def _found(texts: DataFrame, forms: dict[str, str], contexts: bool = False) -> DataFrame:
    """Every match of each form: ``row, kind, start, value``. With ``contexts``, ``before`` has the two
    words before it and ``after`` the word behind, back to the last match and on to the next.

    Splitting a text by a form gives the stretches between its matches, whose lengths tell
    where each match starts."""
    def around(i: Column) -> list[Column]:
        gaps = F.col("m.gaps")
        return [_last_words(gaps[i], 2).alias("before"), _first_word(gaps[i + 1]).alias("after")] if contexts else []

    each = [F.struct(F.lit(kind).alias("kind"), F.split("text", form, -1).alias("gaps"),
                     F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("values")) for kind, form in forms.items()]
    matches = (texts.select("row", F.explode(F.array(*each)).alias("m")).filter(F.size("m.values") > 0)
               .select("row", "m.kind", F.posexplode(F.transform("m.values", lambda v, i: F.struct(
                   v.alias("value"), F.length(F.col("m.gaps")[i]).alias("gap"), *around(i))))))
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("col.gap") + F.length("col.value")).over(so_far)
    return matches.select("row", "kind", (end - F.length("col.value")).cast("long").alias("start"), "col.value",
                          *(["col.before", "col.after"] if contexts else []))


def known_forms(texts: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of all personal data in the usual forms. Matches that fail
    their kind's check are dropped."""
    found = _found(texts, _FORMS)
    valid = F.coalesce(*[F.when(F.col("kind") == kind, _valid(kind, "value")) for kind in KINDS])
    return found.filter(valid).select("row", "kind", "start", (F.col("start") + F.length("value")).alias("end"))


def learnt_forms(texts: DataFrame, support: float = 5.0, trust: float = 0.8) -> DataFrame:
    """``row, kind, start, end`` of identifiers in other forms that trusted contexts reveal.

    A pattern is the word before, the two words before or the word after a mention. Its score
    for a kind is the summed score of its distinct instances over their number; instances
    with a usual form that passes its kind's check score 1. With a score of ``trust`` and a sum of
    ``support`` it is trusted, and passes its score on to instances that have a loose form of the
    kind. Rounds go on until one reveals nothing new."""
    known = [F.when(F.exists(F.regexp_extract_all("value", F.lit(form), F.lit(0)), partial(_valid, kind)), kind)
             for kind, form in _FORMS.items()]
    core = F.regexp_replace("value", r"^[\"'<\[{]+|[\"'>\]},;:.!?]+$", "")
    loose = F.array_compact(F.array(*[F.when(F.col("core").rlike(form), F.lit(kind)) for kind, form in _LOOSE.items()]))
    words = F.regexp_extract_all(F.lower("before"), F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0))
    after = F.lower("after")
    patterns = F.array(F.concat(F.lit("1 "), F.get("words", F.size("words") - 1)),
                       F.when(F.size("words") > 1, F.concat(F.lit("2 "), F.array_join(F.slice("words", -2, 2), " "))),
                       F.when(after != "", F.concat(F.lit("> "), after)))
    mentions = stored(_found(texts, {"mention": _MENTION}, contexts=True).withColumns({"known": F.coalesce(*known), "core": core, "words": words})
                      .select("row", "core", "known", (F.col("start") + F.instr("value", F.col("core")) - 1).alias("start"),
                              F.when(F.col("known").isNull(), loose).alias("loose"), F.array_compact(patterns).alias("patterns")), "mentions")

    graph = stored(mentions.select(F.explode("patterns").alias("pattern"), "core", "known", "loose").distinct(), "graph")
    seeds = graph.filter("known is not null").select("core", F.col("known").alias("kind"), F.lit(1.0).alias("score")).distinct()
    sizes = graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= support)
    unknown = graph.filter(F.size("loose") > 0).select("pattern", "core", F.explode("loose").alias("kind"))
    scores, before, found = seeds, -1, 0
    while found > before:
        trusted = (graph.select("pattern", "core").join(scores, "core").groupBy("pattern", "kind")
                   .agg(F.sum("score").alias("sum")).join(sizes, "pattern").withColumn("trust", F.col("sum") / F.col("n"))
                   .filter((F.col("trust") >= trust) & (F.col("sum") >= support)).select("pattern", "kind", "trust"))
        revealed = stored(unknown.join(trusted, ["pattern", "kind"]).groupBy("core", "kind").agg(
            F.max("trust").alias("score")), "revealed")
        scores = seeds.union(revealed)
        before, found = found, revealed.count()
    best = revealed.groupBy("core").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return (mentions.filter(F.size("loose") > 0).join(best, "core")
            .select("row", "kind", "start", (F.col("start") + F.length("core")).alias("end")))


def _spans(texts: DataFrame) -> DataFrame:
    """All spans of each row that has any, in order, each with the end of those before it."""
    spans = known_forms(texts).withColumn("known", F.lit(True)).union(learnt_forms(texts).withColumn("known", F.lit(False)))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    earlier = Window.partitionBy("row").orderBy("start", "end", place).rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy("row")
            .agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "start", "end", "kind", "known", "covered"))).alias("spans")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every text: one row per row of ``docs`` with the id and ``spans``.

    ``spans`` is an array of structs with ``kind``, ``start``, ``end`` (in code points) and
    ``known`` (found in a usual form), ordered by kind as in ``KINDS`` and then by start. A null
    or empty text has none. Rows with the same id each have their own. Other columns of
    ``docs`` are not read.
    """
    likely = F.when(F.col(text_col).rlike("[0-9@]"), F.col(text_col))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), likely.alias("text")), "texts")
    found = _spans(rows.filter("text is not null"))
    none = F.array().cast(found.schema["spans"].dataType)
    return rows.drop("text").join(found, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together, named by the first. Rows, other columns and texts
    without personal data stay as they are; null stays null."""
    likely = F.coalesce(F.col(text_col).rlike("[0-9@]"), F.lit(False))
    rows = stored(docs.filter(likely).select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                                             F.struct(*docs.columns).alias("doc")), "texts")
    joined = rows.join(_spans(rows.select("row", "text")), "row", "left")
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                    s["kind"].alias("kind"), s["covered"].alias("covered"))))
    pieces = F.transform(by_start, lambda s: F.when(s["start"] >= s["covered"], F.concat(
        F.substring("text", s["covered"].cast("int") + 1, (s["start"] - s["covered"]).cast("int")),
        F.lit("<"), s["kind"], F.lit(">"))).otherwise(""))
    rest = F.substring("text", F.array_max(F.transform("spans", lambda s: s["end"])).cast("int") + 1, F.length("text"))
    clean = F.coalesce(F.concat(F.array_join(pieces, ""), rest), F.col("text"))
    masked = joined.select(*[clean.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
    return docs.filter(~likely).union(masked)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole corpus: counts and digest of the usual forms, and all spans."""
    found = personal_data(documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["known"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
