"""Office rows of the three person sources, and the date and name jobs over them.

Year bounds and sort keys are computed by the rule chains of :mod:`prosopo.functions.dates`
in the scan stage; the diocese table is tiny and joins by broadcast, so importing offices
needs one shuffle only where a person key is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import casefold, clean, clean_strings, upper_first
from ..functions.dates import NOT_FOUND_KEY, add_sort_key, add_year_bounds, period_key
from ..operators.keys import dense_rank, last_per_key
from ..session import materialize
from ..sources.tables import load

UNKNOWN = NOT_FOUND_KEY


def add_office_sort_key(df: DataFrame, begin: str = "date_begin", end: str = "date_end",
                        out: str = "date_sort_key") -> DataFrame:
    """Adds the sort key of the begin text, or of the end text when the begin is unknown."""
    df = add_sort_key(df, begin, "__kb")
    df = add_sort_key(df, F.when(F.col("__kb") == NOT_FOUND_KEY, F.col(end)), "__ke")
    return df.withColumn(out, period_key(F.col("__kb"), F.col("__ke"), "fallback")).drop("__kb", "__ke")


def with_office_dates(df: DataFrame) -> DataFrame:
    """Adds ``num_date_begin``, ``num_date_end``, ``date_sort_key`` and, for jobs that let a
    missing end fall back to the begin text, ``begin_upper``."""
    df = add_year_bounds(add_year_bounds(df, "date_begin", "__b"), "date_end", "__e")
    df = df.withColumns({"num_date_begin": F.col("__b_lower"), "num_date_end": F.col("__e_upper"),
                         "begin_upper": F.col("__b_upper")})
    df = df.drop("__b_lower", "__b_upper", "__b_rule", "__e_lower", "__e_upper", "__e_rule")
    return add_office_sort_key(df)


def diocese_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(__dkey, diocese_id)``: lower-cased cleaned diocese names, smallest id per name."""
    d = load(spark, data_dir, "diocese_source")
    return (d.select(casefold(clean("name")).alias("__dkey"), "diocese_id")
            .groupBy("__dkey").agg(F.min("diocese_id").alias("diocese_id")))


def _cleaned_with_role(raw: DataFrame) -> DataFrame:
    """The cleaned office rows and ``role``, the repaired form of the role name as it stands in the source."""
    return clean_strings(raw.withColumn("role", role_clean("role_name")), raw.columns)


def _source_offices(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return _cleaned_with_role(load(spark, data_dir, "office_source")).filter(F.col("person_kind") == kind)


def _person_ids(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    if kind == "canon":
        return load(spark, data_dir, "canon_source").select(F.col("id_canon").alias("person_id")).distinct()
    return load(spark, data_dir, "bishop_source").select(F.col("id_bishop").alias("person_id"))


def _with_diocese(spark: SparkSession, data_dir: str, o: DataFrame) -> DataFrame:
    return (o.withColumn("__dkey", casefold("diocese_name"))
            .join(diocese_names(spark, data_dir), "__dkey", "left").drop("__dkey"))


CANON_OFFICE_COLUMNS = ["office_id", "person_id", "role_name", "role_norm_id", "diocese_id", "diocese_name",
                        "institution_id", "institution_name", "date_begin", "date_end", "num_date_begin",
                        "num_date_end", "date_sort_key"]
BISHOP_OFFICE_COLUMNS = ["office_id", "person_id", "role_name", "diocese_id", "diocese_name",
                         "institution_id", "date_begin", "date_end", "num_date_begin", "num_date_end",
                         "date_sort_key"]
REGISTER_OFFICE_COLUMNS = ["office_id", "person_id", "role_name", "diocese_name", "institution_id",
                           "institution_name", "date_begin", "date_end", "num_date_begin", "num_date_end",
                           "date_sort_key"]


def _wanted_offices(offices: DataFrame, kind: str, wanted: DataFrame | None) -> DataFrame:
    """The offices that agree with a row of ``wanted`` in all its columns; all of them without it."""
    if wanted is None:
        return offices
    if "person_kind" in wanted.columns:
        wanted = wanted.filter(F.col("person_kind") == kind).drop("person_kind")
    return offices.join(wanted, wanted.columns, "left_semi")


def source_office_records(spark: SparkSession, data_dir: str, kind: str, wanted: DataFrame | None = None) -> DataFrame:
    """Offices of one kind whose person exists, with keys, years and sort key, and every
    cleaned source column kept. ``wanted`` limits them as in :func:`person_offices`."""
    o = _source_offices(spark, data_dir, kind).join(_person_ids(spark, data_dir, kind), "person_id", "left_semi")
    o = _wanted_offices(o, kind, wanted)
    o = _with_diocese(spark, data_dir, o).withColumn("institution_id", F.col("monastery_id"))
    return with_office_dates(o)


def import_canon_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed canon offices with diocese, institution, year bounds and sort key."""
    return source_office_records(spark, data_dir, "canon").select(*CANON_OFFICE_COLUMNS)


def import_bishop_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed bishop offices with diocese, year bounds and sort key."""
    return source_office_records(spark, data_dir, "bishop").select(*BISHOP_OFFICE_COLUMNS)


def offices_of_unknown_persons(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Report: office rows of one kind whose person is missing from its source."""
    return _source_offices(spark, data_dir, kind).join(
        _person_ids(spark, data_dir, kind), "person_id", "left_anti").select("office_id", "person_id")


def unmatched_diocese_names(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Report: distinct cleaned diocese names of one kind's offices with no diocese."""
    o = source_office_records(spark, data_dir, kind)
    return o.filter(F.col("diocese_name").isNotNull() & F.col("diocese_id").isNull()) \
        .groupBy("diocese_name").agg(F.count(F.lit(1)).alias("n"))


def register_office_records(spark: SparkSession, data_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """Live register offices, one per office id, of live persons; cleaned, with years.
    ``wanted`` limits them as in :func:`person_offices`."""
    raw = load(spark, data_dir, "register_office").filter(~F.col("deleted")).select(
        "office_id", "person_id", "role_name", "date_begin", "date_end", "diocese_name", "institution_name",
        "monastery_id", "changed_at")
    persons = load(spark, data_dir, "register_person").filter(~F.col("deleted")).select("person_id")
    newest = _wanted_offices(last_per_key(raw, ["office_id"], [F.col("changed_at")]), "register", wanted)
    o = _cleaned_with_role(newest.join(persons, "person_id", "left_semi"))
    return with_office_dates(o.withColumn("institution_id", F.col("monastery_id")))


def import_register_offices(spark: SparkSession, data_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """One live keyed office record per register office. ``wanted`` limits them as in :func:`person_offices`."""
    return register_office_records(spark, data_dir, wanted).select(*REGISTER_OFFICE_COLUMNS)


OFFICE_COLUMNS = ["office_id", "person_id", "role_name", "role", "diocese_name", "institution_id", "num_date_begin",
                  "num_date_end", "date_sort_key"]


def person_offices(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = ("canon", "register", "bishop"),
                   wanted: DataFrame | None = None) -> DataFrame:
    """The imported offices of the chosen kinds of persons in one table, with ``person_kind``.

    ``wanted`` names the persons (``person_kind, person_id``) or institutions (``monastery_id``) whose
    offices a job needs. The others are left out before their texts are cleaned and their dates read.

    The table is checkpointed: jobs read it several times, and a filter on years that Spark
    pushed below the date rules would repeat their whole expression tree."""
    parts = [(register_office_records(spark, data_dir, wanted) if kind == "register" else source_office_records(spark, data_dir, kind, wanted))
             .select(F.lit(kind).alias("person_kind"), *OFFICE_COLUMNS) for kind in kinds]
    return materialize(reduce(DataFrame.unionByName, parts))


def with_years(offices: DataFrame) -> DataFrame:
    """Adds ``first`` and ``last``, the years an office ran: a missing one takes the other, reversed ones are swapped."""
    years = F.col("num_date_begin"), F.col("num_date_end")
    return offices.withColumns({"first": F.least(*years), "last": F.greatest(*years)})


# ---------------------------------------------------------------- date jobs

def resolve_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper year and the deciding rule of both office date texts."""
    o = load(spark, data_dir, "office_source").select("office_id", "date_begin", "date_end")
    o = add_year_bounds(add_year_bounds(o, "date_begin", "begin"), "date_end", "end")
    return o.select("office_id", "begin_lower", "begin_upper", "begin_rule", "end_lower", "end_upper", "end_rule")


def date_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological sort key of every office's begin text."""
    o = load(spark, data_dir, "office_source").select("office_id", "date_begin")
    return add_sort_key(o, "date_begin", "sort_key")


def period_sort_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Begin and end keys combined by the fallback and the earliest mode."""
    o = load(spark, data_dir, "office_source").select("office_id", "date_begin", "date_end")
    o = add_sort_key(add_sort_key(o, "date_begin", "kb"), "date_end", "ke")
    return o.select("office_id", period_key(F.col("kb"), F.col("ke"), "fallback").alias("key_fallback"),
                    period_key(F.col("kb"), F.col("ke"), "earliest").alias("key_earliest"))


def resolve_periods(spark: SparkSession, data_dir: str, fallback: bool = False) -> DataFrame:
    """Numeric begin and end year of every register office; with ``fallback`` a missing
    end takes the upper year of the begin text."""
    o = load(spark, data_dir, "register_office").select("office_id", "date_begin", "date_end").dropDuplicates()
    o = add_year_bounds(add_year_bounds(o, "date_begin", "b"), "date_end", "e")
    end = F.coalesce(F.col("e_upper"), F.col("b_upper")) if fallback else F.col("e_upper")
    return o.select("office_id", F.col("b_lower").alias("num_date_begin"), end.alias("num_date_end"))


AUDITED = [
    ("office_source", ["date_begin", "date_end"]),
    ("register_office", ["date_begin", "date_end"]),
    ("canon_source", ["date_birth", "date_death", "date_first_attested", "date_last_attested"]),
]


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts that match no rule or only the bare-number fallback, with frequency.

    Each table's date columns are unpivoted to ``(column_name, text)`` and counted per
    distinct text first (a partial aggregation), so the rule chain runs once per distinct
    text instead of once per row. The outcome is filtered after a second aggregation, which
    keeps the rule expressions out of the pushed-down filter.
    """
    parts = []
    for table, cols in AUDITED:
        t = load(spark, data_dir, table).select(*cols)
        long = t.unpivot([], cols, "column_name", "raw").filter(F.col("raw").isNotNull())
        counted = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.withColumn("table_name", F.lit(table)))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    stripped = F.regexp_replace(F.col("raw"), r"^[† ]+|[† ]+$", "")
    x = add_year_bounds(allc.withColumn("text", stripped), "raw", "__y")
    g = (x.groupBy("table_name", "column_name", "text")
         .agg(F.sum("n").alias("n"), F.max(F.coalesce(F.col("__y_rule"), F.lit(0))).alias("r")))
    return (g.filter((F.col("text") != "") & F.col("r").isin(0, 15))
            .select("table_name", "column_name", "text",
                    F.when(F.col("r") == 15, F.lit("fallback")).otherwise(F.lit("none")).alias("outcome"),
                    F.col("n").cast("bigint").alias("n")))


# ---------------------------------------------------------------- names and keys

ROLE_RECODE = {"Dom-Herr": "Domherr", "Domkapitular": "Domherr"}


def role_clean(c) -> Column:
    """Cleaned role name without a leading cross, first letter upper-cased, then recoded."""
    x = F.regexp_replace(clean(c), r"^†(?U)\s*", "")
    x = upper_first(x)
    for old, new in ROLE_RECODE.items():
        x = F.regexp_replace(x, rf"\A{old}\z", new)
    return x


def recode_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired role names of every office row of both office tables."""
    parts = []
    for table in ("office_source", "register_office"):
        t = load(spark, data_dir, table).select("office_id", "role_name")
        parts.append(t.select(F.lit(table).alias("source"), "office_id", "role_name",
                              role_clean("role_name").alias("role_clean")))
    x = parts[0].unionByName(parts[1])
    return x.withColumn("changed", ~F.col("role_clean").eqNullSafe(F.col("role_name")))


def lookup_dioceses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned diocese name of the office tables with its diocese id.

    A name matches ignoring case, else after dropping a leading ``Bistum``. Names are
    counted first, so the lookup runs over distinct names only.
    """
    names = None
    for table in ("office_source", "register_office"):
        t = load(spark, data_dir, table).select(clean("diocese_name").alias("diocese_name"))
        names = t if names is None else names.unionByName(t)
    counted = names.filter(F.col("diocese_name").isNotNull()).groupBy("diocese_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    dio = diocese_names(spark, data_dir)
    direct = dio.select(F.col("__dkey").alias("__k1"), F.col("diocese_id").alias("__d1"))
    bare = dio.select(F.col("__dkey").alias("__k2"), F.col("diocese_id").alias("__d2"))
    x = counted.withColumns({"__k1": casefold("diocese_name"),
                             "__k2": casefold(F.regexp_replace("diocese_name", r"(?iu)^Bistum ", ""))})
    x = x.join(direct, "__k1", "left").join(bare, "__k2", "left")
    return x.select("diocese_name", F.coalesce("__d1", "__d2").alias("diocese_id"),
                    F.col("n").cast("bigint").alias("n"))


def offices_without_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Office rows whose person is missing from its person source (deleted flags ignored)."""
    o = load(spark, data_dir, "office_source")
    canons = load(spark, data_dir, "canon_source").select(F.col("id_canon").alias("person_id")).distinct()
    bishops = load(spark, data_dir, "bishop_source").select(F.col("id_bishop").alias("person_id"))
    oc = o.filter(F.col("person_kind") == "canon").join(canons, "person_id", "left_anti")
    ob = o.filter(F.col("person_kind") == "bishop").join(bishops, "person_id", "left_anti")
    other = o.filter(~F.col("person_kind").isin("canon", "bishop"))
    src = oc.unionByName(ob).unionByName(other).select(
        F.lit("office_source").alias("source"), "office_id", "person_id")
    reg = (load(spark, data_dir, "register_office").select("office_id", "person_id").dropDuplicates()
           .join(load(spark, data_dir, "register_person").select("person_id"), "person_id", "left_anti")
           .select(F.lit("register_office").alias("source"), "office_id", "person_id"))
    return src.unionByName(reg)


def allocate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New consecutive keys for register offices above the largest source office key."""
    top = (import_canon_offices(spark, data_dir).select("office_id")
           .unionByName(import_bishop_offices(spark, data_dir).select("office_id"))
           .agg(F.max("office_id")).first()[0]) or 0
    reg = import_register_offices(spark, data_dir).select("office_id")
    return dense_rank(reg, "office_id", "new_id", start=int(top) + 1).select("office_id", "new_id")
