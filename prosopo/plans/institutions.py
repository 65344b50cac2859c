"""Institutions and place features from fetched JSON documents, and the jobs that place
offices in space: office locations, the location valid at an office's midpoint, and the
diocese seats carried over to place features.

Documents are parsed with ``from_json`` against a declared schema and flattened with
``explode``; the current document per object is one partial aggregation. Office-to-location
matching is an equi-join on the institution id with the date test as a join condition,
followed by a ``min`` over a struct, so a large institution never gathers its offices in one
task beyond what the join itself partitions.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import strip_blank
from ..operators.keys import positions_within
from ..session import materialize
from ..sources.documents import (estimate_periods, explode_locations, failed_fetches, latest_documents,
                                 monastery_documents, place_documents, place_links, place_names, with_outcome)
from ..sources.tables import load
from .offices import import_canon_offices

ESTIMATE_MARGIN = 20
CHAPTER_PREFIX = "Domstift"


def _monasteries(spark: SparkSession, data_dir: str) -> DataFrame:
    return monastery_documents(latest_documents(load(spark, data_dir, "fetched_doc"), "monastery"))


def institution_locations(spark: SparkSession, data_dir: str, margin: int = ESTIMATE_MARGIN) -> DataFrame:
    """Online monasteries with one row per location (a null row when there is none)."""
    docs = _monasteries(spark, data_dir).filter(F.col("status") == "online")
    x = explode_locations(docs)
    begin, end = estimate_periods(F.col("begin_tpq"), F.col("begin_taq"), F.col("end_tpq"), F.col("end_taq"), margin)
    return x.withColumns({
        "is_chapter": F.coalesce(F.col("name").startswith(CHAPTER_PREFIX), F.lit(False)),
        "num_date_begin": begin, "num_date_end": end,
    })


INSTITUTION_COLUMNS = ["institution_id", "name", "is_chapter", "location_id", "place_id", "place_name",
                       "location_name", "begin_tpq", "begin_taq", "end_tpq", "end_taq", "num_date_begin",
                       "num_date_end"]


def import_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution places of the latest online monastery documents with estimated years."""
    return institution_locations(spark, data_dir).select(*INSTITUTION_COLUMNS)


def unusable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: fetches that failed or whose body does not parse, with the reason."""
    return failed_fetches(load(spark, data_dir, "fetched_doc"))


_COMPARED = ("name", "patrocinium", "status")
_LOCATION_TEXTS = ("placeName", "locationName")


def _comparable(fetched: DataFrame) -> DataFrame:
    """Usable monastery documents in the order of their fetching, with texts trimmed and locations that have an id."""
    good = with_outcome(fetched.filter(F.col("endpoint") == "monastery")).filter("good")
    docs = positions_within(monastery_documents(good.select("endpoint", "object_id", "doc_id", "fetched_at", "body"), keep=["fetched_at"]),
                            "object_id", ["fetched_at", "doc_id"])

    def tidy(location: Column) -> Column:
        return reduce(lambda place, c: place.withField(c, strip_blank(location[c])), _LOCATION_TEXTS, location)
    known = F.filter(F.coalesce("locations", F.array()), lambda place: place["monasteryLocationId"].isNotNull())
    return docs.select("object_id", "doc_id", "position", *[strip_blank(c).alias(c) for c in _COMPARED],
                       F.array_distinct(F.transform(known, tidy)).alias("locations"))


def institution_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each monastery's record since it was last fetched, one row per difference.

    ``name``, ``patrocinium`` and ``status`` give both values. Locations are compared by their id, which
    ``location_added``, ``location_dropped`` and ``location_changed`` name."""
    docs = materialize(_comparable(load(spark, data_dir, "fetched_doc")))
    before = docs.select("object_id", (F.col("position") + 1).alias("position"), *[F.col(c).alias(f"old_{c}") for c in (*_COMPARED, "locations")])
    pairs = docs.join(before, ["object_id", "position"])

    def ids(column: str) -> Column:
        return F.array_distinct(F.transform(column, lambda place: place["monasteryLocationId"]))

    def under(column: str, number: Column) -> Column:
        return F.array_sort(F.filter(column, lambda place: place["monasteryLocationId"] == number))
    changed = F.filter(F.array_intersect(ids("locations"), ids("old_locations")), lambda n: under("locations", n) != under("old_locations", n))
    places = {"location_added": F.array_except(ids("locations"), ids("old_locations")),
              "location_dropped": F.array_except(ids("old_locations"), ids("locations")), "location_changed": changed}
    no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def difference(field: str, number: Column) -> Column:
        old, new = (F.col(f"old_{field}"), F.col(field)) if field in _COMPARED else (no_text, no_text)
        return F.struct(F.lit(field).alias("field"), number.alias("location_id"), old.alias("old_value"), new.alias("new_value"))
    texts = [F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), difference(c, no_id)) for c in _COMPARED]
    found = F.concat(F.array_compact(F.array(*texts)), *[
        F.transform(numbers, partial(difference, field)) for field, numbers in places.items()])
    return pairs.select("object_id", "doc_id", F.inline(found))


def chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(institution_id, chapter)``: the cathedral chapters among the institutions."""
    return (import_institutions(spark, data_dir).filter("is_chapter")
            .select("institution_id", F.col("name").alias("chapter")).distinct())


def estimate_location_periods(spark: SparkSession, data_dir: str, margin: int = ESTIMATE_MARGIN) -> DataFrame:
    """Estimated begin and end year of every institution location."""
    return institution_locations(spark, data_dir, margin).filter(F.col("location_id").isNotNull()).select(
        "location_id", "num_date_begin", "num_date_end")


def flatten_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monastery documents of the institutions named in register offices, flattened.

    Every wanted id keeps a row: with its locations, with one null location row when the
    document has none, or with all fields null when no usable document exists.
    """
    wanted = (load(spark, data_dir, "register_office").select(F.col("monastery_id"))
              .filter(F.col("monastery_id").isNotNull()).distinct())
    docs = _monasteries(spark, data_dir).select(
        F.col("object_id").try_cast("bigint").alias("monastery_id"), "name", "patrocinium", "locations")
    x = explode_locations(wanted.join(docs, "monastery_id", "left"), id_col="monastery_id")
    return x.select("monastery_id", "name", "patrocinium", "location_id", F.col("place_id").alias("geonames_id"),
                    "place_name", "location_name", "latitude", "longitude", "begin_tpq", "end_tpq")


# ---------------------------------------------------------------- place features


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_documents(latest_documents(load(spark, data_dir, "fetched_doc"), "place"))


def import_place_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One place row per latest place document: title, point, link and name counts."""
    p = _places(spark, data_dir)
    gn = F.filter(F.coalesce(F.col("links"), F.array()), lambda l: l["identifier"].startswith("gn:"))
    first_gn = F.get(gn, 0)["identifier"]
    return p.select(
        "pid", "title", "longitude", "latitude",
        F.coalesce(F.size("links"), F.lit(0)).cast("int").alias("n_links"),
        F.coalesce(F.size("names"), F.lit(0)).cast("int").alias("n_names"),
        F.regexp_extract(first_gn, r"^gn:\s*([0-9]+)", 1).try_cast("bigint").alias("geonames_id"))


def flatten_place_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link of every latest place document, or one null-link row."""
    return place_links(_places(spark, data_dir))


def flatten_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per toponym of every latest place document; an empty one takes the title."""
    return place_names(_places(spark, data_dir))


def remap_diocese_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diocese's seat with its gazetteer name and the place feature linking to it."""
    d = load(spark, data_dir, "diocese_source").select("diocese_id", "seat_place_id")
    g = load(spark, data_dir, "gazetteer_place").select(F.col("geonames_id").alias("seat_place_id"),
                                                       F.col("name").alias("seat_name"))
    links = (flatten_place_links(spark, data_dir).filter(F.col("identifier").startswith("gn:"))
             .groupBy("identifier").agg(F.min("pid").alias("place_pid")))
    x = d.join(g, "seat_place_id", "left").withColumn(
        "identifier", F.concat(F.lit("gn:"), F.col("seat_place_id").cast("string")))
    return x.join(links, "identifier", "left").select("diocese_id", "seat_place_id", "seat_name", "place_pid")


# ---------------------------------------------------------------- offices in space


def _overlaps(b_lo, b_hi, o_lo, o_hi):
    """Inclusive overlap of two year spans; a null bound never excludes."""
    return ((o_hi.isNull() | b_lo.isNull() | (b_lo <= o_hi))
            & (o_lo.isNull() | b_hi.isNull() | (b_hi >= o_lo)))


def locate_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location of each canon office, with the rule that decided it (``step``).

    1 the office's own place name; 2 the diocese when no monastery is given; 3 the
    monastery's named locations (a single one without a date test, several filtered by
    overlap), first location name else first place name in location order; 4 the gazetteer
    name of the locations' places, under the same date rule. 0 when nothing is found.
    """
    offices = import_canon_offices(spark, data_dir)
    raw = clean_office_place(spark, data_dir)
    o = offices.join(raw, "office_id", "left").select(
        "office_id", "place_name", "diocese_name", "institution_id", "num_date_begin", "num_date_end")
    locs = import_institutions(spark, data_dir).filter(F.col("location_id").isNotNull())
    gaz = load(spark, data_dir, "gazetteer_place").select(F.col("geonames_id").alias("place_id"),
                                                          F.col("name").alias("gazetteer_name"))
    locs = locs.join(gaz, "place_id", "left").select(
        "institution_id", "location_id", "place_id", F.col("place_name").alias("l_place"),
        F.col("location_name").alias("l_location"), "gazetteer_name",
        F.col("num_date_begin").alias("l_begin"), F.col("num_date_end").alias("l_end"))
    named = locs.filter(F.col("l_location").isNotNull() | F.col("l_place").isNotNull())
    with_place = locs.filter(F.col("place_id").isNotNull())

    todo = o.filter(F.col("place_name").isNull() & F.col("institution_id").isNotNull()).select(
        "office_id", "institution_id", "num_date_begin", "num_date_end")

    def pick(cands: DataFrame, value_cols: list[str]) -> DataFrame:
        """Per office: candidates of its institution, all when there is one, else those
        overlapping the office; then the first non-null value of each column in location order."""
        n = cands.groupBy("institution_id").agg(F.count(F.lit(1)).alias("__n"))
        x = todo.join(cands, "institution_id").join(n, "institution_id")
        ok = (F.col("__n") == 1) | _overlaps(F.col("l_begin"), F.col("l_end"), F.col("num_date_begin"),
                                             F.col("num_date_end"))
        x = x.filter(ok)
        aggs = [F.min(F.when(F.col(c).isNotNull(), F.struct("location_id", c))).alias(c) for c in value_cols]
        return x.groupBy("office_id").agg(*aggs).select(
            "office_id", *[F.col(f"{c}.{c}").alias(c) for c in value_cols])

    by_name = pick(named, ["l_location", "l_place"])
    by_place = pick(with_place, ["gazetteer_name"])
    # Step 4 applies only when the monastery has no named location at all.
    has_named = named.select("institution_id").distinct().withColumn("__has_named", F.lit(True))
    x = (o.join(by_name, "office_id", "left").join(by_place, "office_id", "left")
         .join(has_named, "institution_id", "left"))
    named_value = F.coalesce("l_location", "l_place")
    step4 = F.col("__has_named").isNull() & F.col("gazetteer_name").isNotNull()
    location = (F.when(F.col("place_name").isNotNull(), F.col("place_name"))
                .when(F.col("institution_id").isNull(), F.col("diocese_name"))
                .when(named_value.isNotNull(), named_value)
                .when(step4, F.col("gazetteer_name")))
    step = (F.when(F.col("place_name").isNotNull(), 1)
            .when(F.col("institution_id").isNull(), F.when(F.col("diocese_name").isNotNull(), 2).otherwise(0))
            .when(named_value.isNotNull(), 3)
            .when(step4, 4).otherwise(0))
    return x.select("office_id", location.alias("location"), step.cast("int").alias("step"))


def clean_office_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(office_id, place_name)``: the cleaned place name of every source office row."""
    from ..functions.cleaning import clean

    return load(spark, data_dir, "office_source").select("office_id", clean("place_name").alias("place_name"))


def place_at_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each canon office at an institution, the location valid at the period's midpoint."""
    o = import_canon_offices(spark, data_dir).filter(F.col("institution_id").isNotNull()).select(
        "office_id", "institution_id", "num_date_begin", "num_date_end")
    b, e = F.col("num_date_begin"), F.col("num_date_end")
    mid = F.when(b.isNotNull() & e.isNotNull(), F.floor((b + e) / 2)).otherwise(F.coalesce(b, e))
    o = o.withColumn("mid", mid.cast("bigint"))
    locs = import_institutions(spark, data_dir).filter(F.col("location_id").isNotNull()).select(
        "institution_id", "location_id", "place_name", F.col("num_date_begin").alias("l_begin"),
        F.col("num_date_end").alias("l_end"))
    n = locs.groupBy("institution_id").agg(F.count(F.lit(1)).alias("__n"))
    fits = ((F.col("__n") == 1) | F.col("mid").isNull()
            | ((F.col("l_begin").isNull() | (F.col("l_begin") <= F.col("mid")))
               & (F.col("l_end").isNull() | (F.col("l_end") >= F.col("mid")))))
    best = (o.join(locs, "institution_id").join(n, "institution_id").filter(fits)
            .groupBy("office_id").agg(F.min(F.struct("location_id", "place_name")).alias("b")))
    return o.join(best, "office_id", "left").select(
        "office_id", F.col("b.location_id").alias("location_id"), F.col("b.place_name").alias("place_name"))
