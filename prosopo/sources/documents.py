"""Fetched JSON documents: outcome of each fetch, the latest good document per object,
and typed, flattened views of monastery and place documents.

Every fetch is one row of ``fetched_doc`` with the raw body. Objects are fetched again
later, rows arrive out of order and some fetches fail (error status, null body, truncated
JSON, an HTML error page). A fetch is *good* when its status is 200 and its body parses as
a JSON object. The current document of an object is its good fetch with the largest
``fetched_at`` (ties: highest ``doc_id``), chosen with one partial aggregation, so a hot
object never gathers all its fetches in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import strip_blank
from ..functions.identifiers import gazetteer_number

MONASTERY_SCHEMA = (
    "id bigint, name string, patrocinium string, status string, "
    "locations array<struct<monasteryLocationId: bigint, geonamesId: bigint, placeName: string, "
    "locationName: string, latitude: double, longitude: double, beginTPQ: int, beginTAQ: int, "
    "endTPQ: int, endTAQ: int>>"
)
PLACE_SCHEMA = (
    "`@id` string, properties struct<pid: string, title: string>, "
    "geometry struct<geometries: array<struct<type: string, coordinates: array<double>, citation: string>>>, "
    "links array<struct<type: string, identifier: string>>, names array<struct<toponym: string>>"
)


def failure_reason(status: Column, body: Column) -> Column:
    """Why a fetch is unusable, or null for a good fetch."""
    return (F.when(status != 200, F.concat(F.lit("status "), status.cast("string")))
            .when(body.isNull(), F.lit("null body"))
            .when(~body.rlike(r"^\s*\{"), F.lit("not a JSON object"))
            # As the only element of an array, the body is one whole value with nothing behind it.
            .when(~F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False)), F.lit("unparsable body")))


def with_outcome(fetched: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when good) and ``good``."""
    reason = failure_reason(F.col("http_status"), F.col("body"))
    return fetched.withColumn("reason", reason).withColumn("good", F.col("reason").isNull())


def latest_documents(fetched: DataFrame, endpoint: str | None = None) -> DataFrame:
    """``(endpoint, object_id, doc_id, fetched_at, body)``: the current good document of
    each object, optionally of one endpoint only."""
    df = fetched if endpoint is None else fetched.filter(F.col("endpoint") == endpoint)
    good = with_outcome(df).filter("good")
    best = good.groupBy("endpoint", "object_id").agg(
        F.max(F.struct("fetched_at", "doc_id", "body")).alias("b"))
    return best.select("endpoint", "object_id", "b.doc_id", "b.fetched_at", "b.body")


def failed_fetches(fetched: DataFrame) -> DataFrame:
    """Quarantine report: every unusable fetch with its reason."""
    return with_outcome(fetched).filter(~F.col("good")).select(
        "doc_id", "endpoint", "object_id", "fetched_at", "http_status", "reason")


def _text(c: Column) -> Column:
    return strip_blank(c)


def monastery_documents(latest: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Typed monastery documents: one row per document with its locations array, and the columns to ``keep``."""
    j = F.from_json("body", MONASTERY_SCHEMA)
    return latest.select(
        "object_id", "doc_id", *keep,
        F.coalesce(j["id"], F.col("object_id").try_cast("bigint")).alias("institution_id"),
        _text(j["name"]).alias("name"), _text(j["patrocinium"]).alias("patrocinium"),
        j["status"].alias("status"), j["locations"].alias("locations"))


def explode_locations(docs: DataFrame, id_col: str = "institution_id") -> DataFrame:
    """One row per location; a document without locations keeps one row of nulls."""
    loc = F.col("loc")
    return docs.select("*", F.explode_outer("locations").alias("loc")).select(
        *[c for c in docs.columns if c != "locations"],
        loc["monasteryLocationId"].alias("location_id"), loc["geonamesId"].alias("place_id"),
        _text(loc["placeName"]).alias("place_name"), _text(loc["locationName"]).alias("location_name"),
        loc["latitude"].alias("latitude"), loc["longitude"].alias("longitude"),
        loc["beginTPQ"].alias("begin_tpq"), loc["beginTAQ"].alias("begin_taq"),
        loc["endTPQ"].alias("end_tpq"), loc["endTAQ"].alias("end_taq"))


def estimate_periods(begin_tpq, begin_taq, end_tpq, end_taq, margin: int = 20):
    """Begin is the earliest possible year, else the latest minus ``margin``; end is the
    latest possible end, else the earliest plus ``margin``."""
    begin = F.coalesce(begin_tpq, begin_taq - margin).cast("int")
    end = F.coalesce(end_taq, end_tpq + margin).cast("int")
    return begin, end


def place_documents(latest: DataFrame) -> DataFrame:
    """Typed place documents: pid, title, point coordinates and the link and name arrays."""
    j = F.from_json("body", PLACE_SCHEMA)
    pts = F.filter(j["geometry"]["geometries"],
                   lambda g: (g["type"] == "Point") & g["citation"].isNull())
    last = F.when(F.size(pts) > 0, F.element_at(pts, -1))
    return latest.select(
        F.coalesce(j["properties"]["pid"], F.col("object_id")).alias("pid"),
        j["properties"]["title"].alias("title"),
        F.get(last["coordinates"], 0).alias("longitude"),
        F.get(last["coordinates"], 1).alias("latitude"),
        j["links"].alias("links"), j["names"].alias("names"))


def place_links(places: DataFrame) -> DataFrame:
    """One row per link, or one null-link row for a document without links."""
    return places.select("pid", "longitude", "latitude", F.explode_outer("links").alias("l")).select(
        "pid", F.col("l.type").alias("link_type"), F.col("l.identifier").alias("identifier"),
        gazetteer_number(F.col("l.identifier")).alias("geonames_id"), "longitude", "latitude")


def place_names(places: DataFrame) -> DataFrame:
    """One row per toponym; an empty or null toponym takes the title."""
    return places.select("pid", "title", F.explode("names").alias("n")).select(
        "pid", F.coalesce(F.nullif(F.col("n.toponym"), F.lit("")), F.col("title")).alias("name"))
