"""Public pages of places, and the places that office lists mean by a name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean, strip_blank
from ..functions.points import degree_distance
from ..session import materialize
from ..sources.tables import load
from .institutions import flatten_place_names, import_institutions, import_place_features
from .offices import lookup_dioceses
from .places import assign_birthplaces, import_gazetteer, import_place_labels
from .publishing import open_store, publish

INSTITUTION_FIELDS = ["institution_id", "name", "num_date_begin", "num_date_end"]
LISTS = {"names": "label", "pids": "pid", "institutions": "institution", "seat_of": "diocese_id"}


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known about places, one fact a row: ``geonames_id`` and one filled column."""
    gazetteer = import_gazetteer(spark, data_dir)
    features = materialize(import_place_features(spark, data_dir).filter(F.col("geonames_id").isNotNull()).select("geonames_id", "pid"))
    toponyms = flatten_place_names(spark, data_dir).join(features, "pid").select("geonames_id", strip_blank("name").alias("label"))
    labels = import_place_labels(spark, data_dir).select("geonames_id", strip_blank("label").alias("label"))
    parts = [
        gazetteer.select("geonames_id", F.struct("name", "kind").alias("place")),
        features,
        labels.union(toponyms).filter(F.col("label").isNotNull()),
        import_institutions(spark, data_dir).select(F.col("place_id").alias("geonames_id"), F.struct(*INSTITUTION_FIELDS).alias("institution")),
        load(spark, data_dir, "diocese_source").select(F.col("seat_place_id").alias("geonames_id"), "diocese_id"),
        assign_birthplaces(spark, data_dir).select(F.col("place_id").alias("geonames_id"), "priest_id").distinct()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter(F.col("geonames_id").isNotNull())


def load_place_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One record per gazetteer place: its names, fetched places, monasteries through time, the
    dioceses seated there and how many priests were born there.

    All facts are gathered by place in one aggregation. Lists are distinct, ascending and empty where
    there is nothing. Fetched places, monasteries and seats at places that the gazetteer selection
    lacks are reported in ``unknown_place``."""
    gathered = materialize(_facts(spark, data_dir).groupBy("geonames_id").agg(
        F.max("place").alias("place"), F.count("priest_id").alias("n_priests_born"),
        *[F.sort_array(F.collect_set(column)).alias(name) for name, column in LISTS.items()]))
    lost = gathered.filter(F.col("place").isNull())
    pointers = {"fetched_place": F.col("pids"), "institution": F.transform("institutions", lambda x: x["institution_id"].cast("string")),
                "diocese": F.col("seat_of").cast("array<string>")}
    return publish(open_store(spark, root), "place", {
        "place_record": gathered.filter(F.col("place").isNotNull()).select(
            "geonames_id", "place.name", "place.kind", "names", "pids", "institutions", "seat_of", "n_priests_born"),
        "unknown_place": reduce(DataFrame.union, [
            lost.select(F.lit(source).alias("source"), F.explode(F.array_distinct(ids)).alias("subject"), "geonames_id")
            for source, ids in pointers.items()])})


def _named_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(place_name, diocese_id, n_offices)`` of all listed and live register offices with a place name.

    Offices are counted by their spelling first, so a frequent name gathers no rows anywhere."""
    columns = [clean(c).alias(c) for c in ("place_name", "diocese_name")]
    listed = load(spark, data_dir, "office_source").select(*columns)
    live = load(spark, data_dir, "register_office").filter(~F.col("deleted")).select("office_id", *columns)
    exported = live.groupBy("office_id").agg(F.min(F.struct("place_name", "diocese_name")).alias("o")).select("o.*")
    counted = (listed.union(exported).filter(F.col("place_name").isNotNull()).groupBy("place_name", "diocese_name")
               .agg(F.count(F.lit(1)).alias("n")))
    return (counted.join(lookup_dioceses(spark, data_dir).select("diocese_name", "diocese_id"), "diocese_name", "left")
            .groupBy("place_name", "diocese_id").agg(F.sum("n").alias("n_offices")))


def resolve_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer place that each place name of the office lists means, by the office's diocese.

    Candidates bear the name among their labels, whatever its case. With a diocese the nearest one
    is taken, the smallest id among equally near ones. Without a diocese, or one without
    coordinates, the name must be unambiguous."""
    names = materialize(_named_offices(spark, data_dir))
    places = import_gazetteer(spark, data_dir).filter(F.col("kind") == "place").select("geonames_id", "longitude", "latitude")
    labels = import_place_labels(spark, data_dir).select(F.lower("label").alias("key"), "geonames_id").distinct()
    wanted = labels.join(names.select(F.lower("place_name").alias("key")).distinct(), "key").join(places, "geonames_id")
    seats = load(spark, data_dir, "diocese_source").select("diocese_id", F.col("longitude").alias("d_lon"), F.col("latitude").alias("d_lat"))
    found = (names.withColumn("key", F.lower("place_name")).join(seats, "diocese_id", "left").join(wanted, "key", "left")
             .withColumn("distance", degree_distance("d_lon", "d_lat", "longitude", "latitude")))
    best = found.groupBy("place_name", "diocese_id").agg(
        F.first("n_offices").alias("n_offices"), F.count("geonames_id").alias("n_candidates"), F.min("geonames_id").alias("only"),
        F.min(F.when(F.col("distance").isNotNull(), F.struct("distance", "geonames_id"))).alias("near"))
    sole = F.when(F.col("n_candidates") == 1, F.col("only"))
    return best.select("place_name", "diocese_id", "n_offices", "n_candidates", F.coalesce("near.geonames_id", sole).alias("geonames_id"),
                       F.col("near.distance").alias("distance"))
