"""Places: gazetteer selection, alternate labels, dioceses, and the point jobs of the
ordination list (birthplace points matched to gazetteer places by distance)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import strip_blank
from ..functions.dates import add_year_bounds
from ..functions.identifiers import public_id
from ..functions.points import degree_distance, wkt_point
from ..operators.spatial import nearest, radius_matches, within_radius
from ..sources.tables import load
from .persons import DIOCESE_KIND, PRIEST_KIND

LABEL_LANGUAGES = ["de", "nl", "la", "fr", "en"]
RADIUS = 0.01
ACCEPT_BELOW = 0.007
FAR_ABOVE = 0.02
BIRTHPLACE_TOLERANCE = 0.001
LONE_FAR_ABOVE = 0.05


def import_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places (class P), monasteries (MSTY, CVNT), historic sites (HSTS) and first-level
    regions (class A, ADM1) of the gazetteer."""
    g = load(spark, data_dir, "gazetteer_place")
    fc, code = F.col("feature_class"), F.col("feature_code")
    kind = (F.when(fc == "P", "place").when(code.isin("MSTY", "CVNT"), "monastery")
            .when(code == "HSTS", "historic").when((fc == "A") & (code == "ADM1"), "region"))
    return g.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "geonames_id", "name", "kind", "country_code", "admin1_code", "latitude", "longitude", "population")


def gazetteer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country codes in use by the selected places, with their place count."""
    return import_gazetteer(spark, data_dir).filter(F.col("country_code").isNotNull()) \
        .groupBy("country_code").agg(F.count(F.lit(1)).alias("n_places"))


def import_place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate names of known places in the chosen languages plus each place's name."""
    g = load(spark, data_dir, "gazetteer_place").select("geonames_id", F.col("name").alias("__place_name"))
    lab = load(spark, data_dir, "place_label").filter(F.col("lang").isin(LABEL_LANGUAGES))
    alt = lab.join(g, "geonames_id").select("geonames_id", "lang", F.trim(F.col("label")).alias("label"),
                                            "__place_name")
    own = g.select("geonames_id", F.lit(None).cast("string").alias("lang"),
                   F.col("__place_name").alias("label"), "__place_name")
    return alt.unionByName(own).dropDuplicates(["geonames_id", "lang", "label"]).select(
        "geonames_id", "lang", "label", (F.col("label") != F.col("__place_name")).alias("differs_from_name"))


def labels_of_unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: label rows naming places absent from the gazetteer."""
    g = load(spark, data_dir, "gazetteer_place").select("geonames_id")
    return load(spark, data_dir, "place_label").join(g, "geonames_id", "left_anti")


def import_dioceses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dioceses with public id, preferred and alternative labels and founding years."""
    d = add_year_bounds(add_year_bounds(load(spark, data_dir, "diocese_source"), "date_founded", "__f"),
                        "date_dissolved", "__d")
    alt = F.filter(F.transform(F.split(F.col("labels"), ";"), lambda x: F.trim(x)), lambda x: x != "")
    return d.select(
        "diocese_id", public_id(DIOCESE_KIND, "diocese_id", 3).alias("id_public"), "name",
        F.concat(F.when(F.col("is_archdiocese"), F.lit("Erzbistum ")).otherwise(F.lit("Bistum ")),
                 F.col("name")).alias("preferred_label"),
        F.coalesce(alt, F.array().cast("array<string>")).alias("alt_labels"),
        "seat_place_id",
        F.col("__f_lower").alias("num_date_founded"),
        F.col("__d_upper").alias("num_date_dissolved"))


# ---------------------------------------------------------------- ordination list

def parse_birth_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed birthplace points of the ordination list."""
    o = load(spark, data_dir, "ordination").filter(F.col("birth_point").isNotNull())
    p = wkt_point("birth_point")
    return o.select("entry_id", "birth_point", p["longitude"].alias("longitude"),
                    p["latitude"].alias("latitude"), p["valid"].alias("valid"))


def _valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_birth_points(spark, data_dir).filter("valid").select(
        F.col("entry_id").alias("point_id"), F.col("longitude").alias("p_lon"), F.col("latitude").alias("p_lat"))


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gazetteer_place").select(
        F.col("geonames_id").alias("place_id"), F.col("longitude").alias("q_lon"), F.col("latitude").alias("q_lat"))


def radius_match_points(spark: SparkSession, data_dir: str, radius: float = RADIUS) -> DataFrame:
    """All gazetteer places within ``radius`` degrees of each valid birthplace point."""
    m = radius_matches(_valid_points(spark, data_dir), _places(spark, data_dir), radius)
    return m.select(F.col("point_id").alias("entry_id"), F.col("place_id").alias("geonames_id"),
                    "distance", "n_match")


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest gazetteer place of every valid birthplace point, with acceptance flags."""
    n = nearest(_valid_points(spark, data_dir), _places(spark, data_dir))
    return n.select(F.col("point_id").alias("entry_id"), F.col("place_id").alias("geonames_id"), "distance",
                    (F.col("distance") < ACCEPT_BELOW).alias("accepted"),
                    (F.col("distance") > FAR_ABOVE).alias("far"))


def assign_birthplaces(spark: SparkSession, data_dir: str, tol: float = BIRTHPLACE_TOLERANCE) -> DataFrame:
    """Each named birthplace entry with the smallest gazetteer id within ``tol`` degrees."""
    o = load(spark, data_dir, "ordination").select("entry_id", "priest_id", "toponym", "weight", "birth_point")
    o = o.withColumn("place_name", strip_blank("toponym")).filter(F.col("place_name").isNotNull())
    p = wkt_point("birth_point")
    pts = o.select("entry_id", "priest_id", "place_name", "weight", p["longitude"].alias("p_lon"),
                   p["latitude"].alias("p_lat"), p["valid"].alias("valid")).filter("valid")
    hits = within_radius(pts.select(F.col("entry_id").alias("point_id"), "p_lon", "p_lat"),
                         _places(spark, data_dir), tol)
    first = hits.groupBy("point_id").agg(F.min("place_id").alias("place_id"))
    return pts.join(first.withColumnRenamed("point_id", "entry_id"), "entry_id", "left").select(
        "entry_id", "priest_id", "place_id", "place_name", "weight")


def match_dioceses_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest gazetteer place of the same name for each diocese."""
    d = add_year_bounds(add_year_bounds(load(spark, data_dir, "diocese_source"), "date_founded", "__f"),
                        "date_dissolved", "__d").select("diocese_id", "name", "latitude", "longitude")
    g = load(spark, data_dir, "gazetteer_place").select(
        F.col("name"), F.col("geonames_id"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon"))
    pairs = d.join(g, "name").withColumn(
        "distance", degree_distance("longitude", "latitude", "q_lon", "q_lat"))
    best = pairs.groupBy("diocese_id").agg(
        F.min(F.struct("distance", "geonames_id")).alias("b"), F.count(F.lit(1)).alias("n_candidates"))
    x = d.select("diocese_id").join(best, "diocese_id", "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    return x.select("diocese_id", F.col("b.geonames_id").alias("geonames_id"), F.col("b.distance").alias("distance"),
                    n.alias("n_candidates"), (n == 0).alias("no_match"),
                    ((n == 1) & (F.col("b.distance") > LONE_FAR_ABOVE)).alias("lone_far"))


def first_present_family_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """First filled family-name column of each ordination entry and how many are filled."""
    o = load(spark, data_dir, "ordination")
    parts = [strip_blank(c) for c in ("familyname", "familyname2", "familyname3")]
    return o.select("entry_id", F.coalesce(*parts).alias("familyname_main"),
                    sum((p.isNotNull().cast("int") for p in parts), F.lit(0)).cast("int").alias("n_filled"))


def priest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per priest from its main entry (earliest ordination, then smallest entry)."""
    o = load(spark, data_dir, "ordination")
    parts = [strip_blank(c) for c in ("familyname", "familyname2", "familyname3")]
    entry = o.select(
        "priest_id", "entry_id", "ordination_date",
        strip_blank("givenname").alias("givenname"), strip_blank("patronym").alias("patronym"),
        strip_blank("toponym").alias("toponym"), F.coalesce(*parts).alias("familyname"),
        sum((p.isNotNull().cast("int") for p in parts), F.lit(0)).cast("int").alias("n_family_names"))
    # One aggregation picks the main entry and computes the span and count together.
    main_order = F.struct(F.col("ordination_date").isNull().alias("__nulls_last"),
                          F.col("ordination_date").alias("__d"), F.col("entry_id").alias("__e"))
    agg = entry.groupBy("priest_id").agg(
        F.min(F.struct(main_order.alias("o"), F.struct("givenname", "patronym", "familyname", "n_family_names",
                                                       "toponym").alias("r"))).alias("m"),
        F.min("ordination_date").alias("__dmin"), F.max("ordination_date").alias("__dmax"),
        F.count(F.lit(1)).alias("n_entries"))
    return agg.select(
        "priest_id", public_id(PRIEST_KIND, "priest_id", 5).alias("id_public"),
        F.col("m.r.givenname").alias("givenname"), F.col("m.r.patronym").alias("patronym"),
        F.col("m.r.familyname").alias("familyname"), F.col("m.r.n_family_names").alias("n_family_names"),
        F.col("m.r.toponym").alias("toponym"), F.year("__dmin").alias("date_min"), F.year("__dmax").alias("date_max"),
        F.col("n_entries").cast("bigint").alias("n_entries"))


def import_ordinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priest record per priest with name, ordination span and entry count."""
    return priest_records(spark, data_dir)


# What import_gazetteer returns, stated over the raw table.
IMPORT_GAZETTEER_SQL = """
SELECT geonames_id, name,
       CASE WHEN feature_class = 'P' THEN 'place' WHEN feature_code IN ('MSTY', 'CVNT') THEN 'monastery'
            WHEN feature_code = 'HSTS' THEN 'historic' ELSE 'region' END AS kind,
       country_code, admin1_code, latitude, longitude, population
FROM gazetteer_place
WHERE feature_class = 'P' OR feature_code IN ('MSTY', 'CVNT', 'HSTS') OR (feature_class = 'A' AND feature_code = 'ADM1')
"""

# Birthplace points of the ordination list, typed by the same pattern as parse_birth_points.
_POINTS_SQL = r"""
WITH pts AS (
  SELECT entry_id, priest_id, toponym, weight,
         CAST(regexp_extract(birth_point, '(?i)^\s*point\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)\s*$', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(birth_point, '(?i)^\s*point\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)\s*$', 2) AS DOUBLE) AS lat
  FROM ordination
  WHERE regexp_matches(birth_point, '(?i)^\s*point\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)\s*$'))
"""

# What nearest_place returns, by brute force over every point and place.
NEAREST_PLACE_SQL = _POINTS_SQL + """
SELECT entry_id, arg_min(geonames_id, (d, geonames_id)) AS geonames_id, min(d) AS distance,
       min(d) < 0.007 AS accepted, min(d) > 0.02 AS far
FROM (SELECT entry_id, geonames_id, sqrt(pow(lon - longitude, 2) + pow(lat - latitude, 2)) AS d
      FROM pts CROSS JOIN gazetteer_place) x
GROUP BY entry_id
"""

# What radius_match_points returns, by brute force over every point and place.
RADIUS_MATCH_POINTS_SQL = _POINTS_SQL + """
, hits AS (
  SELECT entry_id, geonames_id, sqrt(pow(lon - longitude, 2) + pow(lat - latitude, 2)) AS distance
  FROM pts CROSS JOIN gazetteer_place
  WHERE sqrt(pow(lon - longitude, 2) + pow(lat - latitude, 2)) <= 0.01)
SELECT p.entry_id, h.geonames_id, h.distance,
       (SELECT count(*) FROM hits c WHERE c.entry_id = p.entry_id) AS n_match
FROM pts p LEFT JOIN hits h USING (entry_id)
"""

# What match_dioceses_by_name returns, stated over the raw tables.
MATCH_DIOCESES_BY_NAME_SQL = """
WITH c AS (
  SELECT d.diocese_id, g.geonames_id,
         sqrt(pow(d.longitude - g.longitude, 2) + pow(d.latitude - g.latitude, 2)) AS distance
  FROM diocese_source d JOIN gazetteer_place g ON g.name = d.name),
b AS (SELECT diocese_id, arg_min(geonames_id, (distance, geonames_id)) AS geonames_id, min(distance) AS distance,
             count(*) AS n FROM c GROUP BY diocese_id)
SELECT d.diocese_id, b.geonames_id, b.distance, coalesce(b.n, 0) AS n_candidates,
       coalesce(b.n, 0) = 0 AS no_match, coalesce(b.n = 1 AND b.distance > 0.05, false) AS lone_far
FROM diocese_source d LEFT JOIN b USING (diocese_id)
"""
