"""Dense numbering and grid joins checked against brute force on small inputs."""

import math
import random

from pyspark.sql import functions as F

from prosopo.operators.keys import dense_rank, last_per_key, split_conflicts, stable_numbers
from prosopo.operators.spatial import nearest, radius_matches


def test_dense_rank_matches_sorted_order(spark):
    keys = random.Random(3).sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = {r["k"]: r["rank"] for r in dense_rank(df, "k", "rank", start=100, partitions=17).collect()}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys))}


def test_dense_rank_strings(spark):
    words = ["OSB", "OCist", "Osb", "O.S.B.", "SJ", "ÖSB", "ofm"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["r"] for r in dense_rank(df, "w", "r", partitions=3).collect()}
    assert got == {w: i for i, w in enumerate(sorted(words))}


def test_stable_numbers_never_reuse(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 4), (5, None)], "pid long, pub long")
    got = {r["pid"]: (r["public_number"], r["is_new"]) for r in stable_numbers(df, "pid", "pub", floor=12).collect()}
    assert got == {1: (10, False), 2: (13, True), 3: (4, False), 5: (14, True)}


def test_conflicts_and_latest(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None)], "k long, v string")
    kept, quarantined = split_conflicts(df, "k")
    assert sorted((r["k"], r["v"]) for r in kept.collect()) == [(1, "a"), (3, None)]
    assert sorted(r["v"] for r in quarantined.collect()) == ["b", "c"]
    x = spark.createDataFrame([(1, 5, "old"), (1, 9, "new"), (2, 1, "only")], "k long, t long, v string")
    assert sorted((r["k"], r["v"]) for r in last_per_key(x, ["k"], [F.col("t")]).collect()) == [(1, "new"), (2, "only")]


def _points(seed, n, spread):
    rnd = random.Random(seed)
    return [(i, 5 + rnd.random() * spread, 52 + rnd.random() * spread) for i in range(n)]


def test_radius_matches_brute_force(spark):
    pts = _points(1, 300, 0.2)
    # Places on a grid of cell borders and a few exact duplicates of point positions.
    places = [(1000 + i, x, y) for i, (_, x, y) in enumerate(_points(2, 400, 0.2))]
    places += [(5000 + i, x, y) for i, x, y in pts[:5]]
    r = 0.01
    p = spark.createDataFrame(pts, "point_id long, p_lon double, p_lat double")
    q = spark.createDataFrame(places, "place_id long, q_lon double, q_lat double")
    got = sorted((row["point_id"], row["place_id"], row["n_match"]) for row in radius_matches(p, q, r).collect())
    want = []
    for i, x, y in pts:
        hits = [j for j, a, b in places if math.sqrt((x - a) ** 2 + (y - b) ** 2) <= r]
        want += [(i, j, len(hits)) for j in hits] or [(i, None, 0)]
    assert sorted(want, key=lambda t: (t[0], t[1] if t[1] is not None else -1)) == \
        sorted(got, key=lambda t: (t[0], t[1] if t[1] is not None else -1))


def test_nearest_brute_force_with_ties(spark):
    pts = _points(4, 200, 3.0) + [(999, 40.0, -20.0)]
    places = [(1000 + i, x, y) for i, (_, x, y) in enumerate(_points(5, 50, 3.0))]
    places += [(7, 6.0, 53.0), (3, 6.0, 53.0)]  # two places at one spot: the smaller id wins
    pts += [(1001, 6.0, 53.0)]
    p = spark.createDataFrame(pts, "point_id long, p_lon double, p_lat double")
    q = spark.createDataFrame(places, "place_id long, q_lon double, q_lat double")
    got = {row["point_id"]: (row["place_id"], row["distance"]) for row in nearest(p, q).collect()}
    for i, x, y in pts:
        d, j = min((math.sqrt((x - a) ** 2 + (y - b) ** 2), j) for j, a, b in places)
        assert got[i][0] == j
        assert abs(got[i][1] - d) < 1e-12


def test_nearest_ignores_places_without_coordinates(spark):
    points = spark.createDataFrame([(1, 5.0, 52.0), (2, None, 52.0)], "point_id long, p_lon double, p_lat double")
    lost = spark.createDataFrame([(8, None, None), (9, float("nan"), 1.0)], "place_id long, q_lon double, q_lat double")
    assert nearest(points, lost).isEmpty()
    found = nearest(points, lost.union(spark.createDataFrame([(7, 5.0, 53.0)], lost.schema)))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1.0)]
