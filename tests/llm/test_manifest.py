"""The manifest compared with a tree built and proven row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from prosopo.llm.manifest import build_manifest, check_claims, proof_digest, row_digest


def h(text):
    return sha256(text.encode()).hexdigest()


def top(nodes):
    """The top of a tree and the neighbours that each node meets on its way there."""
    met = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for node, place in enumerate(places):
            met[node] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], met


def claimed(manifest, *forged):
    return manifest.leaves.select("tree", "rank", F.col("row.id").alias("key"), F.coalesce(*forged, F.col("row.leaf")).alias("claim"))


@pytest.mark.parametrize("bits", [1, 6])
def test_every_row_is_proven(spark, bits):
    sizes = {None: 5, "": 1, "de": 33, "en": 8, "Ä": 2, "fr": 17}
    rows = [(100 * n + i, lang, f"text {i}" if i % 5 else None) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [rows[-1], rows[-1]]  # a repeated row is a leaf of its own
    df = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5).withColumns(
        {"leaf": row_digest("id", "text"), "rank": F.lit("x"), "tree": F.lit(1), "key": F.lit(2.0)})
    manifest = build_manifest(df, "lang", "id", bits=bits)
    forged = F.when(F.col("row.id") % 3 == 0, row_digest("row.id", F.lit("forged")))
    got = sorted(check_claims(manifest, claimed(manifest, forged)).withColumn("proof", proof_digest()).collect(), key=lambda r: (r.key, r.rank))

    def leaf(row):
        return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))
    groups = {lang: sorted(r for r in rows if r[1] == lang) for lang in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {lang: top([leaf(r) for r in members]) for lang, members in groups.items()}
    root, above = top([subroot for subroot, _ in trees.values()])
    want = sorted((r[0], i, leaf(r), trees[lang][0], root, h("".join(trees[lang][1][i] + above[g])), r[0] % 3 != 0)
                  for g, (lang, members) in enumerate(groups.items()) for i, r in enumerate(members))
    assert [(r.key, r.rank, r.leaf, r.subroot, r.root, r.proof, r.verified) for r in got] == want
    assert all((r.folded_root == root) == r.verified for r in got)


def test_some_rows_and_none(spark):
    df = spark.createDataFrame([(i, "en") for i in range(20)], "id long, lang string").withColumn("leaf", row_digest("id"))
    manifest = build_manifest(df, "lang", "id", bits=2)
    assert sorted(r.key for r in check_claims(manifest, claimed(manifest).filter("key % 7 = 0")).filter("verified").collect()) == [0, 7, 14]
    nothing = build_manifest(df.limit(0), "lang", "id")
    assert check_claims(nothing, claimed(nothing)).isEmpty()


def test_a_single_row_is_its_own_root(spark):
    df = spark.createDataFrame([(1, None)], "id long, lang string").withColumn("leaf", row_digest("id", "lang"))
    manifest = build_manifest(df, "lang", "id")
    [got] = check_claims(manifest, claimed(manifest)).collect()
    assert got.root == got.subroot == got.leaf == h("1:1-") and got.steps == [] and got.verified
