import random

from pyspark.sql import functions as F

from prosopo.llm.nearest_codes import nearest_codes, sign_code


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_neighbours_equal_those_of_a_full_scan(spark):
    rng = random.Random(12)
    centres = [rng.getrandbits(64) for _ in range(12)]
    codes = [(i, rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9)))) for i in range(300)]
    codes += [(i, centres[0]) for i in range(300, 380)] + [(500, 0), (501, (1 << 64) - 1)]
    df = spark.createDataFrame([(i, _signed(c)) for i, c in codes] + [(900, None), (None, 5), (0, _signed(codes[0][1]))], "id long, code long")
    asked = [(i, c) for i, c in codes if i % 20 == 0 or i == 501]
    got = {(r["query"], r["rank"]): (r["distance"], r["id"]) for r in nearest_codes(df.filter("id % 20 = 0 or id = 501"), df, 5).collect()}
    want = {}
    for q, code in asked:
        for rank, hit in enumerate(sorted(((code ^ c).bit_count(), i) for i, c in codes if i != q)[:5], 1):
            want[q, rank] = hit
    assert got == want


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, 0), (2, -1)], "id long, code long")
    assert [tuple(r) for r in nearest_codes(df, df, 5).orderBy("query").collect()] == [(1, 1, 2, 64), (2, 1, 1, 64)]
    assert nearest_codes(df, df.filter(F.lit(False))).count() == 0
    assert nearest_codes(df.filter(F.lit(False)), df).count() == 0


def test_codes_are_signs(spark):
    rows = [([1.0 if b in (0, 63) else -1.0 for b in range(64)],), ([0.5] + [None] * 63 + [-1.0, 2.0],), ([],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>").select(sign_code("v"))
    assert [r[0] for r in df.collect()] == [_signed(1 | 1 << 63), 2, None, None]
