"""Queries compared with the SQL that states what they return, over DuckDB views of the
same tables: the small copy with nulls, repeats and repeated keys, and the smallest scale."""

import glob
import math
import os

import duckdb
import pytest

from prosopo.plans import identifiers, persons, places, reports
from prosopo.streaming import changes

CASES = [
    (reports.duplicate_keys, reports.DUPLICATE_KEYS_SQL),
    (persons.keep_valid, persons.KEEP_VALID_SQL),
    (persons.derive_status, persons.DERIVE_STATUS_SQL),
    (identifiers.current_number_map, identifiers.CURRENT_NUMBER_MAP_SQL),
    (identifiers.assign_stable_numbers, identifiers.ASSIGN_STABLE_NUMBERS_SQL),
    (identifiers.public_ids, identifiers.PUBLIC_IDS_SQL),
    (identifiers.preferred_references, identifiers.PREFERRED_REFERENCES_SQL),
    (places.import_gazetteer, places.IMPORT_GAZETTEER_SQL),
    (places.nearest_place, places.NEAREST_PLACE_SQL),
    (places.radius_match_points, places.RADIUS_MATCH_POINTS_SQL),
    (places.match_dioceses_by_name, places.MATCH_DIOCESES_BY_NAME_SQL),
    (changes.refresh_register_changes, changes.REFRESH_REGISTER_CHANGES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, data_root, which, fn, sql):
    data_dir = os.path.join(data_root, which)
    got = _rows(fn(spark, data_dir).collect())
    want = _rows(_duck(data_dir, sql))
    assert got == want
