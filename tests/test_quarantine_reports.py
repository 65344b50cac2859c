"""Reports of rows that the imports set aside, against plain queries over the same tables."""

import duckdb
import pytest

from prosopo.plans import identifiers, persons, places


@pytest.mark.parametrize(("report", "columns", "sql"), [
    (identifiers.vanished_numbers, ["person_id", "published_number"],
     "SELECT person_id, published_number FROM '{d}/register_person.parquet' WHERE deleted AND published_number IS NOT NULL"),
    (places.labels_of_unknown_places, ["label_id"],
     "SELECT label_id FROM '{d}/place_label.parquet' WHERE geonames_id NOT IN (SELECT geonames_id FROM '{d}/gazetteer_place.parquet')"),
    (persons.quarantined_canons, ["id_canon"],
     "SELECT id_canon FROM (SELECT DISTINCT * FROM '{d}/canon_source.parquet') QUALIFY count(*) OVER (PARTITION BY id_canon) > 1"),
])
def test_report(spark, odd_dir, report, columns, sql):
    want = sorted(duckdb.sql(sql.format(d=odd_dir)).fetchall())
    assert want
    assert sorted(tuple(r) for r in report(spark, odd_dir).select(*columns).collect()) == want
