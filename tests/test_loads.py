"""Loads write every table of their source and leave the rows of other sources alone."""

from pyspark.sql import functions as F

from prosopo.plans import loads, persons, priests, register
from prosopo.plans.publishing import published_rows
from prosopo.session import new_work_dir
from prosopo.sources.published import TableStore


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_reloading_canons_replaces_only_their_rows(spark, odd_dir):
    root = new_work_dir(spark, "published")
    loads.load_bishops(spark, odd_dir, root)
    store = TableStore(spark, root)
    before = store.manifest()
    first = _rows(loads.load_canons(spark, odd_dir, root))
    tables = {name.split("/")[0] for name in store.manifest() if name.endswith("/canon")}
    assert tables == {"person", "item", "identifier", "property", "reference", "name_variant", "name_lookup", "quarantine"}
    assert all(store.read(name).count() == n for name, n in store.row_counts().items())
    assert _rows(loads.load_canons(spark, odd_dir, root)) == first == _rows(persons.import_canons(spark, odd_dir))
    assert {name: path for name, path in store.manifest().items() if name.endswith("/bishop")} == before
    assert {r.item_kind for r in published_rows(store, "item").select("item_kind").distinct().collect()} == {"bishop", "canon"}

    source = spark.read.parquet(f"{odd_dir}/canon_source.parquet").distinct()
    conflicting = {r.id_canon for r in source.groupBy("id_canon").count().filter("count > 1").collect()}
    assert conflicting == {r.id_canon for r in store.read("quarantine/canon").collect()}
    for table, id_col in (("person", "id_canon"), ("property", "id_canon"), ("name_lookup", "person_id"), ("identifier", "person_id")):
        assert store.read(f"{table}/canon").filter(F.col(id_col).isin(list(conflicting))).isEmpty()


def test_every_other_load_publishes_its_tables(spark, odd_dir):
    root = new_work_dir(spark, "published")
    for job in (register.load_register_cohort, loads.load_canon_offices, loads.load_bishop_offices, loads.load_register_offices,
                loads.load_institutions, loads.load_place_features, loads.load_gazetteer, loads.load_dioceses, priests.load_ordinations):
        assert not job(spark, odd_dir, root).isEmpty(), job.__name__
    store = TableStore(spark, root)
    cohort, members = store.read("cohort/register"), store.read("person/register")
    assert cohort.count() == members.count() == members.select("id_public").distinct().count()
    leavers = store.read("leavers/register")
    assert leavers.join(cohort, "person_id").isEmpty()
    entries = spark.read.parquet(f"{odd_dir}/ordination.parquet")
    assert store.read("person/priest").count() == entries.select("priest_id").distinct().count()
    assert {r.reference_id for r in store.read("reference/priest").collect()} == {1, 2, 3}
    assert not published_rows(store, "place").isEmpty()
