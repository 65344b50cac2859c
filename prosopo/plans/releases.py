"""The whole public database, rebuilt from all sources and switched to in one step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.published import TableStore
from . import loads, priests, register, roles
from .linkage import BISHOP, CANON, REGISTER, link_entities
from .priests import PRIEST
from .publishing import open_store
from .records import identifiers_of_records
from .register import REGISTER_BISHOP

LOADS = [loads.load_canons, loads.load_bishops, register.load_register_persons, register.load_register_bishops, priests.load_ordinations,
         loads.load_canon_offices, loads.load_bishop_offices, loads.load_register_offices, loads.load_gazetteer, loads.load_place_features,
         loads.load_dioceses, loads.load_institutions, roles.load_roles]
PERSON_KEYS = {CANON: "id_canon", BISHOP: "id_bishop", REGISTER: "person_id", REGISTER_BISHOP: "person_id", PRIEST: "priest_id"}
LINKED = [CANON, REGISTER, BISHOP]
IDENTIFIED = [CANON, BISHOP, REGISTER, REGISTER_BISHOP]
# Reported table and kind, and the published table that holds its rows.
COUNTED = ([("person", kind, f"person/{kind}") for kind in PERSON_KEYS] + [("office", kind, f"office/{kind}") for kind in PERSON_KEYS]
           + [("identifier", kind, f"identifier/{kind}") for kind in IDENTIFIED] + [("link", kind, f"link/{kind}") for kind in LINKED]
           + [("place", "gazetteer", "place/gazetteer"), ("place", "fetched", "place/feature"), ("diocese", None, "diocese/diocese"),
              ("role", None, "role/role")])


def _people(store: TableStore, kind: str) -> DataFrame:
    return store.read(f"person/{kind}").select(F.col(PERSON_KEYS[kind]).alias("person_id"))


def dangling_tables(store: TableStore) -> list[str]:
    """The tables of offices, identifiers and links with rows whose person isn't published."""
    columns = ([(f"office/{kind}", kind, "priest_id" if kind == PRIEST else "person_id") for kind in PERSON_KEYS]
               + [(f"identifier/{kind}", kind, "person_id") for kind in IDENTIFIED] + [(f"link/{kind}", kind, "role_id") for kind in LINKED])
    return [table for table, kind, column in columns
            if not store.read(table).select(F.col(column).alias("person_id")).join(_people(store, kind), "person_id", "left_anti").isEmpty()]


def switch_release(release: TableStore, build: TableStore) -> int:
    """Let readers of ``release`` see the tables of ``build``, unless a check fails; then they keep the old ones."""
    if dangling := dangling_tables(build):
        raise ValueError(f"the release is left as it was: unpublished persons in {', '.join(dangling)}")
    return release.adopt(build)


def publish_release(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every source into a new release and return its row counts: ``(table_name, kind, n_rows)``.

    The build starts from the tables of the previous release, so that public numbers stay. Readers
    see it only when it is complete and has passed its checks."""
    release = open_store(spark, root)
    build = TableStore(spark, f"{release.root}/builds/{uuid.uuid4().hex[:12]}")
    if release.versions():
        build.adopt(release)
    for load_source in LOADS:
        load_source(spark, data_dir, build.root)
    known, links = materialize(identifiers_of_records(spark, data_dir).distinct()), materialize(link_entities(spark, data_dir))
    tables = {f"link/{kind}": links.filter(F.col("role_kind") == kind) for kind in LINKED}
    for kind in IDENTIFIED:
        source = REGISTER if kind == REGISTER_BISHOP else kind
        tables[f"office/{kind}"] = build.read(f"office/{kind}").join(_people(build, kind), "person_id", "left_semi")
        tables[f"identifier/{kind}"] = known.filter(F.col("person_kind") == source).join(_people(build, kind), "person_id", "left_semi")
    build.commit(tables)
    switch_release(release, build)
    counts = release.row_counts()
    institutions = release.read("institution/monastery").agg(F.count_distinct("institution_id")).first()[0]
    rows = [(table, kind, counts[name]) for table, kind, name in COUNTED] + [("institution", None, institutions)]
    return spark.createDataFrame(rows, "table_name string, kind string, n_rows bigint")
