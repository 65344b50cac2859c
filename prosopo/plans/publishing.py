"""Published tables by source.

A table keeps the rows of each source in files of their own. So a load replaces its source's
rows without reading or rewriting any other, and all its tables become visible at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import name_forms
from ..session import new_work_dir
from ..sources.published import TableStore
from .names import NAME_COLUMNS, variant_rows


def open_store(spark: SparkSession, root: str | None) -> TableStore:
    """The published tables at ``root``, or a fresh place for them below the work folder."""
    return TableStore(spark, root or new_work_dir(spark, "published"))


def publish(store: TableStore, source: str, tables: dict[str, DataFrame], main: str | None = None) -> DataFrame:
    """Replace one source's rows in each of ``tables``; returns ``main`` (the first) as published."""
    store.commit({f"{table}/{source}": rows for table, rows in tables.items()})
    return store.read(f"{main or next(iter(tables))}/{source}")


def published_rows(store: TableStore, table: str) -> DataFrame:
    """The rows of all sources of a table; columns that a source lacks are null."""
    sources = sorted(name for name in store.manifest() if name.startswith(f"{table}/"))
    if not sources:
        raise KeyError(f"table {table!r} is not published in {store.root}")
    rows = store.read(sources[0])
    for name in sources[1:]:
        rows = rows.unionByName(store.read(name), allowMissingColumns=True)
    return rows


def item_rows(records: DataFrame, kind: str, id_col: str) -> DataFrame:
    return records.select(F.lit(kind).alias("item_kind"), F.col(id_col).alias("item_id"), "id_public")


def name_tables(records: DataFrame, kind: str) -> dict[str, DataFrame]:
    _, id_col, *name_cols = NAME_COLUMNS[kind]
    forms = name_forms(records.withColumn("__kind", F.lit(kind)), "__kind", id_col, *name_cols)
    return {"name_variant": variant_rows(records, kind),
            "name_lookup": forms.select("person_kind", "person_id", "gn_fn", "gn_prefix_fn").distinct()}
