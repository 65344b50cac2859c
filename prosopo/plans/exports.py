"""Exports: the editors' delimited review report and SQL dumps for the public database.

Every export writes its files below a fresh folder of the shared work area and returns the
written content read back, so callers can check it without touching the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_work_dir
from ..sources.sinks import insert_statements, read_delimited_back, update_statements, write_delimited, write_text
from ..sources.tables import load
from .identifiers import unpivot_identifiers, unpivot_properties
from .offices import import_canon_offices, import_register_offices
from .persons import import_canons

REPORT_COLUMNS = ["office_id", "person_id", "role_name", "diocese_name", "date_begin", "date_end",
                  "num_date_begin", "num_date_end"]


def export_csv_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the canon office review report as ';'-separated text with a header and return
    it as read back with the same settings."""
    path = path or new_work_dir(spark, "office_report")
    report = import_canon_offices(spark, data_dir).select(*REPORT_COLUMNS)
    write_delimited(report, path)
    return read_delimited_back(report.schema, spark, path)


def canon_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    """The published tables of the canon import with their batching key."""
    return {
        "person": (import_canons(spark, data_dir), "id_canon"),
        "id_external": (unpivot_identifiers(spark, data_dir).filter("person_kind = 'canon'"), "person_id"),
        "item_property": (unpivot_properties(spark, data_dir), "id_canon"),
    }


def export_insert_dump(spark: SparkSession, data_dir: str, path: str | None = None,
                       batch_rows: int = 500) -> DataFrame:
    """Write the canon import's published tables as multi-row ``INSERT`` statements."""
    path = path or new_work_dir(spark, "insert_dump")
    out = None
    for table, (df, key) in canon_tables(spark, data_dir).items():
        s = insert_statements(df, table, key, batch_rows)
        out = s if out is None else out.unionByName(s)
    write_text(out, "statement", path)
    return out


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of ``after`` that ``before`` holds under the same key with any other value."""
    values = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*values).alias("__before"))
    return after.join(old, key).filter(~F.struct(*values).eqNullSafe(F.col("__before"))).select(*after.columns)


UPDATED_COLUMNS = ["office_id", "person_id", "role_name", "diocese_name", "institution_name", "date_begin", "date_end"]


def export_update_dump(spark: SparkSession, data_dir: str, path: str | None = None,
                       published: DataFrame | None = None) -> DataFrame:
    """Write one keyed ``UPDATE`` of the office table per register office that has changed.

    ``published`` is the table as the public database holds it, with ``UPDATED_COLUMNS``; without
    it, the register's rows as they were delivered, so that the dump carries what the import repaired.
    """
    path = path or new_work_dir(spark, "update_dump")
    if published is None:
        published = load(spark, data_dir, "register_office").dropDuplicates(["office_id"])
    changed = changed_rows(published, import_register_offices(spark, data_dir).select(*UPDATED_COLUMNS), "office_id")
    stmts = materialize(update_statements(changed, "person_role", ["office_id"]))
    write_text(stmts, "statement", path)
    return stmts
