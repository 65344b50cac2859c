"""Keep a register office table current from the stream of change exports.

Change files land in a folder. Each micro-batch is reduced to the newest row per office
and merged into the published table: per office the row with the largest ``changed_at``
wins, so batches may arrive in any order and a stale change never replaces a newer row.
Deleted rows stay in the table as tombstones (so a late, older change cannot bring an
office back) and are left out when the live table is read. The ids of applied batches are
committed together with the table, so a batch replayed after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.published import TableStore
from ..sources.tables import stream_path

KEY = "office_id"
LIVE_COLUMNS = ["office_id", "person_id", "role_name", "date_begin", "date_end", "diocese_name",
                "institution_name", "place_name", "monastery_id", "changed_at"]


def newest_per_office(rows: DataFrame) -> DataFrame:
    """The newest row per office (ties broken on the whole row, so the choice is stable),
    as one partial aggregation: a hot office is combined map-side."""
    others = [c for c in rows.columns if c not in (KEY, "changed_at")]
    best = rows.groupBy(KEY).agg(F.max(F.struct("changed_at", F.struct(*others).alias("r"))).alias("m"))
    return best.select(KEY, *[F.col(f"m.r.{c}").alias(c) if c != "changed_at" else F.col("m.changed_at").alias(c)
                             for c in rows.columns if c != KEY]).select(*rows.columns)


def merge_changes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after applying ``batch`` (any order, any repeats)."""
    rows = batch if current is None else current.unionByName(batch)
    return newest_per_office(rows)


def _apply(store: TableStore, columns: list[str]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.has("batches") and store.read("batches").filter(F.col("batch_id") == batch_id).limit(1).count():
            return
        spark = batch.sparkSession
        current = store.read("offices") if store.has("offices") else None
        merged = merge_changes(current, newest_per_office(batch.select(*columns)))
        applied = spark.createDataFrame([(batch_id,)], "batch_id bigint")
        if store.has("batches"):
            applied = store.read("batches").unionByName(applied)
        store.commit({"offices": merged, "batches": applied})
    return apply


def run_change_stream(spark: SparkSession, source: str, schema, root: str,
                      max_files_per_trigger: int | None = None) -> TableStore:
    """Apply every change file present under ``source`` to the store at ``root``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(source)
    store = TableStore(spark, f"{root}/tables")
    columns = [f.name for f in schema.fields]
    q = (changes.writeStream.option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(_apply(store, columns)).trigger(availableNow=True).start())
    q.awaitTermination()
    return store


def live_offices(store: TableStore) -> DataFrame:
    """The current register offices: newest row per office unless that row is a deletion."""
    return store.read("offices").filter(~F.col("deleted")).select(*LIVE_COLUMNS)


def refresh_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register office table kept current by streaming the change export into it."""
    path = f"{data_dir.rstrip('/')}/register_office.parquet"
    schema = spark.read.parquet(path).schema
    store = run_change_stream(spark, stream_path(path), schema, new_work_dir(spark, "register_changes"))
    return live_offices(store)


# What refresh_register_changes returns, stated over the whole change export at once.
REFRESH_REGISTER_CHANGES_SQL = """
SELECT office_id, person_id, role_name, date_begin, date_end, diocese_name, institution_name, place_name,
       monastery_id, changed_at
FROM (SELECT DISTINCT * FROM register_office)
QUALIFY row_number() OVER (PARTITION BY office_id ORDER BY changed_at DESC) = 1 AND NOT deleted
"""
