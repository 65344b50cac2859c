"""The current document per fetched object, maintained from the stream of fetch results.

Fetch results arrive as files. A streaming aggregation keeps, per ``(endpoint, object_id)``,
the best good fetch seen so far (largest ``fetched_at``, then ``doc_id``) and the counts of
all and of failed fetches; Spark's state store holds this running state and its checkpoint
makes it survive restarts. Each micro-batch's updated rows replace their keys in a published
table, and failed fetches go to a quarantine table with their reason. Because the state is
a maximum, a stale fetch arriving late never replaces a newer document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.documents import with_outcome
from ..sources.published import TableStore
from ..sources.tables import stream_path

KEY = ["endpoint", "object_id"]
CURRENT_COLUMNS = ["endpoint", "object_id", "doc_id", "fetched_at", "body", "n_fetches", "n_failed"]


def current_documents(fetches: DataFrame) -> DataFrame:
    """Per object: the best good fetch and the fetch counts (batch or streaming input)."""
    x = with_outcome(fetches)
    best = F.max(F.when(F.col("good"), F.struct("fetched_at", "doc_id", "body")))
    return x.groupBy(*KEY).agg(best.alias("b"), F.count(F.lit(1)).alias("n_fetches"),
                               F.sum((~F.col("good")).cast("long")).alias("n_failed")).select(
        *KEY, F.col("b.doc_id").alias("doc_id"), F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.body").alias("body"), "n_fetches", "n_failed")


def _apply_batch(store: TableStore):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if store.has("batches") and store.read("batches").filter(F.col("batch_id") == batch_id).limit(1).count():
            return
        spark = batch.sparkSession
        updates = batch.select(*CURRENT_COLUMNS)
        if store.has("current"):
            current = store.read("current").join(updates.select(*KEY), KEY, "left_anti").unionByName(updates)
        else:
            current = updates
        applied = spark.createDataFrame([(batch_id,)], "batch_id bigint")
        if store.has("batches"):
            applied = store.read("batches").unionByName(applied)
        store.commit({"current": current, "batches": applied})
    return apply


def _quarantine(store_root: str):
    """Each batch's failed fetches go to a new folder; a replayed batch writes a second copy
    that readers drop with ``distinct`` (see :func:`quarantined_fetches`)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        failed = batch.filter(~F.col("good")).select("doc_id", *KEY, "fetched_at", "http_status", "reason")
        failed.write.mode("errorifexists").parquet(
            f"{store_root}/quarantine/batch_id={batch_id}/attempt={uuid.uuid4().hex[:8]}")
    return apply


def quarantined_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Failed fetches of a document stream with their reason, each once."""
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id", "attempt").distinct()


def run_document_stream(spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int | None = None):
    """Process every fetch file present under ``source`` into the store at ``root`` and
    return the store. Restarting with the same ``root`` resumes where it stopped."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fetches = reader.parquet(source)
    store = TableStore(spark, f"{root}/tables")
    q1 = (current_documents(fetches).writeStream.outputMode("update")
          .option("checkpointLocation", f"{root}/checkpoint/current")
          .foreachBatch(_apply_batch(store)).trigger(availableNow=True).start())
    q2 = (with_outcome(fetches).writeStream
          .option("checkpointLocation", f"{root}/checkpoint/quarantine")
          .foreachBatch(_quarantine(root)).trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return store


def stream_fetched_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current document per fetched object, built by streaming the fetch results."""
    path = f"{data_dir.rstrip('/')}/fetched_doc.parquet"
    schema = spark.read.parquet(path).schema
    store = run_document_stream(spark, stream_path(path), schema, new_work_dir(spark, "fetched_docs"))
    return store.read("current").filter(F.col("doc_id").isNotNull()).select(*CURRENT_COLUMNS)
