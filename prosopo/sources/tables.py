"""Readers for the raw tables.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. Delimited exports
from the editors' spreadsheets are read with a declared schema so that identifier columns
stay text (``007`` must not become ``7``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_TABLES = (
    "diocese_source", "gazetteer_place", "place_label", "fetched_doc", "register_person",
    "register_number", "register_citation", "register_office", "bishop_source",
    "canon_source", "office_source", "ordination",
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType, sep: str = ",",
                   header: bool = True, multiline: bool = False) -> DataFrame:
    """A delimited text export with a header and a declared schema (ids as strings)."""
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).option("mode", "PERMISSIVE")
            .csv(path))


def read_gazetteer_dump(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Headerless tab-separated per-country gazetteer dumps as one table (no quoting)."""
    return (spark.read.schema(schema).option("header", False).option("sep", "\t")
            .option("quote", "").csv(paths))


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The streaming source lists folders or glob patterns; a single landed file is addressed
    through a glob that matches exactly that file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
