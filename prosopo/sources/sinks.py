"""Sinks: delimited text and SQL text dumps for loading into the public database.

SQL literals are built as column expressions: numbers bare, booleans as 1/0, text, dates and
timestamps quoted with quotes doubled and backslashes escaped, nulls as ``NULL``. Insert
statements group rows into batches by a hash of the key, so batches are formed in parallel
and no batch is larger than a few times the target size; an empty table writes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType, TimestampNTZType, TimestampType)

_NUMBERS = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def sql_literal(c: Column, data_type) -> Column:
    """SQL literal text of a value of ``data_type``."""
    if isinstance(data_type, BooleanType):
        v = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(data_type, _NUMBERS):
        v = c.cast("string")
    elif isinstance(data_type, DateType):
        v = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        v = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm"), F.lit("'"))
    else:
        s = F.replace(F.replace(c.cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
        v = F.concat(F.lit("'"), s, F.lit("'"))
    return F.coalesce(v, F.lit("NULL"))


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def row_tuples(df: DataFrame) -> Column:
    """``(v1, v2, ...)`` of every row as SQL text."""
    parts = [sql_literal(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def insert_statements(df: DataFrame, table: str, key: str, batch_rows: int = 500) -> DataFrame:
    """``(table_name, batch, n_rows, statement)``: multi-row ``INSERT`` statements.

    Rows are spread over ``ceil(count / batch_rows)`` batches by a hash of ``key`` and
    sorted by key inside a batch.
    """
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], "table_name string, batch int, n_rows bigint, statement string")
    batches = max(1, math.ceil(n / batch_rows))
    cols = ", ".join(_ident(f.name) for f in df.schema.fields)
    head = f"INSERT INTO {_ident(table)} ({cols}) VALUES "
    x = df.select(F.col(key).alias("__k"), row_tuples(df).alias("__t"),
                  F.pmod(F.xxhash64(F.col(key)), F.lit(batches)).cast("int").alias("batch"))
    g = x.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("__k", "__t"))).alias("__rows"))
    return g.select(F.lit(table).alias("table_name"), "batch", F.size("__rows").cast("bigint").alias("n_rows"),
                    F.concat(F.lit(head), F.array_join(F.transform("__rows", lambda r: r["__t"]), ",\n"),
                             F.lit(";")).alias("statement"))


def update_statements(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """``(key..., statement)``: one keyed ``UPDATE`` per row setting every non-key column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    sets = [F.concat(F.lit(_ident(c) + " = "), sql_literal(F.col(f"`{c}`"), t)) for c, t in fields.items()
            if c not in keys]
    where = [F.concat(F.lit(_ident(k) + " = "), sql_literal(F.col(f"`{k}`"), fields[k])) for k in keys]
    stmt = F.concat(F.lit(f"UPDATE {_ident(table)} SET "), F.concat_ws(", ", *sets), F.lit(" WHERE "),
                    F.concat_ws(" AND ", *where), F.lit(";"))
    return df.select(*keys, stmt.alias("statement"))


# Settings of the editors' delimited report: ';' separated, quoted only where needed,
# quotes doubled, nulls empty.
CSV_OPTIONS = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_delimited_back(df_schema, spark, path: str) -> DataFrame:
    return spark.read.schema(df_schema).options(**CSV_OPTIONS).csv(path)


def write_text(df: DataFrame, column: str, path: str) -> None:
    df.select(column).write.mode("errorifexists").text(path)
