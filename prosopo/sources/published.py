"""Published tables as versioned Parquet folders with an atomic switch.

A store is a folder holding one subfolder per table and a ``_manifests`` folder. Every
commit writes each changed table to a fresh path (never the path a reader may be reading),
then writes a manifest naming the path and row count of every table. A manifest counts only once Spark's
job commit has finished it (its ``_SUCCESS`` marker exists), so readers switch to all new
tables at once or to none of them. Unchanged tables are carried over by path, not copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "table string, path string, n_rows bigint"


class TableStore:
    """Versioned tables below ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system access on the driver: listing folders and checking markers only
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(self.root).getFileSystem(conf)

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        fs = self._fs()
        mdir = self._path(f"{self.root}/_manifests")
        if not fs.exists(mdir):
            return []
        out = []
        for st in fs.listStatus(mdir):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(self._path(f"{st.getPath().toString()}/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def next_version(self) -> int:
        """A number above every manifest, also above those that a stopped commit left unfinished."""
        fs, mdir = self._fs(), self._path(f"{self.root}/_manifests")
        names = [st.getPath().getName() for st in fs.listStatus(mdir)] if fs.exists(mdir) else []
        return 1 + max((int(n[2:]) for n in names if n.startswith("v=")), default=0)

    def _manifest(self, version: int | None = None) -> dict[str, tuple[str, int]]:
        vs = self.versions()
        if not vs:
            return {}
        v = vs[-1] if version is None else version
        rows = self.spark.read.schema(_MANIFEST).json(f"{self.root}/_manifests/v={v:06d}").collect()
        return {r["table"]: (r["path"], r["n_rows"]) for r in rows}

    def manifest(self, version: int | None = None) -> dict[str, str]:
        """``{table: path}`` of a version (default: the latest)."""
        return {table: path for table, (path, _) in self._manifest(version).items()}

    def row_counts(self, version: int | None = None) -> dict[str, int]:
        """``{table: number of rows}`` of a version (default: the latest), as counted while writing."""
        return {table: n for table, (_, n) in self._manifest(version).items()}

    def read(self, name: str) -> DataFrame:
        path = self.manifest().get(name)
        if path is None:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        return self.spark.read.parquet(path)

    def has(self, name: str) -> bool:
        return name in self.manifest()

    def commit(self, changed: dict[str, DataFrame], drop: tuple[str, ...] = ()) -> int:
        """Stage every changed table in order, then publish them together as a new version.

        The frames may read the store's current tables: they are written to new paths, so a
        job never overwrites a table it is reading. Rows are counted as they are written.
        """
        v = self.next_version()
        entries = {k: e for k, e in self._manifest().items() if k not in drop}
        for name, df in changed.items():
            path = f"{self.root}/{name}/v={v:06d}-{uuid.uuid4().hex[:8]}"
            written = Observation()
            df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
            entries[name] = path, written.get["n"]
        return self._publish(v, entries)

    def adopt(self, other: TableStore) -> int:
        """Publish the current tables of another store here, all at once and without copying them.

        They replace the tables of this store; their files stay where they are."""
        return self._publish(self.next_version(), other._manifest())

    def _publish(self, version: int, entries: dict[str, tuple[str, int]]) -> int:
        rows = [(table, *entry) for table, entry in sorted(entries.items())]
        (self.spark.createDataFrame(rows, _MANIFEST).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_manifests/v={version:06d}"))
        return version


def replace_scope(current: DataFrame, fresh: DataFrame, scope_col: str, scope_value: str) -> DataFrame:
    """All rows of other scopes unchanged plus the fresh rows of ``scope_value``.

    Rows with a null scope are kept (they belong to no source)."""
    keep = current.filter(~F.col(scope_col).eqNullSafe(F.lit(scope_value)))
    fresh = fresh.withColumn(scope_col, F.lit(scope_value)).select(*current.columns)
    return keep.unionByName(fresh)


def reload_scope(store: TableStore, table: str, fresh: DataFrame, scope_col: str, scope_value: str) -> int:
    """Replace one source's rows of a published table with a fresh load; other sources are
    untouched. Reloading the same input twice gives the same table; an empty input leaves
    only the other sources."""
    return store.commit({table: replace_scope(store.read(table), fresh, scope_col, scope_value)})


def reload_rows(store: TableStore, table: str, fresh: DataFrame, owned: Column) -> tuple[int, int]:
    """Replace the rows of a published table for which ``owned`` holds, and no others, by ``fresh`` ones.

    Returns how many rows were removed and written. Reloading twice gives the same table."""
    current = store.read(table)
    kept = current.filter(~F.coalesce(owned, F.lit(False)))
    before, remaining, written = store.row_counts()[table], Observation(), Observation()
    count = F.count(F.lit(1)).alias("n")
    store.commit({table: kept.observe(remaining, count).unionByName(fresh.select(*current.columns).observe(written, count))})
    return before - remaining.get["n"], written.get["n"]
