"""Warehouse tables in the session catalog, stored as Parquet.

A ``Warehouse`` is one catalog database whose tables live under a root
folder.  Every replacement of a table goes to a new folder of its own, and only
then is the catalog pointed at it, in one step unless the columns changed.  So
jobs may run at the same time: each reads the version it started with or the one
it wrote, never a half-written mix, and a job may rewrite a table from its own
contents.  ``stale_versions`` names the folders that nobody needs any more.

Version folders sort by time, so a new session re-attaches the tables of an
existing warehouse folder by their latest complete version.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[a-z0-9_]+$")
# Versions of a table that one Warehouse object leaves standing of those it wrote itself.
KEPT_VERSIONS = 3
# Sessions of one process share a catalog: a table is dropped and created in one go.
_CATALOG = threading.RLock()


def check_name(name: str) -> str:
    """Lower-case ``name`` and check that the session catalog accepts it as a
    table name (letters, digits and ``_``)."""
    folded = name.lower()
    if not _NAME.match(folded):
        raise ValueError(f"not a valid table name: {name!r}")
    return folded


class Warehouse:
    """Catalog database ``database`` with its table data under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = check_name(database)
        self.written: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{check_name(name)}`"

    def exists(self, name: str) -> bool:
        """Whether ``name`` is a table here, re-attaching it from its folder if needed."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return True
        path = self._latest_version(name)
        if path is None:
            return False
        with _CATALOG:
            self._create(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING parquet LOCATION '{path}'")
        return True

    def _create(self, sql: str) -> None:
        """Create a table whose partitions are the folders found at its location, not entries of the catalog.

        Only such a table can be pointed at another folder in one step.
        """
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "false")
        try:
            self.spark.sql(sql)
        finally:
            self.spark.conf.set(setting, before)

    def _files(self, path: str):
        """Hadoop path and file system of ``path``."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _latest_version(self, name: str) -> str | None:
        """Folder of the latest version of ``name`` that was written to its end."""
        folder, files = self._files(f"{self.root}/{check_name(name)}")
        if not files.exists(folder):
            return None
        done = [s.getPath().getParent() for s in files.globStatus(self._files(f"{folder}/v*/_SUCCESS")[0]) or []]
        return max((p.toString() for p in done), default=None)

    def location(self, name: str) -> str | None:
        """Storage folder the catalog entry of ``name`` points at, if registered."""
        if not self.exists(name):
            return None
        rows = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
            .where(F.col("col_name") == "Location")
            .collect()
        )
        return rows[0]["data_type"] if rows else None

    def set_label(self, name: str, text: str) -> None:
        """Keep ``text`` with the current version of table ``name``."""
        file, files = self._files(f"{self.location(name)}/_label")
        out = files.create(file, True)
        out.writeUTF(text)
        out.close()

    def label(self, name: str) -> str | None:
        """What ``set_label`` kept with the current version of ``name``, if anything."""
        file, files = self._files(f"{self.location(name)}/_label")
        if not self.exists(name) or not files.exists(file):
            return None
        opened = files.open(file)
        text = opened.readUTF()
        opened.close()
        return text

    def _new_version(self, name: str) -> str:
        return f"{self.root}/{check_name(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _drop_old_versions(self, name: str, path: str) -> None:
        """Delete versions that this object wrote itself and has since replaced several times."""
        own = self.written.setdefault(name, [])
        own.append(path)
        while len(own) > KEPT_VERSIONS:
            folder, files = self._files(own.pop(0))
            files.delete(folder, True)

    def stale_versions(self, hours: float = 24) -> list[str]:
        """Folders of table versions that were replaced over ``hours`` ago, by whichever job, oldest first.

        Jobs never delete what another run wrote.  Remove these folders with the
        storage's own means; allow ``hours`` for the longest job that reads a table.
        """
        root, files = self._files(self.root)
        versions: dict[str, list[str]] = {}
        for status in files.globStatus(self._files(f"{root}/*/v*")[0]) or []:
            versions.setdefault(status.getPath().getParent().getName(), []).append(status.getPath().toString())
        limit = time.time_ns() - int(hours * 3600e9)
        written = lambda path: int(re.search(r"/v(\d+)-[^/]*$", path)[1])
        stale = []
        for name, paths in versions.items():
            attached = self.spark.catalog.tableExists(self.qualified(name))
            current = {self._latest_version(name), self.location(name) if attached else None}
            # A version is replaced when the next complete one is written.
            done = sorted(written(p) for p in paths if files.exists(self._files(f"{p}/_SUCCESS")[0]))
            replaced = lambda path: next((t for t in done if t > written(path)), None)
            stale += [p for p in paths if p not in current and (replaced(p) or limit) < limit]
        return sorted(stale, key=written)

    def register(self, name: str, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
        """Point catalog table ``name``, with the columns of ``schema``, at the Parquet folder ``path``."""
        qualified = self.qualified(name)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        columns = {(f.name, f.dataType.simpleString(), f.name in partition_by) for f in schema.fields}
        with _CATALOG:
            if self.spark.catalog.tableExists(qualified):
                have = {(c.name, c.dataType, c.isPartition) for c in self.spark.catalog.listColumns(qualified)}
                if have == columns:
                    self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                    self.spark.sql(f"REFRESH TABLE {qualified}")
                    return
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self._create(f"CREATE TABLE {qualified} ({ddl(schema)}) USING parquet{parts} LOCATION '{path}'")

    def partition_columns(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        cols = self.spark.catalog.listColumns(self.qualified(name))
        return [c.name for c in cols if c.isPartition]

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                rebalance: bool = False) -> DataFrame:
        """Make ``df`` the rows of table ``name`` and return them, read from the folder just written.

        ``rebalance`` groups rows by partition value before writing (one more
        shuffle), worth it only when tasks would otherwise write many small files.
        """
        path = self._new_version(name)
        writer = (_partitioned(df, partition_by) if rebalance else df).write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.register(name, path, df.schema, partition_by)
        self._drop_old_versions(name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """``INSERT INTO name SELECT <its columns> FROM df``."""
        target = self.table(name)
        path = self.location(name)
        partition_by = self.partition_columns(name)
        rows = df.select(*target.columns)
        writer = rows.write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Write ``df`` into table ``name``, replacing only the partitions it holds.

        Used for small incremental writes, so rows are grouped by partition
        value first: a few files per partition instead of one per task.
        """
        if not self.exists(name):
            return self.replace(df, name, partition_by, rebalance=True)
        path = self.location(name)
        target = self.table(name)
        (_partitioned(df.select(*target.columns), partition_by).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).format("parquet").save(path))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def rewrite(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the rows of ``name`` with ``transform`` of its current rows."""
        current = self.table(name)
        return self.replace(transform(current), name, self.partition_columns(name))

    def add_missing_columns(self, name: str, fields: T.StructType) -> DataFrame:
        """Add the nullable columns of ``fields`` that table ``name`` lacks."""
        have = set(self.table(name).columns)
        missing = [f for f in fields.fields if f.name not in have]
        if missing:
            spec = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in missing)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({spec})")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Rows of table ``name``, re-attached from its folder in a new session."""
        self.exists(name)
        return self.spark.table(self.qualified(name))

    def attach_all(self) -> None:
        """Bring every table with a folder here into the catalog, as a new session's SQL needs it."""
        root, files = self._files(self.root)
        for name in {s.getPath().getParent().getName() for s in files.globStatus(self._files(f"{root}/*/v*")[0]) or []}:
            self.exists(name)

    def list_tables(self) -> DataFrame:
        """Base tables of the database: ``table_name``, ``table_type``."""
        rows = [(t.name, t.tableType) for t in self.spark.catalog.listTables(self.database)]
        schema = "table_name string, table_type string"
        return self.spark.createDataFrame(rows, schema)

    def discover(self, like: str) -> list[str]:
        """Base tables (not views) whose name matches the SQL LIKE pattern ``like``."""
        found = (
            self.list_tables()
            .where((F.col("table_type") != "VIEW") & F.col("table_name").like(like))
            .orderBy("table_name")
            .collect()
        )
        return [r["table_name"] for r in found]


def _partitioned(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    # Group rows of a partitioned write by partition value, letting adaptive
    # execution split large values and merge small ones, so each partition
    # folder gets a few well-sized files instead of one file per task.
    return df.hint("rebalance", *partition_by) if partition_by else df


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def add_missing_columns(df: DataFrame, fields: T.StructType) -> DataFrame:
    """Add each field of ``fields`` that ``df`` lacks as a typed null column."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in fields.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def union_tables(frames: Sequence[DataFrame], empty: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; ``empty`` gives the columns when there are no frames."""
    out = empty
    for frame in frames:
        out = out.unionByName(frame.select(*empty.columns))
    return out
