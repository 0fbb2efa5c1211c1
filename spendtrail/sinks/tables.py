"""Tables published in releases, as Parquet folders and catalog tables.

A release is a new folder, ``{root}/{id}/{table}``.  Its tables are written
first; then the catalog is pointed at them, and one small file under
``{root}/releases`` says where they are: from then on stores read them from there,
all of them or none.  If any of that fails, the catalog is pointed back.  Nothing
that was published before is overwritten or deleted, so readers are never
disturbed.  Old releases can be removed once no table is read from them.

Tables are registered as external tables of one catalog database.  A view over
several of them reads the folders of one release and is replaced in a single
catalog step when a later one changes them: who queries it sees all of the old
release or all of the new one, at any moment.  The root defaults to a folder of
the session's warehouse; pass a shared path to publish elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.session import path_exists, stored, warehouse_path

RELEASE_SCHEMA = "name string, folder string, appended boolean, view string, released timestamp"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "viagens"):
        self.spark = spark
        self.database = database
        self.root = (root or warehouse_path(spark, f"{database}.db")).rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    # ---- writing -------------------------------------------------------------
    @contextmanager
    def release(self, append: bool = False, views: Mapping[str, str] | None = None) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
        """Publish several tables together.

        Gives a function ``write(df, name)`` that stores a table and returns it
        as stored.  The tables replace those published before (with ``append``,
        add to them) when the block ends, and not at all if it fails.

        ``views`` are published with them: queries by name, which write a table of
        the store as ``{table}``.  They follow every later release."""
        release, written, views = uuid.uuid4().hex, {}, dict(views or {})

        def write(df: DataFrame, name: str) -> DataFrame:
            folder = f"{self.root}/{release}/{name}"
            rows = stored(df, folder)
            written[name] = folder
            return rows

        yield write
        if not written and not views:
            return
        before = dict(self._folders), dict(self._views)
        after = {**before[0], **{name: [*(before[0].get(name, []) if append else []), folder] for name, folder in written.items()}}
        known = {name: self.spark.catalog.tableExists(f"{self.database}.{name}") for name in (*written, *views)}
        try:
            self._switch(written, after, {**before[1], **views})
            entries = [(name, folder, append, None) for name, folder in written.items()] + [(name, None, False, sql) for name, sql in views.items()]
            log = self.spark.createDataFrame(entries, "name string, folder string, appended boolean, view string")
            log.coalesce(1).withColumn("released", F.current_timestamp()).write.parquet(f"{self.root}/releases/{release}")
        except BaseException:
            self._switch([name for name in written if known[name]], *before)
            for name in known:
                if not known[name]:
                    self.spark.sql(f"DROP {'VIEW' if name in views else 'TABLE'} IF EXISTS {self.qualified(name)}")
            raise
        self._folders, self._views = after, {**before[1], **views}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Publish one table and return it as stored."""
        with self.release() as write:
            return write(df, name)

    def stream_path(self, name: str) -> str:
        """The folder of a table that a stream writes by itself."""
        return f"{self.root}/{name}"

    def _switch(self, tables: Iterable[str], folders: Mapping[str, list[str]], views: Mapping[str, str]) -> None:
        """Point the catalog's entries of ``tables``, and all views over them, at ``folders``."""
        for name in tables:
            self._point(name, folders.get(name, []))
        for name, sql in views.items():
            sources = [table for table in folders if f"{{{table}}}" in sql]
            if name not in folders and (set(sources) & set(tables) or not self.spark.catalog.tableExists(f"{self.database}.{name}")):
                for table in sources:
                    parts = [f"SELECT * FROM parquet.`{folder}`" for folder in folders[table]]
                    sql = sql.replace(f"{{{table}}}", f"({' UNION ALL '.join(parts)})")
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {sql}")

    def _point(self, name: str, folders: list[str]) -> None:
        """Let a catalog table read its folder; a table of several has no entry."""
        q, folder = self.qualified(name), folders[0] if len(folders) == 1 else None
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            if self.spark.catalog.getTable(f"{self.database}.{name}").tableType != "EXTERNAL":
                raise ValueError(f"{q} is not a table of this store; choose another database")
            if folder and self.spark.read.parquet(folder).schema == self.spark.table(q).schema:
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(q)
                return
            self.spark.sql(f"DROP TABLE {q}")  # the entry, not the files
        if folder:
            self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{folder}'")

    def create_view(self, name: str, sql: str) -> DataFrame:
        """Publish a view (see ``release``); it stores the query, not rows."""
        with self.release(views={name: sql}):
            pass
        return self.spark.table(self.qualified(name))

    # ---- reading -------------------------------------------------------------
    @cached_property
    def _log(self) -> tuple[dict[str, list[str]], dict[str, str]]:
        """Each published table's folders and each view's query, as of the first read."""
        log, folders, views = f"{self.root}/releases", {}, {}
        if path_exists(self.spark, log):
            entries = self.spark.read.schema(RELEASE_SCHEMA).option("recursiveFileLookup", "true").parquet(log)
            for entry in entries.orderBy("released").collect():
                if entry.view is not None:
                    views[entry.name] = entry.view
                    continue
                if not entry.appended:
                    folders[entry.name] = []
                folders.setdefault(entry.name, []).append(entry.folder)
        return folders, views

    @cached_property
    def _folders(self) -> dict[str, list[str]]:
        return self._log[0]

    @cached_property
    def _views(self) -> dict[str, str]:
        return self._log[1]

    def has(self, name: str) -> bool:
        return name in self._folders or path_exists(self.spark, self.stream_path(name))

    def read(self, name: str) -> DataFrame:
        """A table as published, in this session or an earlier one."""
        return self.spark.read.parquet(*self._folders.get(name, [self.stream_path(name)]))
