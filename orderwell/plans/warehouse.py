"""Catalog tables that are replaced atomically, under one database per warehouse.

Parquet tables cannot be updated in place, and overwriting a path that a job
is reading deletes its input. So every replacing write goes to a new folder,
and only after it succeeds does the table's name point at it: readers see the
old table or the new one, never a mix. Tables can also adopt existing read-only
data; the first write to such a table rewrites it into the warehouse instead of
touching the original files.

A table may consist of numbered *parts*, each in a folder of its own. A new version
of it then writes only the parts that change and keeps the others' folders; the
table's name is a view, which moves to the new set of parts in one step.

Each version of a table is published as a small record of its folders and columns,
written as a whole or not at all. A warehouse that is opened by name outlives its
session: opening it registers the last record of every table. A run that dies while
it switches a table thus leaves the old version or the new one.

The current and the previous version of a table are kept. Folders that only older
ones use are removed if this process wrote them; ``unused_folders`` lists those that
earlier processes left.

The root folder comes from the session's ``spark.checkpoint.dir``, a folder
shared by the whole cluster, unless a caller names one.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

log = logging.getLogger(__name__)

# Folder of a warehouse that holds each table's records.
RECORDS = "_published"

# Column, hidden from readers, that numbers the parts of a table.
PART = "_part"

# Versions of a table that are kept.
KEPT_VERSIONS = 2

# How table files are compressed; texts such as keys and hashes take about a third less than with Spark's default.
COMPRESSION = "zstd"

# Folders that this process wrote and has not removed, by the folder of their table.
_written: dict[str, set[str]] = {}


@dataclass(frozen=True)
class Part:
    """One part of a table: its folder, its number of rows, and what its writer noted about it."""

    number: int
    folder: str
    rows: int
    label: str | None = None


def shared_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder. Only a session in one process gets a local one when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif not spark.sparkContext.master.startswith(("local[", "local-")) and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            root = tempfile.mkdtemp(prefix="orderwell-")
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _laid(df: DataFrame, partition_by: Sequence[str], sort_within: Sequence[str]) -> DataFrame:
    """``df`` in the order of its folders and files.

    With both given, each task gets one range of both, so the number of files
    follows the number of tasks plus that of folders, not their product, and a
    large folder is still written by several tasks.
    """
    order = list(dict.fromkeys([*partition_by, *sort_within]))
    if partition_by and sort_within:
        df = df.repartitionByRange(*order)
    return df.sortWithinPartitions(*order) if order else df


def _with_part(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PART, IntegerType())])


class Warehouse:
    """A database whose tables live under ``<root>/<database>``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.database = database
        self.location = f"{root.rstrip('/')}/{database}"

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None, prefix: str = "orderwell") -> "Warehouse":
        root = root or shared_root(spark) + "/warehouse"
        database = f"{prefix}_{uuid.uuid4().hex[:12]}"
        wh = cls(spark, root, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quote(wh.location)}'")
        return wh

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str = "orderwell") -> "Warehouse":
        """The lasting warehouse in ``<root>/<database>``, with its tables as last published; made if absent."""
        wh = cls(spark, root, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quote(wh.location)}'")
        for table, record in wh.published().items():
            if not wh.exists(table):
                schema = StructType.fromJson(record["schema"])
                if "parts" in record:
                    parts = [Part(**part) for part in record["parts"]]
                    if not wh.exists(record["entry"]):
                        wh._register(record["entry"], _with_part(schema), record["location"], (PART,), parts)
                    wh._show(table, schema, record["entry"])
                else:
                    wh._register(table, schema, record["location"], record.get("partition_by", ()))
        return wh

    def add_columns(self, table: str, columns: str) -> None:
        """Adds columns, given as in a schema text, that older rows read as NULL."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({columns})")
        self.spark.catalog.refreshTable(self.name(table))
        last = self._records(table, 1)[0]
        self._publish(table, self.read(table).schema, **{name: value for name, value in last.items() if name != "schema"})

    def published(self) -> dict[str, dict]:
        """The last record of each table: its folders, columns and layout."""
        tables = [folder.rsplit("/", 1)[-1] for folder in self._list(self.path(RECORDS))]
        return {table: self._records(table, 1)[0] for table in sorted(tables) if self._list(self.path(RECORDS, table))}

    def _records(self, table: str, last: int) -> list[dict]:
        """The newest records of a table, the newest first."""
        files = sorted(f for f in self._list(self.path(RECORDS, table)) if f.endswith(".json"))
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        found = []
        for file in reversed(files[-last:]):
            system, at, _ = self._path(file)
            stream = system.open(at)
            found.append(json.loads(read(stream, "UTF-8")))
            stream.close()
        return found

    def _publish(self, table: str, schema: StructType, **record: object) -> None:
        """Writes the next record of a table under a scratch name, then renames it."""
        files = sorted(f for f in self._list(self.path(RECORDS, table)) if f.endswith(".json"))
        number = int(files[-1].rsplit("/", 1)[-1].split(".")[0]) + 1 if files else 0
        scratch = self.path(RECORDS, table, f"_{uuid.uuid4().hex}")
        system, at, _ = self._path(scratch)
        stream = system.create(at)
        stream.write(json.dumps({"schema": schema.jsonValue(), **record}).encode())
        stream.close()
        final = self._path(self.path(RECORDS, table, f"{number:08d}.json"))[1]
        if not system.rename(at, final):
            raise RuntimeError(f"another run published table {table} at the same time")

    def _path(self, path: str) -> tuple[object, object, bool]:
        """The path's file system, the path in its terms, and whether it exists."""
        context = self.spark.sparkContext
        at = context._jvm.org.apache.hadoop.fs.Path(path)
        system = at.getFileSystem(context._jsc.hadoopConfiguration())
        return system, at, system.exists(at)

    def _list(self, folder: str) -> list[str]:
        system, at, exists = self._path(folder)
        return [x.getPath().toString() for x in system.listStatus(at)] if exists else []

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join([self.location, *parts])

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def table_location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else ""

    def owns(self, table: str) -> bool:
        return self.location.split(":", 1)[-1] in self.table_location(table)

    def adopt(self, table: str, path: str) -> None:
        """Registers existing Parquet data as ``table`` without copying or changing it."""
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{_quote(path)}'")
        self._publish(table, self.read(table).schema, location=path)

    def comment(self, table: str, text: str) -> None:
        self.spark.sql(f"COMMENT ON TABLE {self.name(table)} IS '{_quote(text)}'")

    def table_comment(self, table: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Comment'").collect()
        return rows[0]["data_type"] if rows else None

    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str) -> str:
        """Writes ``df`` to a new folder of the table, which a failed write takes away again; returns the folder."""
        location = self.path(table, f"v-{uuid.uuid4().hex}")
        try:
            df.write.mode("errorifexists").options(**{"compression": COMPRESSION, **options}).partitionBy(*partition_by).parquet(location)
        except Exception:
            self._remove(location)
            raise
        return location

    def _remove(self, folder: str) -> None:
        """Removes a folder that this process wrote."""
        system, at, exists = self._path(folder)
        if exists:
            system.delete(at, True)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        comment: str | None = None,
        **options: str,
    ) -> None:
        """Writes ``df`` to a new folder, then switches ``table`` to it. ``options`` are those of the Parquet writer."""
        self.switch_to(table, self._write(table, _laid(df, partition_by, sort_within), partition_by, **options), partition_by)
        if comment is not None:
            self.comment(table, comment)

    def switch_to(self, table: str, location: str, partition_by: Sequence[str] = ()) -> None:
        """Points ``table`` at fully written files in ``location`` (creating it when absent).

        A plain table switches in one ``ALTER TABLE ... SET LOCATION``. A table
        laid out in partition folders is registered anew over the new folder
        and its partitions recovered from the layout under a scratch name, then
        renamed into place; its old files stay, so a failure in between loses
        no data.
        """
        name = self.name(table)
        schema = self.spark.read.parquet(location).schema
        self._publish(table, schema, location=location, partition_by=list(partition_by))
        if not partition_by and self.exists(table) and self.table_location(table) and self.read(table).schema == schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(location)}'")
        else:
            # The new table is registered, and its partitions recovered, under a
            # scratch name first; the live name is then gone only between a drop
            # and a rename, two catalog steps that read no files.
            staged = f"{table}__next_{uuid.uuid4().hex[:12]}"
            self._register(staged, schema, location, partition_by)
            self._drop_entry(table)
            self.spark.sql(f"ALTER TABLE {self.name(staged)} RENAME TO {name}")
        self.spark.catalog.refreshTable(name)
        self._expire(table, [location])

    def _drop_entry(self, table: str) -> None:
        """Forgets a table or view; the files of both stay."""
        if self.exists(table):
            kind = "TABLE" if self.table_location(table) else "VIEW"
            self.spark.sql(f"DROP {kind} {self.name(table)}")

    def _register(
        self, table: str, schema: StructType, location: str, partition_by: Sequence[str] = (), parts: Iterable[Part] = ()
    ) -> None:
        """Creates the catalog entry of fully written files, with their partition folders or the given parts."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet{by} LOCATION '{_quote(location)}'")
        places = " ".join(f"PARTITION ({PART}={p.number}) LOCATION '{_quote(p.folder)}'" for p in parts)
        if places:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {places}")
        elif partition_by and PART not in partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def parts(self, table: str) -> list[Part]:
        """The parts of a table's current version; none for a table in another layout."""
        if not self.exists(table) or self.table_location(table):
            return []
        return [Part(**part) for part in self._records(table, 1)[0]["parts"]]

    def read_parts(self, table: str, parts: Iterable[Part]) -> DataFrame:
        """The rows of some parts of a table; no other part's files are read."""
        record = self._records(table, 1)[0]
        numbers = [part.number for part in parts]
        return self.spark.table(self.name(record["entry"])).where(F.col(PART).isin(numbers)).drop(PART)

    def parts_with(self, table: str, condition: Column) -> list[Part]:
        """The parts of a table that hold a row for which ``condition`` is true."""
        entry = self._records(table, 1)[0]["entry"]
        found = self.spark.table(self.name(entry)).where(condition).select(PART).distinct().collect()
        return [part for part in self.parts(table) if part.number in {row[0] for row in found}]

    def replace_parts(self, table: str, df: DataFrame, labels: dict[int, str | None], kept: Sequence[Part] = ()) -> None:
        """Makes ``table`` consist of the ``kept`` parts and of new ones, written from ``df``.

        Column ``PART`` of ``df`` numbers the new parts, whose numbers are the keys of
        ``labels``; parts without rows are left out. The view moves to the new
        parts in one step; before the first step of a table that had another
        layout, its name is free for a moment.
        """
        location = self._write(table, df, (PART,))
        written = self.spark.read.schema(df.schema).parquet(location)
        counts = {row[PART]: row["count"] for row in written.groupBy(PART).count().collect()}
        new = [Part(n, f"{location}/{PART}={n}", counts[n], label) for n, label in labels.items() if n in counts]
        schema = StructType([field for field in df.schema.fields if field.name != PART])
        entry = f"{table}__parts_{uuid.uuid4().hex[:12]}"
        parts = [*kept, *new]
        self._register(entry, _with_part(schema), location, (PART,), parts)
        self._publish(table, schema, entry=entry, location=location, parts=[asdict(part) for part in parts])
        self._show(table, schema, entry)
        self._expire(table, [part.folder for part in new])

    def _show(self, table: str, schema: StructType, entry: str) -> None:
        if self.exists(table) and self.table_location(table):
            self._drop_entry(table)
        columns = ", ".join(f"`{name}`" for name in schema.names)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT {columns} FROM {self.name(entry)}")

    def _used(self, table: str) -> tuple[set[str], set[str]]:
        """Folders and catalog entries that the kept versions of a table use."""
        records = self._records(table, KEPT_VERSIONS)
        folders = {part["folder"] for record in records for part in record.get("parts", ())}
        folders |= {record["location"] for record in records if "parts" not in record}
        return folders, {record["entry"] for record in records if "entry" in record}

    def _expire(self, table: str, folders: Sequence[str]) -> None:
        """Notes the folders written for the new version, and removes this process's folders that no kept version uses."""
        mine = _written.setdefault(self.path(table), set())
        mine |= set(folders)
        used, entries = self._used(table)
        for folder in mine - used:
            self._remove(folder)
            version, last = folder.rsplit("/", 1)
            if last.startswith(PART) and not any(f"/{PART}=" in other for other in self._list(version)):
                self._remove(version)
        mine &= used
        for old in self.spark.catalog.listTables(self.database, f"{table}__parts_*"):
            if old.name not in entries:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(old.name)}")

    def unused_folders(self) -> list[str]:
        """Folders of tables that no kept version uses, left by earlier processes; nothing reads them any more."""
        found = []
        for table in self.published():
            used = {self._path(folder)[1].toUri().getPath() for folder in self._used(table)[0]}
            for version in self._list(self.path(table)):
                inside = [folder for folder in self._list(version) if f"/{PART}=" in folder]
                for folder in inside or [version]:
                    if self._path(folder)[1].toUri().getPath() not in used:
                        found.append(folder)
        return sorted(found)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()
    ) -> None:
        """Adds ``df`` to ``table`` by column name, creating the table when absent.

        An adopted table is first rewritten into the warehouse, so data that
        the warehouse does not own is never written to.
        """
        if not self.exists(table):
            self.replace(table, df, partition_by, sort_within)
            return
        if not self.owns(table):
            current = self.read(table)
            self.replace(table, current.unionByName(df, allowMissingColumns=True), partition_by, sort_within)
            return
        columns = self.read(table).columns
        _laid(df.select(*columns), partition_by, sort_within).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def drop(self, table: str) -> None:
        """Drops a table this warehouse created as managed (its files go with it)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def save_managed(self, table: str, df: DataFrame) -> None:
        """Writes ``df`` as a managed table, whose files a later ``drop`` removes."""
        df.write.mode("errorifexists").option("compression", COMPRESSION).saveAsTable(self.name(table))
