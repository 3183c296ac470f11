"""A warehouse of Parquet tables with all-or-nothing publishing.

Parquet folders accept neither ``UPDATE`` nor ``MERGE``, and overwriting a
folder that the same plan reads destroys it.  Every write therefore goes to a
fresh folder ``tables/<name>/<load>/`` and becomes visible only when a load
publishes.  Publishing adds one small file to ``_state/`` that says which
folders make up each table now; readers use the newest one.  A load thus
publishes all its tables together or not at all, and one that stops earlier
leaves unreferenced folders behind and changes nothing that readers see.  One
writer per warehouse is assumed; a second one fails when it publishes.

Dimensions are stored by ranges of their business key, so a small batch of
changes writes only the ranges that hold its keys (:meth:`Transaction.write`
with ``key``).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Keys of one range.  A range of a dimension should fill a file or a few.
PART_KEYS = 1 << 20
#: Ids and times of a table mostly rise, so that their differences take half the space.
FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}
_PART = "_part"


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system that serves ``path``, and the path as it wants it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


@dataclass(frozen=True)
class TableVersion:
    """What makes up a table: its folders, and what later loads must know about it.

    ``high_key`` is the highest surrogate key ever issued, also for rows that are gone.  ``tags``
    holds the latest tag of each stream that appended to the table.  ``part_keys`` is the number
    of keys in a range, if the table is stored by key ranges.
    """

    folders: list[str] = field(default_factory=list)
    schema: str | None = None
    high_key: int = 0
    tags: dict[str, str] = field(default_factory=dict)
    part_keys: int | None = None

    def parts(self) -> dict[int, str]:
        """Folder of each key range."""
        return {int(f.rsplit("=", 1)[1]): f for f in self.folders}


class Warehouse:
    """Versioned tables under one root folder (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str, part_keys: int = PART_KEYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_keys = part_keys
        self._schemas: dict[str, T.StructType] = {}
        self._state: dict[str, TableVersion] | None = None
        self._number = 0

    # -- reading -------------------------------------------------------------
    def _load_state(self) -> dict[str, TableVersion]:
        if self._state is None:
            self._number = max(self._published(), default=0)
            self._state = self._state_of(self._number) if self._number else {}
        return self._state

    def _published(self) -> list[int]:
        fs, folder = _file_system(self.spark, f"{self.root}/_state")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return [int(n.split(".")[0]) for n in names if n.endswith(".json") and n[0].isdigit()]

    def _state_path(self, number: int) -> str:
        return f"{self.root}/_state/{number:012}.json"

    def _state_of(self, number: int) -> dict[str, TableVersion]:
        fs, path = _file_system(self.spark, self._state_path(number))
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {name: TableVersion(**version) for name, version in json.loads(text)["tables"].items()}

    def refresh(self) -> None:
        self._state = None

    def tables(self) -> list[str]:
        return sorted(self._load_state())

    def has(self, name: str) -> bool:
        return name in self._load_state()

    def version(self, name: str) -> TableVersion:
        return self._load_state().get(name, TableVersion())

    def high_key(self, name: str) -> int:
        """Highest surrogate key ever issued for ``name`` (kept across replacements)."""
        return self.version(name).high_key

    def register_schema(self, name: str, schema: T.StructType) -> None:
        self._schemas[name] = schema

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if not self.has(name):
            raise KeyError(f"table {name} has never been published in {self.root}")
        return self._read(name, self.version(name), schema)

    def read_or_none(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        return self.read(name, schema) if self.has(name) else None

    def _read(self, name: str, version: TableVersion, schema: T.StructType | None = None) -> DataFrame:
        """The version's rows; columns that older files lack are NULL."""
        schema = schema or self._schemas.get(name) or T.StructType.fromJson(json.loads(version.schema))
        if not version.folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*version.folders)

    # -- writing -------------------------------------------------------------
    def begin(self, run_ts: dt.datetime | None = None) -> "Transaction":
        self._load_state()
        return Transaction(self, run_ts)

    @property
    def load_number(self) -> int:
        """Number of the newest published load; :meth:`restore` takes it."""
        self._load_state()
        return self._number

    def restore(self, number: int) -> None:
        """Publish every table once more as load ``number`` left it.

        Surrogate keys issued since then are not issued again.
        """
        current = self._load_state()
        earlier = self._state_of(number)
        self._publish({name: replace(version, high_key=max(version.high_key, self.high_key(name)))
                       for name, version in earlier.items()}
                      | {name: TableVersion(schema=v.schema, high_key=v.high_key, part_keys=v.part_keys)
                         for name, v in current.items() if name not in earlier})

    def _publish(self, tables: dict[str, TableVersion], run_ts: dt.datetime | None = None) -> None:
        text = json.dumps({"run_ts": run_ts and run_ts.isoformat(),
                           "tables": {name: asdict(version) for name, version in tables.items()}})
        number = self._number + 1
        fs, draft = _file_system(self.spark, f"{self.root}/_state/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.writeBytes(text)
        out.close()
        target = _file_system(self.spark, self._state_path(number))[1]
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another load has published in {self.root} since this one began")
        self._state, self._number = tables, number


class Transaction:
    """Writes of one load; invisible to readers until :meth:`commit`."""

    def __init__(self, warehouse: Warehouse, run_ts: dt.datetime | None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.run_ts = run_ts
        self.id = uuid.uuid4().hex
        self.versions: dict[str, TableVersion] = {}

    def _shaped(self, name: str, df: DataFrame, schema: T.StructType | None) -> DataFrame:
        schema = schema or self.warehouse._schemas.get(name)
        if schema is None:
            return df
        self.warehouse.register_schema(name, schema)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def _current(self, name: str) -> TableVersion:
        return self.versions.get(name) or self.warehouse.version(name)

    def _folder(self, name: str) -> str:
        return f"{self.warehouse.root}/tables/{name}/{self.id}"

    def write(self, name: str, df: DataFrame, schema: T.StructType | None = None, high_key: int | None = None,
              key: str | None = None, parts: set[int] | None = None) -> DataFrame:
        """Write a new version of ``name``; return it read back from storage.

        With ``key`` the rows are stored by ranges of it.  ``parts`` then names the ranges that
        ``df`` replaces; the files of all others stay part of the table as they are.
        """
        df = self._shaped(name, df, schema)
        old, folder, width = self.warehouse.version(name), self._folder(name), None
        if key is None:
            df.write.mode("overwrite").options(**FILE_OPTIONS).parquet(folder)
            folders = [folder]
        else:
            width = old.part_keys or self.warehouse.part_keys
            # Ranged by the first column too, so that a key with many versions spans several tasks.
            (df.withColumn(_PART, _part_of(key, width)).repartitionByRange(_PART, df.columns[0])
             .write.mode("overwrite").options(**FILE_OPTIONS).partitionBy(_PART).parquet(folder))
            fs, path = _file_system(self.spark, folder)
            written = [f"{folder}/{n}" for s in fs.listStatus(path) if "=" in (n := s.getPath().getName())]
            kept = [f for p, f in old.parts().items() if p not in parts] if parts is not None else []
            folders = kept + sorted(written)
        self.versions[name] = TableVersion(folders, df.schema.json(), max(old.high_key, high_key or 0), old.tags, width)
        return self.read(name)

    def touched(self, name: str, keys: DataFrame, key: str) -> set[int] | None:
        """The ranges of ``name`` that hold the keys of a batch, also ranges that don't exist yet.

        At most one number for each range reaches the driver.  ``None`` if the table isn't stored
        by ranges, so that all of it must be read and written.
        """
        width = self.warehouse.version(name).part_keys
        if width is None:
            return None
        return {r[0] for r in keys.select(_part_of(key, width)).distinct().collect()}

    def read_parts(self, name: str, parts: set[int] | None) -> DataFrame | None:
        """The published rows in the given ranges (all rows for ``None``); ``None`` without a table."""
        if not self.warehouse.has(name):
            return None
        version = self.warehouse.version(name)
        if parts is not None:
            version = replace(version, folders=[f for p, f in version.parts().items() if p in parts])
        return self.warehouse._read(name, version)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None,
               tag: tuple[str, str] | None = None, high_key: int | None = None) -> DataFrame:
        """Add one more folder to ``name``; return the added rows read back from storage.

        ``tag`` is a stream's name and how far it has come.
        """
        df = self._shaped(name, df, schema)
        old, folder = self.warehouse.version(name), self._folder(name)
        df.write.options(**FILE_OPTIONS).parquet(folder)
        self.versions[name] = TableVersion([*old.folders, folder], df.schema.json(), max(old.high_key, high_key or 0),
                                           old.tags | dict([tag] if tag else []))
        return self.warehouse._read(name, TableVersion([folder], df.schema.json()))

    def declare(self, name: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        """Change the schema of ``name`` alone, or take over existing ``folders`` under it.

        No file is read or written; a column that the files lack is NULL.
        """
        old = self._current(name)
        self.warehouse.register_schema(name, schema)
        self.versions[name] = replace(old, schema=schema.json(), folders=folders or old.folders)
        return self.read(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """This load's version of ``name`` if written, else the published one."""
        if name in self.versions:
            return self.warehouse._read(name, self.versions[name], schema)
        return self.warehouse.read(name, schema)

    def commit(self) -> None:
        if self.versions:
            self.warehouse._publish(self.warehouse._load_state() | self.versions, self.run_ts)


def _part_of(key: str, width: int) -> Column:
    return F.coalesce(F.floor(F.col(key) / width), F.lit(0)).cast("long").alias(_PART)
