"""Reading source tables with their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS
from .store import path_exists


@dataclass(frozen=True)
class SourceTables:
    """A folder of source tables, one Parquet file or folder per table.

    ``root`` may be any Hadoop-compatible URI.  Every read applies the declared
    schema, so column pruning and filters reach the Parquet scan and a missing
    optional column reads as NULL (for instance files written before a column
    was added).
    """

    spark: SparkSession
    root: str
    replaced: dict[str, DataFrame] = field(default_factory=dict)

    def but(self, **tables: DataFrame) -> SourceTables:
        """The same source with some tables in another state, for instance as of an earlier time."""
        return replace(self, replaced=self.replaced | tables)

    def path(self, name: str) -> str:
        """``<name>.parquet``, or the folder ``<name>`` where only that exists."""
        folder = f"{self.root.rstrip('/')}/{name}"
        single = f"{folder}.parquet"
        if not path_exists(self.spark, single) and path_exists(self.spark, folder):
            return folder
        return single

    def read(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name].select(*SOURCE_SCHEMAS[name].names)
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    def stream_path(self, name: str) -> str:
        """A path usable by a file stream source (which needs a folder or glob)."""
        path = self.path(name)
        if path.endswith(".parquet"):
            return re.sub(r"\.parquet$", "[.]parquet", path)
        return path
