"""A versioned table store on any Hadoop-compatible file system.

Each publish writes a complete new version folder, and only after that write
has committed records the version's name in the table's commit log (a small
text dataset beside the versions).  Tables that belong together can share one
version and so one commit.  Readers take the newest logged version,
so a reader during a run sees the previous complete table, and a run that
stops half-way leaves an unlogged folder that no reader ever picks.  Rerunning
simply publishes again: no rows of an earlier run remain in the new version
and none appear twice.  The log also holds each version's schema, so a
partitioned table without rows can be read back.

Older versions are left in place for readers that already hold them; prune
them with the storage system's retention rules.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION_PREFIX = "version-"


_STAMP = "%Y%m%dT%H%M%S%fZ"


def _new_version(last: str | None) -> str:
    """A name that sorts after ``last``, even if this host's clock is behind."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if last:
        now = max(now, _dt.datetime.strptime(last.split("-")[1], _STAMP) + _dt.timedelta(microseconds=1))
    return f"{_VERSION_PREFIX}{now.strftime(_STAMP)}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables below ``root``, each a series of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new complete version of ``name``; returns its path."""
        version = _new_version(self._newest(name)[0])
        path = f"{self.table_dir(name)}/{version}"
        self._write(path, df, partition_by)
        self._commit(name, version, df.schema.jsonValue())
        return path

    def publish_together(self, name: str, tables: Mapping[str, DataFrame],
                         partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
        """Write several tables as one new version of the set ``name``.

        A single commit follows the last write, so whoever reads the set gets
        all tables of one run, also while a run writes or after it stopped
        half-way.  Returns the tables as stored.
        """
        version = _new_version(self._newest(name)[0])
        for table, df in tables.items():
            self._write(f"{self.table_dir(name)}/{version}/{table}", df, (partition_by or {}).get(table, ()))
        self._commit(name, version, {table: df.schema.jsonValue() for table, df in tables.items()})
        return self._read_set(name, version, {table: df.schema for table, df in tables.items()})

    def read_together(self, name: str) -> dict[str, DataFrame]:
        """All tables of the newest committed version of the set ``name``."""
        version, schemas = self._newest(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of the set {name!r} under {self.root}")
        return self._read_set(name, version, {table: StructType.fromJson(s) for table, s in schemas.items()})

    def _read_set(self, name: str, version: str, schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
        return {table: self.spark.read.schema(schema).parquet(f"{self.table_dir(name)}/{version}/{table}")
                for table, schema in schemas.items()}

    def _write(self, path: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def _commit(self, name: str, version: str, schema: dict) -> None:
        marker = self.spark.range(1).select(F.lit(f"{version} {json.dumps(schema)}").alias("value"))
        marker.write.mode("errorifexists").text(f"{self.table_dir(name)}/commits/{version}")

    def _newest(self, name: str) -> tuple[str | None, dict | None]:
        """Name and schema, as JSON, of the newest committed version, if there is one."""
        try:
            log = self.spark.read.text(f"{self.table_dir(name)}/commits/{_VERSION_PREFIX}*")
            newest = log.agg(F.max("value").alias("version")).first()
        except AnalysisException:
            return None, None
        version, _, schema = (newest["version"] or "").partition(" ")
        return version or None, json.loads(schema) if schema else None

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed version, or None if there is none."""
        version, _ = self._newest(name)
        return version and f"{self.table_dir(name)}/{version}"

    def publish_and_read(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``df`` and return the rows as stored, for the next step."""
        return self.spark.read.schema(df.schema).parquet(self.publish(name, df, partition_by))

    def read_partition(self, name: str, column: str, value: str) -> DataFrame:
        """Rows of one partition of a table published with ``partition_by``;
        the filter on the partition column prunes the other folders."""
        return self.read(name).where(F.col(column) == F.lit(value))

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        version, schema = self._newest(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        reader = self.spark.read.schema(StructType.fromJson(schema)) if schema else self.spark.read
        return reader.parquet(f"{self.table_dir(name)}/{version}")
