"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from votedelta.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared layout."""


def check_columns(found: StructType, declared: StructType, label: str) -> None:
    """Raise ``SchemaMismatch`` unless the same names carry the same types.

    Order is not compared: a dataset partitioned by ``year`` folders lists
    that column last, and the declared schema still reads it by name.
    """
    got = sorted((f.name, f.dataType.simpleString()) for f in found.fields)
    want = sorted((f.name, f.dataType.simpleString()) for f in declared.fields)
    if got != want:
        raise SchemaMismatch(f"{label}: expected columns {want}, found {got}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema.

    Every read is validated, as a table may have landed anew since the last
    one.  This reads only a Parquet footer of the dataset (no data), then
    the scan itself uses the declared schema so that column pruning and
    filter pushdown apply as usual. Columns come back in declared order even
    when some are partition folders (which a scan otherwise lists last).
    """
    declared = TABLES[name]
    path = table_path(folder, name)
    if validate:
        check_columns(spark.read.parquet(path).schema, declared, path)
    scan = spark.read.schema(declared).parquet(path)
    return scan if scan.columns == declared.fieldNames() else scan.select(*declared.fieldNames())


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
