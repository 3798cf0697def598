"""Tables that several operators of this subpackage share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from votedelta.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives the optimiser the
    true size of an intermediate result.  The folder is new for every call and
    stays until the cluster clears its shared folder, as the result reads it.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
