"""Session helpers: a tuned local session for tests and timing, and the
shared folder that jobs use for stored tables and streaming checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session from the cluster's own settings instead;
    every operator in this package works the same way there.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("votedelta")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables and streaming checkpoints live below it, so they survive the
    loss of any executor.  When the setting is unset the session must be a
    local one (tests, single-machine runs): a fresh folder is created and set,
    because a machine-local folder is never valid on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return os.path.dirname(existing.rstrip("/"))
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="votedelta-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one small intermediate feeds several consumers: each consumer
    would otherwise push its own filters into the shared subplan, which
    defeats exchange reuse and rescans the large inputs.  The checkpoint is
    reliable (it survives executor loss) and cuts the lineage.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


_shipped: set[str] = set()

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session,
    and bound the memory that rows take on their way to and from them.

    Operators that run Python on the executors call this first.  In local mode
    the package is zipped once per application and added with ``addPyFile``.
    On a cluster the package must already be provided to the executors
    (``--py-files`` or an installed wheel), so nothing is staged on the
    driver's local disk.

    Python gets rows in batches, which both it and the executor hold several
    times outside the heap.  Spark allows 64 MB each; this makes it 4 MB for the
    session, unless the session has a limit of its own.
    """
    import shutil

    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")
    app = spark.sparkContext.applicationId
    if app in _shipped or not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="votedelta-code-")
    archive = shutil.make_archive(os.path.join(staging, "votedelta"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
