"""Session helpers: shared folders for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "tarmac.output.dir"


def build_session(master: str = "local[*]", app: str = "tarmac", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
        # Keyed tables hold one folder per key; list them on the driver unless there are thousands.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the session's own checkpoint folder.

    On a cluster one of them must be set by the deployment, since every executor has to reach it. Only a
    local-mode session without either gets a fresh folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if context.getCheckpointDir() is None:
        if not configured and not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by all executors")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="tarmac-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables: ``tarmac.output.dir`` if set, else the shared folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        shared_root(spark)
        return configured.rstrip("/")
    return shared_root(spark) + "/tarmac"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``. Later runs have later names."""
    return f"{output_root(spark)}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_location(spark: SparkSession, name: str, table: str = "") -> str:
    """The table that the latest finished run of job ``name`` saved; ``table`` names one of several, such as ``flights``.

    A rerun saves to a folder of its own and replaces the earlier result once it has finished, so readers
    never see half a table. Raises ``FileNotFoundError`` if no run has finished.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(f"{output_root(spark)}/{name}")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted((x.getPath().toString() for x in files.listStatus(root)), reverse=True) if files.exists(root) else []
    for run in runs:
        saved = f"{run}/{table}".rstrip("/")
        if files.exists(path(f"{saved}/_SUCCESS")):
            return saved
    raise FileNotFoundError(f"no finished run of {name} under {root}")
