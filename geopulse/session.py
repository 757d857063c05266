"""Session set-up and the shared work folder.

Jobs that must cut lineage or keep durable progress write under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
private folder of its own; a cluster session without it is an error, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Largest generated method HotSpot will JIT-compile (its HugeMethodLimit). Whole-stage code
# above it runs interpreted; with this limit Spark splits such stages into per-operator code.
JIT_FRIENDLY_METHOD_LIMIT = 8000


def local_session(app: str = "geopulse", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.codegen.hugeMethodLimit", str(JIT_FRIENDLY_METHOD_LIMIT))
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session only when it is unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = tempfile.mkdtemp(prefix="geopulse-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats none of the work before them,
    and Spark knows the table's true size when it chooses between broadcast and shuffle."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
