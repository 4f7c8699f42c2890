"""Session helpers: a local session for tests and tools, and the shared folders a job
writes to (checkpoints and published tables)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.riskmart.work.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riskmart") -> SparkSession:
    """A local session configured the way the tests and tools run the library."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names (``spark.checkpoint.dir`` or one already set on the
    SparkContext). Only a local session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskmart-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables a job publishes when the caller names none.

    ``spark.riskmart.work.dir`` wins; otherwise a folder inside the shared checkpoint
    folder is used.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/riskmart-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result must be computed exactly once (row numbering, iteration state),
    so that a lost executor recomputes nothing that could come out different.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
