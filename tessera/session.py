"""Session helpers: a tuned local session and the shared folder for job output.

Jobs that cut lineage (iterative graph and clustering loops, global
positions) or that write side outputs need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced.  Only a local-mode session without the
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "tessera", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and side outputs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set on
    the SparkContext).  When none is set and the master is local, a private
    folder is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/output/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, for tables and views made by one call."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def checkpoint(df):
    """Materialises ``df`` as a reliable checkpoint in the shared folder and returns it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
