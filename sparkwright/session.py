"""Session helpers: building a session, the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import hashlib
import tempfile
import warnings

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Larger generated methods are never JIT-compiled by HotSpot; per-operator code is faster then.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

def build_session(app_name: str = "sparkwright", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from the session.

    On a cluster ``spark.checkpoint.dir`` names shared storage that survives lost
    executors. Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="sparkwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stream_root(spark: SparkSession) -> str:
    """Folder of stream checkpoints: the configured shared folder, the same in every session.

    Spark's own checkpoint folder has a new name in each session, so a stream kept there
    could not resume. A local session without the setting starts anew each time.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (configured or checkpoint_dir(spark)).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages read fixed data."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for written tables: ``sparkwright.warehouse.dir`` or Spark's warehouse."""
    root = spark.conf.get("sparkwright.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/")
    if not spark.sparkContext.master.startswith("local") and root.startswith("file:") and not spark.conf.get("sparkwright.warehouse.dir", None):
        warnings.warn(f"tables are written to {root}; set sparkwright.warehouse.dir if executors do not share it", stacklevel=2)
    return root


def job_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """Default output folder of a job over ``source_dir``: the warehouse, tagged by the source."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/sparkwright/{tag}/{name}"
