"""Session settings and the shared work area.

Jobs that write (landing folders, the fact table, marts, models, stream
checkpoints) put their files under one shared root: the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder is on shared
storage, so a lost executor or a restarted driver finds every file again.
Only a local session without that setting gets a private temporary root.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every creditflow job relies on: UTC calendar arithmetic, adaptive
# execution with skew splitting, and footer-only MIN/MAX/COUNT on Parquet.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits and post-shuffle partitions of about a quarter gigabyte keep task
    # counts manageable on very large inputs; adaptive execution merges small ones.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_roots: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "creditflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(conf or {})}
    if _CHECKPOINT_KEY in settings and "spark.sql.warehouse.dir" not in settings:
        # Keep the catalog's own folder in the shared work folder, not the launch directory.
        settings["spark.sql.warehouse.dir"] = settings[_CHECKPOINT_KEY].rstrip("/") + "/catalog"
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.parquet.aggregatePushdown",
                "spark.sql.streaming.stateStore.providerClass",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def work_root(spark: SparkSession) -> str:
    """The shared folder for files the jobs write.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only a local-mode
    session without that setting gets one of its own, made once per
    application, which also becomes the context's checkpoint folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; creditflow writes "
            "its tables, models and stream checkpoints there")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="creditflow-")
        spark.sparkContext.setCheckpointDir(_local_roots[app] + "/rdd-checkpoints")
    return _local_roots[app]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
