"""Session settings and per-run working storage.

Jobs that store tables (ingestion, marts, catalog objects) write them under a
workspace folder.  The folder lives in the shared checkpoint location the
cluster names in ``spark.checkpoint.dir``; only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "pitwall", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master=None`` keeps the master chosen by ``spark-submit``; likewise
    ``shuffle_partitions=None`` keeps the cluster's own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from the session (``spark.checkpoint.dir`` or a directory set with
    ``setCheckpointDir``).  A local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pitwall jobs")


@dataclass(frozen=True)
class Workspace:
    """A folder and a catalog database owned by one run of a job."""

    path: str
    database: str

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    """Make a fresh workspace (folder plus database) for one job run."""
    token = uuid.uuid4().hex[:12]
    path = f"{checkpoint_root(spark).rstrip('/')}/pitwall/{label}-{token}"
    database = f"pw_{label}_{token}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path}/catalog'")
    return Workspace(path=path, database=database)
