"""Spark session and scratch-folder helpers.

Cluster settings (shuffle partitions, executor memory, checkpoint folder)
belong to the cluster's configuration; these helpers only fill in what is
unset so that local runs and tests behave like a small cluster.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_shipped: set[str] = set()


def local_session(app: str = "mortality_panel", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder under the system temp
    directory is made and set. On a cluster that folder would be seen by one
    machine only, so there the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured and not is_local(spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
    path = configured or tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_work_dir(spark: SparkSession, name: str) -> str:
    """A folder that a later run asking for the same ``name`` finds again.

    It lies in the folder that the cluster names, not in the one that Spark makes
    below it for each application.
    """
    return os.path.join(spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark), name)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python functions of a plan import it there; a cluster that was started
    without ``--py-files`` has no other copy.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package)
    folder = os.path.realpath(tempfile.mkdtemp(prefix="run-"))
    spark.sparkContext.addPyFile(shutil.make_archive(
        os.path.join(folder, name), "zip", os.path.dirname(package), name))
    _shipped.add(application)
