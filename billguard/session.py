"""Session helpers: a local session for development and the shared work folder.

Jobs never create their own session; they take the caller's. Stored models,
control results and streaming checkpoints live under a work root that comes
from the session's ``spark.checkpoint.dir`` (a shared folder on a cluster).
Only a local-mode session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "billguard") -> SparkSession:
    """A local session tuned for small inputs: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Call-site capture inspects the Python stack on every DataFrame call;
        # it only enriches error messages, and costs seconds of planning time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Folder for stored models, result tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh private folder, which is then recorded in
    the session so later calls agree. A cluster session without it is an error:
    a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        root = root.rstrip("/")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(f"{root}/checkpoints")
        return root
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running stored jobs")
    root = tempfile.mkdtemp(prefix="billguard-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python in tasks (the per-file CSV parser) need the package on
    the executors. It is zipped once per Spark application and distributed with
    ``addPyFile``, Spark's own file distribution, so the workers import the
    same code as the driver wherever the driver was started.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="billguard-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "billguard"), "zip", os.path.dirname(package_dir), "billguard")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


_SHIPPED: set[str] = set()
