"""Session construction and the shared work folder used for written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every jobscope session should carry. Times are pinned to UTC so that
#: instants print the same everywhere; adaptive execution re-plans joins and
#: partition counts from runtime statistics, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "jobscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only in
    local mode, when nothing is set, a fresh folder is made for this process.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="jobscope-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A fixed folder for tables kept across sessions.

    It lies in the folder that ``spark.checkpoint.dir`` names itself, not in the
    one that each application gets below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root.removeprefix("file:"), *parts)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's written tables, under the checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


#: By application: the folder of the package's archive, removed when this process ends.
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Tasks that run package code (the classifier) need it on every executor.
    The package is zipped once and added with ``addPyFile``, which copies it to
    each executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="jobscope-package-")
    sc.addPyFile(shutil.make_archive(os.path.join(folder.name, "jobscope"), "zip",
                                     root_dir=os.path.dirname(package_dir), base_dir="jobscope"))
    _SHIPPED[sc.applicationId] = folder
