"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "incident_grid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and stream progress below it, so
    every executor sees them and a lost executor loses nothing. The setting
    is read from the session; when it is absent, the folder set with
    ``SparkContext.setCheckpointDir`` is used. Only a local session, whose
    executors share the driver's disk, gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="incident-grid-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers (once per application)."""
    import os
    import shutil
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    # The archive is read by the driver only; a remote shared folder cannot take local writes.
    folder = base if "://" not in base or base.startswith("file:") else tempfile.mkdtemp(prefix="pkg-")
    target = f"{folder.removeprefix('file:')}/python-package-{uuid.uuid4().hex[:12]}"
    archive = shutil.make_archive(target, "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
