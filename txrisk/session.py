"""Spark session defaults and the shared working folder.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "txrisk", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, jobs fall back to a folder below the
    session's warehouse directory, which clusters keep on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_txrisk_checkpoints"
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs and checkpoints below the shared root.

    Passing the same ``run_id`` again resumes from the same checkpoints.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/txrisk/{name}/{run_id}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``txrisk`` importable in Python workers (as ``--py-files`` would).

    Jobs whose tasks run Python (grouped pandas functions, streaming state)
    call this once per application; the zip is built from the installed
    package and distributed by Spark.
    """
    import os
    import tempfile
    import zipfile

    import txrisk

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(txrisk.__file__))
    root = os.path.dirname(package_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="txrisk-pyfiles-"), "txrisk.zip")
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    # The Python process that prepares streaming state takes its modules from here only.
    sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (path, sc.environment.get("PYTHONPATH")) if p)
    _SHIPPED.add(sc.applicationId)
