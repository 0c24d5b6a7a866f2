"""Session helpers: building a session and locating shared storage.

Library functions never create a session themselves; these helpers serve the
command-line runner and the tests.  Output folders are taken from the cluster's
shared checkpoint location so that every executor can reach them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "ballotspark.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ballotspark") -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, without a trailing slash.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Raises when neither is set: jobs that cut lineage or keep streaming state
    must not fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call sparkContext.setCheckpointDir) before running jobs")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Base folder for result tables: ``ballotspark.output.dir`` if set,
    else a folder inside the shared checkpoint location."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_root(spark) + "/ballotspark-output"


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, never-used folder under the output root for one run."""
    return f"{output_root(spark)}/{kind}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ballotspark`` importable in Python workers (pandas functions run
    there) by adding a zip of the package to the session, once per context.

    The zip is written on the driver; Spark sends it to every executor, so no
    shared folder is involved.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="ballotspark-")), "ballotspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
