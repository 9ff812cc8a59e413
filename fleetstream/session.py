"""Session settings the jobs rely on, and where jobs keep their working files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time (only for display; the jobs
# themselves never depend on it), adaptive execution for partition coalescing
# and skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetstream", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  The
    jobs never invent a machine-local folder: on a cluster this must be a
    shared file system that every executor and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root and root.startswith("file:"):
        root = root[len("file:"):]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder for checkpoints and job tables"
        )
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "fleetstream", f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetstream`` importable on executors (for ``mapInArrow`` and
    ``foreachPartition`` code) by zipping it into the shared work folder and
    adding it with ``addPyFile``.  Done once per Spark context; a cluster
    that installs the package on its executors can ignore it."""
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_work_dir(spark, "package") + ".zip"
    if "://" in target:
        # Not a local path: build the archive on the driver; Spark serves it
        # to the executors itself.
        import tempfile

        target = os.path.join(tempfile.mkdtemp(prefix="fleetstream-"), "fleetstream.zip")
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(sc.applicationId)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the Spark context at the shared checkpoint folder if it has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def materialize(df):
    """Write an intermediate once to the shared checkpoint folder and read it from there.

    For operators that read their input twice (a summary and a pass over the
    rows): without it, both branches would recompute the input from the raw
    topic, parsing every record twice.  ``checkpoint()`` is reliable: the
    files live in the shared folder, so a lost executor does not force the
    parse to run again, and the lineage is cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
