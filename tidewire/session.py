"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Hour keys and written timestamps are UTC wall-clock; repeated JSON keys keep
# the last occurrence, as a strict JSON reader would.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job depends on."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh folder is created and
    registered, so single-machine runs behave like cluster runs.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return _plain(root)
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidewire-")
    sc.setCheckpointDir(root)
    return _plain(sc.getCheckpointDir())


def _plain(uri: str) -> str:
    """A local ``file:`` URI as a plain path; other URIs unchanged."""
    uri = uri.rstrip("/")
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and
    read it from there.

    For a derived table that several branches of one job read: without it,
    each branch would recompute the frames' classification.  A written table
    cuts the lineage like a checkpoint, survives the loss of executors, and is
    columnar, so each branch reads only the columns it needs.
    """
    path = work_dir(df.sparkSession, "stage") + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
