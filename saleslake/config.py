"""Where jobs keep their own files: a shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every executor can reach.
    Only a local session with no setting gets a folder of its own, so a single-machine run works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    # The setting cannot change in a running session; the context's checkpoint folder can.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="saleslake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared root if it has no folder yet."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/saleslake/{name}-{uuid.uuid4().hex[:12]}"
