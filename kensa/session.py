"""Session settings and the shared working folder.

Jobs that write intermediate or warehouse tables put them under the folder
the cluster names in ``spark.checkpoint.dir``: it is shared by all executors
and survives the loss of any one of them.  A machine-local fallback is taken
only in local mode when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a fresh local folder only
    when the session runs in local mode and none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="kensa-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/kensa/{name}-{uuid.uuid4().hex[:12]}"
