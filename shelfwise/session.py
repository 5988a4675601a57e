"""Where jobs keep the tables they write.

Jobs that must persist intermediate or final tables (splits, saved models,
stream checkpoints, quarantine tables) write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so concurrent or repeated runs never clobber each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from the session.

    On a cluster the setting must be present. Only a local session without the
    setting (a test or a laptop run) gets a private folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for its tables"
            )
        root = tempfile.mkdtemp(prefix="shelfwise-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    root = shared_root(spark)
    path = f"{root}/shelfwise/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
