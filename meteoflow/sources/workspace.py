"""Where jobs keep their own output, progress records and lineage cuts.

Jobs write only below the shared folder the cluster names in the session's
``spark.checkpoint.dir`` setting, which every executor can reach. Each call
takes a fresh, uniquely named sub-folder, so concurrent or repeated runs never
clobber each other and nothing outside that sub-folder is ever removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (one machine is
    the whole cluster), a new folder in the machine's temporary area is taken
    and registered as the checkpoint folder. On a real cluster a missing
    setting is an error: a machine-local folder would break as soon as work
    runs on more than one host.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="meteoflow-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach before running this job")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused location below the shared folder, named after ``label``."""
    return os.path.join(shared_root(spark), "meteoflow", f"{label}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's reliable checkpoints at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))
