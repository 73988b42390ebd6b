"""Where the library keeps the folders it writes, taken from the session.

Lake tables, serving-table locations and checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="martflow-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/martflow/{label}-{uuid.uuid4().hex[:12]}"
