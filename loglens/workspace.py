"""Where jobs keep intermediate and per-run output.

Lineage is cut with ``DataFrame.checkpoint()`` or by writing a table into the
shared folder the cluster names in ``spark.checkpoint.dir``, never into a
machine-local temporary folder: an executor lost after the write must not
take the data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`shared_dir` and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/loglens/{name}-{uuid.uuid4().hex}"
