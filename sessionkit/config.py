"""Where jobs keep their outputs, state and stream checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a job never
overwrites or removes anything it did not make itself in the same run. Only a
local session without that setting (as in tests) gets a new temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new temporary folder only for
    a local session that has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their outputs"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="sessionkit-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "sessionkit", job, uuid.uuid4().hex)


def job_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` if the caller names one, else a new folder for this run."""
    return out_dir or run_folder(spark, job)
