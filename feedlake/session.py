"""Where jobs put the tables, checkpoints and quarantines they write.

Every job run writes under a fresh folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). In local mode, a session that names none uses its
SQL warehouse folder.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/feedlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder for ``DataFrame.checkpoint`` if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(run_folder(spark, "checkpoints"))
