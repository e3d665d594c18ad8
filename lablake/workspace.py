"""Where jobs put the tables they write when the caller gives no folder.

Jobs that only take a session and an input folder write their layers into a
fresh folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so every executor sees the same files and a lost
executor never takes a layer with it. The setting is read from the session. Only
a session that runs on one machine may do without it: its temporary folder is
seen by all its tasks.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        folder = tempfile.gettempdir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder for "
            "checkpoints and intermediate tables"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_dir(spark)}/lablake/{purpose}-{uuid.uuid4().hex}"


def parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster, or the shuffle partition count when unknown."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
