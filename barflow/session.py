"""Where a job may write its own intermediate and output data.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh, uniquely named folder there,
so concurrent or repeated runs never touch each other's files.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/barflow-{purpose}-{uuid.uuid4().hex}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")
