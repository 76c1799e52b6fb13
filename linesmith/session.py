"""Session helpers: the shared checkpoint folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a reliable checkpoint folder and return it.

    The folder named by ``spark.checkpoint.dir`` is used when the context has
    none yet.  Only a local-mode session with neither setting gets a fresh
    scratch folder of its own; a cluster without a shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linesmith-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame, name: str = "stage", settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes ``df``
    only once (an RDD checkpoint recomputes its input to write it), and a
    lost executor re-reads the stored files instead of recomputing the plan.
    Each call writes a new folder of its own.  The session has ``settings``
    while ``df`` is computed, and its own ones again afterwards.
    """
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), f"linesmith-{name}-{uuid.uuid4().hex}")
    before = {key: spark.conf.get(key, None) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            spark.conf.set(key, value)
        df.write.parquet(folder)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.parquet(folder)
