"""Shared scratch space for tables, models and stream checkpoints.

Jobs that persist intermediate results (saved tables, stream checkpoints,
models) need a folder every executor can reach. On a cluster that is the folder
named by ``spark.checkpoint.dir``; it is read from the session and never
replaced. Only a local-mode session without that setting gets a private
folder of its own, which is the case in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on HDFS or object storage)"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="churnflow-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/churnflow/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared root and scan it from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in prefix)
    return f"{safe}_{uuid.uuid4().hex[:12]}"
