"""Where jobs keep what they write: tables, prediction files, stream state.

Everything lives under the shared folder named by ``spark.checkpoint.dir``
(the folder every executor can reach). Only a local-mode session without that
setting gets a fresh temporary folder, which then becomes its checkpoint dir.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="steerage-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "steerage", job, uuid.uuid4().hex)


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """The same folder for every run of ``job`` over the input named by ``key``,
    so a restarted job finds what an earlier run committed. Different keys never
    share a folder."""
    return os.path.join(shared_dir(spark), "steerage", job, hashlib.sha256(key.encode()).hexdigest())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)
