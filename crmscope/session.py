"""Session defaults and the shared folders jobs write to.

Jobs never pick a machine-local temporary folder: intermediate tables go under the
cluster's ``spark.checkpoint.dir`` and results under the output root, which is the
``spark.crmscope.output.dir`` setting when present, else the SQL warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.crmscope.output.dir"


def build_session(master: str = "local[*]", app: str = "crmscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no UI.

    On a cluster ``spark.sql.shuffle.partitions`` keeps the cluster's own value unless given.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the session reads the path from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the cluster's ``spark.checkpoint.dir``.

    When the session does not name one (a local run), a folder under the output root
    is used; on a cluster the output root is shared storage as well.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = os.path.join(output_root(spark), "_checkpoints")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared checkpoint folder."""
    d = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint dir for one intermediate table."""
    return os.path.join(checkpoint_dir(spark), "crmscope-tmp", f"{name}-{uuid.uuid4().hex[:12]}")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root folder of written result tables."""
    if out_dir:
        return out_dir
    d = spark.conf.get(OUTPUT_CONF, None)
    if d:
        return d
    wh = spark.conf.get("spark.sql.warehouse.dir")
    if wh.startswith("file:"):
        wh = wh[len("file:"):]
    return os.path.join(wh, "crmscope")


def output_path(spark: SparkSession, *parts: str, out_dir: str | None = None) -> str:
    return os.path.join(output_root(spark, out_dir), *parts)


def dataset_tag(data_dir: str) -> str:
    """Short stable name of an input folder, so stateful outputs of different inputs
    (progress logs, merged targets) never mix."""
    import hashlib
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{base}-{hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:8]}"
