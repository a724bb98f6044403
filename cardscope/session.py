"""Session helpers: shared folders for checkpoints and stored outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cardscope.output.dir"
_LOCAL_DIR_CONF = "cardscope.local.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _local_scratch(spark: SparkSession) -> str:
    """A per-application scratch folder, used only when Spark runs in local mode."""
    existing = spark.conf.get(_LOCAL_DIR_CONF, None)
    if existing:
        return existing
    path = tempfile.mkdtemp(prefix="cardscope-")
    spark.conf.set(_LOCAL_DIR_CONF, path)
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it on the SparkContext when needed.

    Uses ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext). When neither is set and Spark runs in local mode, a
    scratch folder of this application is used; on a cluster a missing
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = _local_scratch(spark) + "/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder where jobs store their result tables.

    An explicit ``output_dir`` wins, then the ``cardscope.output.dir``
    setting, then a ``cardscope`` folder beside the shared checkpoints
    (``spark.checkpoint.dir``), then, in local mode only, the application's
    scratch folder.
    """
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/cardscope"
    if _is_local(spark):
        return _local_scratch(spark) + "/output"
    raise RuntimeError("set cardscope.output.dir or spark.checkpoint.dir to a shared folder")
