"""Spark session settings and the shared folders the jobs write to.

Jobs that cut lineage or write results put their files under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.blotter.output.dir"
CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "blotter",
                  settings: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. A local session without it gets a
    fresh temporary folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a shared folder for this cluster"
            )
        path = tempfile.mkdtemp(prefix="blotter-checkpoint-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so lost executors don't recompute it.

    Spark removes these files once the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their tables.

    ``spark.blotter.output.dir`` when set, else a folder inside the
    checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not path:
        path = os.path.join(checkpoint_dir(spark), "blotter-output")
        spark.conf.set(OUTPUT_DIR_SETTING, path)
    return path


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return os.path.join(output_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")
