"""Session construction and the shared work folder for jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "signalyard", **conf: str) -> SparkSession:
    """A session configured for the library: UTC time, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # streaming state on disk, with only its changes stored for each micro-batch
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Settings that results depend on: day and hour cuts in UTC, and the last of a JSON object's repeated keys counts."""
    for key, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that stage tables, keep streaming progress or cut lineage write below
    it, so every executor can reach what they write and a lost executor loses
    nothing.  The setting is read from the session; it is never invented here.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder "
            "(SparkContext.setCheckpointDir) for staged tables and streaming progress"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one job run."""
    return f"{shared_folder(spark)}/signalyard/{label}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is at `path`; any error but a missing table is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
