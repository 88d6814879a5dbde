"""Spark session settings and the shared working folder.

Every job that materialises an intermediate table (to cut lineage, to hand
state from one micro-batch to the next, or to write an output table) does so
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes a written table with
it. A folder is chosen here only when the session has none (local runs and
tests).
"""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (window alignment is defined on
# UTC epoch time) and adaptive execution (skew splitting, partition coalescing).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "blockseal",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_session_conf(spark)
    return spark


def ensure_session_conf(spark: SparkSession) -> None:
    """Apply the session-level settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session. A local session that
    names none gets a fresh local folder; on a cluster that is an error."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
    elif not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blockseal-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df):
    """``df`` materialised in the session's shared checkpoint folder (a
    reliable checkpoint: it survives lost executors and cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/blockseal-{label}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf_override(spark: SparkSession, settings: dict):
    """Temporarily set session settings for the actions run inside."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Chain folds receive whole block payloads (up to hundreds of kB each) in
# Arrow batches; a small batch bounds Python worker memory.
FOLD_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 256}
