"""Spark session settings and shared storage locations.

All jobs run on whatever session the caller provides. ``build_session`` is a
convenience for scripts and tests: UTC session time zone (dates and load
timestamps are compared as UTC), adaptive execution with skew-join splitting
(holdings have one omnibus portfolio with a tenth of all rows), and no web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ballast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the analytics assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the cluster, from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.

    Outputs of runs, streaming progress and lineage cuts all live under it, so
    that they survive the loss of any executor. Only in local mode, when none
    is set, a fresh folder is made for this session, as tests do.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ballast-"))
    return context.getCheckpointDir()
