"""Settings shared by the published queries."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ballast.session import checkpoint_root
from ballast.sources.paths import path_exists

# The reporting date the published queries use when no other is given.
DEFAULT_AS_OF = "2026-06-30"


def output_root(spark: SparkSession) -> str:
    """Where jobs write: ``ballast.output.dir`` if set on the session, else ``outputs`` in the shared folder."""
    root = spark.conf.get("ballast.output.dir", None)
    return root.rstrip("/") if root else os.path.join(checkpoint_root(spark), "outputs")


def warehouse_key(warehouse: str) -> str:
    """A short name for a warehouse folder, the same in every run, for what a job keeps between runs."""
    return hashlib.sha256(os.path.normpath(warehouse).encode()).hexdigest()[:16]


def _finished_runs(spark: SparkSession, warehouse: str, job: str) -> str:
    return os.path.join(output_root(spark), warehouse_key(warehouse), "finished", job)


@contextmanager
def new_run(spark: SparkSession, warehouse: str, job: str, as_of: str) -> Iterator[str]:
    """A new folder for the outputs of one run, which becomes the latest of its job and date once all is written.

    Every warehouse and run has its own, so a result stays readable while later runs write theirs.
    """
    folder = os.path.join(output_root(spark), warehouse_key(warehouse), "runs", f"{job}-{uuid.uuid4().hex}")
    yield folder
    done = spark.createDataFrame([(str(as_of), time.time_ns(), folder)], "as_of string, finished long, folder string")
    done.coalesce(1).write.mode("append").json(_finished_runs(spark, warehouse, job))


def latest_run(spark: SparkSession, warehouse: str, job: str, as_of: str = DEFAULT_AS_OF) -> str | None:
    """The folder with the newest finished outputs of a job for a date; None if there are none."""
    path = _finished_runs(spark, warehouse, job)
    if not path_exists(spark, path):
        return None
    runs = spark.read.schema("as_of string, finished long, folder string").json(path).where(F.col("as_of") == str(as_of))
    return runs.agg(F.max_by("folder", "finished")).first()[0]


def duckdb_statement(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns, kept beside its job.

    Each statement reads the warehouse tables as views of the same names and
    uses the published parameters; tests compare the Spark job with it.
    """
    return (Path(__file__).with_name(f"{name}.sql")).read_text()


def has_duckdb_statement(name: str) -> bool:
    return Path(__file__).with_name(f"{name}.sql").exists()
