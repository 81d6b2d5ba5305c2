"""Sinks for dashboard feeds and run outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_feeds(feeds: DataFrame, path: str) -> None:
    """Write each feed's JSON payload as one document under ``path/name=<name>/``.

    The folder of each name is replaced on every run.
    """
    (feeds.select("name", "payload").repartition("name")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("name").text(path))


def write_csv_feed(table: DataFrame, path: str, name: str) -> tuple[str, str, int]:
    """Write ``table`` as the single file ``<path>/<name>.csv``; returns its name, header line and number of records.

    Fields are quoted where they must be. NULL is an empty field and empty text a quoted one, so the file
    reads back as the same rows. Feeds are dashboard tables, which fit one file. One task writes the
    finished rows; the table itself is computed in as many tasks as ever.
    """
    spark, folder, file = table.sparkSession, os.path.join(path, f"_{name}"), os.path.join(path, f"{name}.csv")
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    table.repartition(1).write.options(**options, emptyValue='""').csv(folder)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    (part,) = files.globStatus(hadoop.Path(folder, "part-*"))
    files.rename(part.getPath(), hadoop.Path(file))
    files.delete(hadoop.Path(folder), True)
    return name, ",".join(table.columns), spark.read.options(**options, multiLine="true").csv(file).count()


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_dated(df: DataFrame, path: str, as_of: str) -> None:
    """Write one date of a table partitioned by ``as_of``, replacing that date even if ``df`` has no rows."""
    write_table(df.drop("as_of"), os.path.join(path, f"as_of={as_of}"))


def run_path(root: str, run: str, as_of: str, name: str) -> str:
    """``<root>/<run>/as_of=<as_of>/<name>``: one folder per output of a dated run."""
    return os.path.join(root, run, f"as_of={as_of}", name)
