"""Typed reads of the warehouse tables.

Every analytic receives its inputs through ``typed_scan``: the declared columns,
cast to the declared types, with NaN turned into NULL in double columns (Spark
orders NaN above every number, so ``NaN > 0.3`` would otherwise be true). Text
is never trimmed or re-cased. A missing declared column fails the read; extra
source columns are dropped, which also lets Parquet prune them at the scan.

Text formats carry no types, so their records are checked. CSV and JSON columns are
found by name, in any order. A record that is broken, or has a value that
doesn't fit its column's type, fails the read. With a quarantine folder it
is written there instead, with its file and the reason, and the other records are
read. No such value ever becomes NULL in silence.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballast.functions.columns import null_if_nan
from ballast.sources.schemas import TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from the source."""


def _typed(col: str, dtype: T.DataType) -> Column:
    value = F.col(col).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        value = null_if_nan(value)
    elif isinstance(dtype, T.DateType):
        value = F.to_date(F.col(col))
    return value.alias(col)


def require_columns(df: DataFrame, schema: T.StructType, source: str) -> None:
    """Raise an error if ``df`` lacks a column of ``schema``."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks declared column(s): {', '.join(missing)}")


def enforce_schema(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` with declared types."""
    require_columns(df, schema, source)
    return df.select([_typed(f.name, f.dataType) for f in schema.fields])


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    """Path of ``table`` inside a warehouse folder: ``<location>/<table>.<fmt>``."""
    return os.path.join(location, f"{table}.{fmt}")


CORRUPT = "_corrupt_record"


def _text_records(spark: SparkSession, schema: T.StructType, path: str, fmt: str, options: dict[str, str]) -> DataFrame:
    """Records of a CSV or JSON table as text by column name, with the whole record in ``CORRUPT`` if it is broken.

    The names are read first: from the header of CSV files, which all must have the same, or from all
    records of JSON files (the option ``samplingRatio`` makes that cheaper).
    """
    reader = spark.read.options(**options)
    if fmt == "csv":
        names = reader.option("header", "true").csv(path).columns
    else:
        names = reader.option("primitivesAsString", "true").json(path).columns
    nested = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, T.ArrayType)}
    as_text = T.StructType([T.StructField(n, nested.get(n, T.StringType())) for n in names if n != CORRUPT])
    reader = (spark.read.options(**options).schema(as_text.add(CORRUPT, T.StringType()))
              .option("columnNameOfCorruptRecord", CORRUPT))
    if fmt == "csv":
        return reader.options(header="true", enforceSchema="false", columnPruning="false").csv(path)
    return reader.json(path)


def _checked(raw: DataFrame, schema: T.StructType, quarantine: str | None) -> DataFrame:
    """The sound records of ``raw``. The others are written to ``quarantine``, or fail the read when there is none."""
    typed = [f for f in schema.fields if not isinstance(f.dataType, (T.StringType, T.ArrayType))]
    misfits = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                      F.concat(F.lit(f"{f.name} is not a {f.dataType.simpleString()}: "), f.name)) for f in typed]
    reason = F.coalesce(F.when(F.col(CORRUPT).isNotNull(), "the record is broken"), *misfits)
    if quarantine is None:
        return raw.where(F.when(reason.isNull(), True).otherwise(F.raise_error(F.concat(reason, F.lit(" in "), "_metadata.file_path"))))
    record = F.coalesce(CORRUPT, F.to_json(F.struct(*(c for c in raw.columns if c != CORRUPT))))
    (raw.select(F.col("_metadata.file_path").alias("file"), reason.alias("reason"), record.alias("record"))
     .where("reason is not null").write.mode("overwrite").parquet(quarantine))
    return raw.where(reason.isNull())


def typed_scan(spark: SparkSession, table: str, location: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, quarantine: str | None = None) -> DataFrame:
    """Read ``table`` from ``location`` and enforce its declared schema.

    ``fmt`` is ``parquet`` (default), ``csv`` (with a header row), ``json``,
    ``table`` (``location`` is then a database name in the catalog), ``jdbc``
    (``options`` carry ``url`` and credentials; the table name is ``dbtable``)
    or any other reader format, loaded from ``<location>/<table>.<fmt>``.
    ``quarantine`` is the folder for bad records of CSV and JSON tables; each read replaces it.
    """
    if table not in TABLE_SCHEMAS:
        raise KeyError(f"unknown table {table!r}")
    schema = TABLE_SCHEMAS[table]
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        raw = reader.parquet(table_path(location, table, fmt))
    elif fmt in ("csv", "json"):
        raw = _text_records(spark, schema, table_path(location, table, fmt), fmt, options or {})
        require_columns(raw, schema, table)
        raw = _checked(raw, schema, quarantine)
    elif fmt == "table":
        raw = spark.table(f"{location}.{table}")
    elif fmt == "jdbc":
        raw = reader.format("jdbc").option("dbtable", table).load()
    else:
        raw = reader.format(fmt).load(table_path(location, table, fmt))
    return enforce_schema(raw, schema, source=table)
