"""Removal of lines that repeat an earlier passage.

Every three consecutive lines form a window. A window whose lines occurred
before, in a document with a smaller id or further up in the same one, is a
repeat, and all lines that repeats cover are removed. A line that is common on
its own stays: it goes only where its neighbours repeat as well.

Lines are compared exactly; empty ones don't count and stay. In a run of equal
lines only the first remains, since its later windows repeat the first one.
Rows that share a ``doc_id`` and their text are copies and get the same result. Of different texts
with one ``doc_id``, the one with the smaller hash comes first. Rows
without a ``doc_id``, null texts and texts of fewer than three lines stay as
they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballast.llm.storage import BROADCAST_ROWS, Scratch, broadcast_if_small
from ballast.llm.text import NEW_LINE, Words, release_memory, text_slices

WINDOW_LINES = 3


def _emit_windows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body, offsets in text_slices(batch.column("text")):
                lines = Words(body, offsets, separators=NEW_LINE)
                at, found = lines.windows(size)
                owner = lines.row[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("doc_id").take(pa.array(owner + row)),
                     batch.column("text_hash").take(pa.array(owner + row)), pa.array((at - lines.first[owner]).astype(np.int32))],
                    ["window", "doc_id", "text_hash", "start"])
    return run


def repeated_windows(documents: DataFrame, scratch: Scratch, size: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_hash, starts): where windows of a text repeat earlier ones, counted in lines that aren't empty."""
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).where("doc_id is not null")
    found = scratch.write(texts.mapInArrow(_emit_windows(size), "window long, doc_id long, text_hash long, start int"), "windows")
    place = F.struct("doc_id", "text_hash", "start")
    first = scratch.write(found.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                          .where("n > 1").select("window", "first"), "first")
    later = found.join(broadcast_if_small(first), "window").where(place > F.col("first"))
    return scratch.write(later.groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("starts")), "later")


def _drop_lines(size: int, starts_name: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, texts = [], []
            for text, starts in zip(batch.column("text"), batch.column(starts_name), strict=True):
                if not starts.is_valid:
                    removed.append(0)
                    texts.append(text.as_py())
                    continue
                covered = {i for start in starts.as_py() for i in range(start, start + size)}
                kept, at = [], 0
                for line in text.as_py().split("\n"):
                    if not line or at not in covered:
                        kept.append(line)
                    at += bool(line)
                removed.append(len(covered))
                texts.append("\n".join(kept))
            names = [n for n in batch.schema.names if n not in ("text", starts_name)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                [*names, "text", "lines_removed"])
            release_memory()
    return run


def remove_repeated_lines(documents: DataFrame, scratch: Scratch, size: int = WINDOW_LINES) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and a last column ``lines_removed``.

    A column of that name is replaced; all others pass through.
    """
    kept = [f for f in documents.schema if f.name not in ("text", "lines_removed")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("lines_removed", T.LongType())])
    own = "_" * max(map(len, documents.columns)) + "repeated_"  # longer than any column's name, so it clashes with none
    found = repeated_windows(documents, scratch, size)
    starts = found.select(*(F.col(c).alias(own + c) for c in found.columns))
    places = found.agg(F.coalesce(F.sum(F.size("starts") + 1), F.lit(0))).first()[0]  # a row holds a list of any length
    # a larger table is shuffled, and hashed rather than sorted, so that whole texts are never sorted
    starts = F.broadcast(starts) if places <= BROADCAST_ROWS else starts.hint("shuffle_hash")
    same_text = (F.col("doc_id").cast("long") == F.col(own + "doc_id")) & (F.xxhash64("text") == F.col(own + "text_hash"))
    return (documents.select(*(f.name for f in kept), "text").join(starts, same_text, "left").drop(own + "doc_id", own + "text_hash")
            .mapInArrow(_drop_lines(size, own + "starts"), schema))


def texts_without_repeated_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier passage, and their number."""
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents, Scratch(spark, "repeated-lines")).select("doc_id", "lines_removed", "text")
