"""Importance resampling of documents towards a target distribution.

Documents that use words as the target texts do are drawn more often than
chance. The features of a text are its runs of consecutive lower-cased words;
CRC-32 puts each into one of a fixed number of buckets. A bucket's gain is the
logarithm of how much more often it occurs in the target than in the documents,
and the weight of a document is the sum of the gains of its features. Adding
Gumbel noise to each weight and keeping the highest sums draws documents without
replacement, in proportion to the exponential of their weights. The noise depends on the
seed and ``doc_id`` alone, so a run can be repeated.

Words come from an untrained pre-tokenizer: a regular-expression split that
returns every word with its offsets. Only A-Z are lower-cased.

Null and empty texts have no features and weight 0. Documents with few words are
never drawn, nor are rows without a ``doc_id``, which also have no score. Rows
that share a ``doc_id`` count one by one. Without target texts or documents all gains
follow from the smoothing alone.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, pre_tokenizers

from ballast.llm.storage import Scratch
from ballast.llm.text import release_memory

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BREAK = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))

#: Characters that are split at once. Longer texts are cut between words, so that their offsets take little memory.
PIECE = 1 << 18
#: Features whose buckets a task remembers.
REMEMBERED = 1 << 19

FEATURES = "doc_id long, n_words long, features array<int>"


class Buckets(dict):
    """Bucket of each feature seen so far."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature.encode()) % self.size
        return bucket


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def text_features(text: str, splitter, buckets: Buckets, longest_run: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest_run`` words."""
    n_words, before, found = 0, [], []
    for piece in _pieces(text.encode().translate(_LOWER).decode()):
        offsets = [(word, span) for word, span in splitter.pre_tokenize_str(piece)]
        words = before + [word for word, _ in offsets]
        n_words += len(offsets)
        found.append(np.fromiter(map(buckets.__getitem__, words[len(before):]), np.int32, len(offsets)))
        for size in range(2, longest_run + 1):
            runs = [" ".join(words[i:i + size]) for i in range(max(0, len(before) - size + 1), len(words) - size + 1)]
            found.append(np.fromiter(map(buckets.__getitem__, runs), np.int32, len(runs)))
        before = words[len(words) - longest_run + 1:] if longest_run > 1 else []
    return n_words, np.concatenate(found) if found else np.zeros(0, np.int32)


def _emit_features(longest_run: int, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, buckets = pre_tokenizers.Split(Regex(WORD), "removed", invert=True), Buckets(size)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [text_features(text.as_py() or "", splitter, buckets, longest_run) for text in part.column("text")]
                ends = np.cumsum([0, *(len(found) for _, found in rows)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([f for _, f in rows])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()), lists], ["doc_id", "n_words", "features"])
            release_memory()
    return run


def hashed_features(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, features) of every row of ``texts``."""
    return texts.select("doc_id", "text").mapInArrow(_emit_features(longest_run, buckets), FEATURES)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket. Every task sums its own rows before they meet."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(zero_copy_only=False), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of the smoothed bucket shares in target and corpus, rounded down."""
    buckets, all_target, all_corpus = len(target), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((int(t) + 1) * (all_corpus + buckets) / ((int(s) + 1) * (all_target + buckets))))
                     for t, s in zip(target, corpus, strict=True)], np.int64)


def _emit_weights(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy(zero_copy_only=False)])])
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]).astype(np.int64))],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, rounded down; fixed by seed and ``doc_id``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def ranked(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """``rows`` with a column ``rank`` from 1 in the given order, without gathering them in one task.

    The rows are dealt into ranges and sorted there. Only the sizes of the ranges go through the driver.
    """
    in_ranges = scratch.write(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                              .withColumn("at", F.monotonically_increasing_id()), "in-ranges")
    part = F.shiftright("at", 33)
    sizes = sorted(in_ranges.groupBy(part.alias("part")).count().collect())
    starts = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).tolist()
    before = scratch.spark.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts, strict=False)], "part long, start long")
    return (in_ranges.join(F.broadcast(before), part == before["part"])
            .withColumn("rank", F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .select(*rows.columns, "rank"))


def sample_towards(documents: DataFrame, target: DataFrame, scratch: Scratch, percent: int = 10, least_words: int = 20,
                   longest_run: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is set on the drawn ones.

    ``target`` has a column ``text``. Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn.
    """
    features = scratch.write(hashed_features(documents.select(F.col("doc_id").cast("long"), "text"), longest_run, buckets), "features")
    wanted = hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest_run, buckets)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(features, buckets))
    weighed = scratch.write(
        features.mapInArrow(_emit_weights(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weighed")
    enough = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = weighed.where(enough).count() * percent // 100
    order = ranked(weighed.where(enough), [F.col("score").desc(), F.col("doc_id").asc()], scratch)
    rest = weighed.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return (order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, warehouse: str) -> DataFrame:
    """Draw a tenth of a warehouse's documents by how much their words resemble the ``benchmark`` items."""
    return sample_towards(spark.read.parquet(f"{warehouse}/documents.parquet"),
                          spark.read.parquet(f"{warehouse}/benchmark.parquet"), Scratch(spark, "target-sampling"))
