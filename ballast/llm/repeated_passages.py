"""Removal of passages that an earlier document already contains.

Each document is parsed relative to all documents with smaller ids: it is cut
greedily into factors, the longest runs of words whose every ``WINDOW``-word
window has its first occurrence in one reference document. A factor covers at
least one window, so shared passages shorter than that are never touched. The
next factor starts at the first window that the last one doesn't explain, even
if the two overlap; windows across the border of two factors are thus never
missed.

The reference is far too large for one machine, so it is indexed in two steps:

1. Of the short word sequences in a window, the one with the smallest hash is
   the window's anchor. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so anchors are a fifth as many as words. Only
   anchors found in several documents go on.
2. The windows behind those anchors are indexed with the smallest ``doc_id``
   that has them.

Rows that share a ``doc_id`` and their text are copies and get the same result.
Different texts with one ``doc_id`` are judged each by its own words, and none is
a reference for the others. A row without a ``doc_id`` loses nothing and is no
reference. Null, empty and short texts have no windows and stay whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.storage import BROADCAST_ROWS, Scratch, broadcast_if_small
from ballast.llm.text import Words, release_memory, text_slices, windows

WINDOW = 13
ANCHOR = 5


def _told_apart(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """doc_id, text and ``version``: a hash of the text where different texts share the id, else 0."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    several = scratch.write(documents.groupBy("doc_id").agg(F.min(content).alias("least"), F.max(content).alias("greatest"))
                            .where("least < greatest").select("doc_id", F.lit(True).alias("several")), "several")
    return documents.join(broadcast_if_small(several), "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("several"), content).otherwise(F.lit(0)).alias("version"))


def _window_anchors(words: Words, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor hash) of every window of ``size`` words, by doubling the minimum's reach."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    _, least = windows(words.hashes, np.zeros(len(words.hashes), np.int8), anchor)
    reach, whole = 1, size - anchor + 1
    while reach < whole:
        step = min(reach, whole - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return at, least[at]


def _emit_anchors(size: int, anchor: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("doc_id"), batch.column("version")
            for row, body, offsets in text_slices(batch.column("text")):
                words = Words(body, offsets)
                at, least = _window_anchors(words, size, anchor)
                owner = words.row[at]
                new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])][:len(at)])
                begin = at[new] - words.first[owner[new]]
                count = np.diff(np.r_[new, len(at)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[new].view(np.int64)), ids.take(pa.array(owner[new] + row)), versions.take(pa.array(owner[new] + row)),
                     pa.array(begin << 32 | (begin + count))], ["anchor", "doc_id", "version", "span"])
    return run


def _emit_windows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, spans = (batch.column(c) for c in ("doc_id", "version", "spans"))
            for row, body, offsets in text_slices(batch.column("text")):
                words = Words(body, offsets)
                at, found = words.windows(size)
                own = spans.slice(row, len(offsets) - 1)
                packed = own.flatten().to_numpy()
                base = words.first[np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())]
                change = np.zeros(len(words.hashes) + 1, np.int32)
                np.add.at(change, base + (packed >> 32), 1)
                np.add.at(change, base + (packed & 0xFFFFFFFF), -1)
                keep = np.cumsum(change)[at] > 0
                at, found = at[keep], found[keep]
                owner = words.row[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), ids.take(pa.array(owner + row)), versions.take(pa.array(owner + row)),
                     pa.array((at - words.first[owner]).astype(np.int32))], ["window", "doc_id", "version", "start"])
    return run


def _parse(size: int):
    """Greedy factors from each document's windows that occur earlier, with the first document of each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("hits")
            lengths = hits.value_lengths().to_numpy()
            start = hits.flatten().field("start").to_numpy().astype(np.int64)
            source = hits.flatten().field("source").to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((start, row))
            start, source, row = start[order], source[order], row[order]
            new = np.ones(len(start), bool)
            new[1:] = (row[1:] != row[:-1]) | (source[1:] != source[:-1]) | (start[1:] > start[:-1] + 1)
            new = np.flatnonzero(new)
            last = np.r_[new[1:], len(start)][:len(new)] - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row[new])) for c in ("doc_id", "version")), pa.array(start[new].astype(np.int32)),
                 pa.array((start[last] + size).astype(np.int32)), pa.array(source[new])],
                ["doc_id", "version", "begin", "end", "source"])
    return run


def repeated_factors(documents: DataFrame, scratch: Scratch, size: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Factors of at least ``size`` words that occur in a document with a smaller id.

    One row per factor: doc_id, its words from ``begin`` up to ``end``
    (exclusive, counted from 0), and ``source``, the first document with them.
    ``version`` tells different texts with one id apart.
    """
    return _factors(_told_apart(documents, scratch), scratch, size, anchor)


def _factors(documents: DataFrame, scratch: Scratch, size: int, anchor: int) -> DataFrame:
    documents = documents.where("doc_id is not null")
    anchors = scratch.write(
        documents.mapInArrow(_emit_anchors(size, anchor), "anchor long, doc_id long, version long, span long"), "anchors")
    shared = scratch.write(
        anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("anchor"), "shared")
    spans = scratch.write(anchors.join(broadcast_if_small(shared), "anchor")
                          .groupBy("doc_id", "version").agg(F.collect_list("span").alias("spans")), "spans")
    scratch.drop("anchors")
    small = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= 2 * BROADCAST_ROWS
    found = scratch.write(documents.join(F.broadcast(spans) if small else spans, ["doc_id", "version"])
                          .mapInArrow(_emit_windows(size), "window long, doc_id long, version long, start int"), "windows")
    index = scratch.write(found.groupBy("window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
                          .where("source < last").select("window", "source"), "index")
    hits = (found.join(index, "window").where("doc_id > source").groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("start", "source")).alias("hits")))
    factors = scratch.write(hits.mapInArrow(_parse(size), "doc_id long, version long, begin int, end int, source long"), "factors")
    scratch.drop("windows")
    return factors


def _drop_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, cuts in zip(batch.column("text"), batch.column("cuts").to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if cuts:
                left, at = [], 0
                for begin, end in sorted((c["begin"], c["end"]) for c in cuts):
                    left += words[at:begin] if begin > at else []
                    at = max(at, end)
                words = left + words[at:]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        names = [n for n in batch.schema.names if n not in ("text", "cuts")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], [*names, "n_words", "n_removed", "kept"])
        release_memory()


def remove_repeated_passages(documents: DataFrame, scratch: Scratch, size: int = WINDOW) -> DataFrame:
    """Documents without the words that factors cover.

    Returns doc_id, n_words, n_removed and ``kept``, the other words joined by
    single spaces, for every row of ``documents``.
    """
    documents = _told_apart(documents, scratch)
    cuts = scratch.write(_factors(documents, scratch, size, ANCHOR).groupBy("doc_id", "version")
                         .agg(F.collect_list(F.struct("begin", "end")).alias("cuts")), "cuts")
    return (documents.join(broadcast_if_small(cuts), ["doc_id", "version"], "left").drop("version")
            .mapInArrow(_drop_words, "doc_id long, n_words long, n_removed long, kept string"))


def unrepeated_text_digests(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a hash of the rest."""
    documents = spark.read.parquet(f"{warehouse}/documents.parquet")
    kept = remove_repeated_passages(documents, Scratch(spark, "repeated-passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
