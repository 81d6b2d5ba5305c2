"""Groups of documents whose sets of word shingles are similar.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least ``SIMILAR`` percent, and a group is what links connect.
The search is exact:

1. Two similar sets share one of their few rarest shingles (the prefix of
   length n - ceil(0.8 n) + 1 in any common order). A sketch of fixed size
   counts all shingles first, so that the order starts with rare ones. Equal
   sets count as one throughout.
2. Every set is a point: its shingles are hashed into groups, and the
   coordinates are the number in each. The sum of the smaller coordinates bounds
   the overlap of two sets from above. Sets that share a rare shingle are
   candidates only if this bound allows them to be similar.
3. Candidates that are connected form a block, whose points are packed into an
   R-tree. The same bound holds for a set and a whole node of the tree. Only
   pairs that pass are compared, and none that are connected already. Large
   blocks are cut, and each pair of cuts is joined by a task of its own.

A text with fewer than five words has its whole sequence as its one shingle.
Null and empty texts have none and stay alone. A-Z and a-z count as equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.components import connected_components
from ballast.llm.storage import Scratch, broadcast_if_small
from ballast.llm.text import Words, mix, text_slices

SHINGLE = 5
SIMILAR = 80
GROUPS = 32
BLOCK_SETS = 2048
FANOUT = 32
#: Sets that share a rare shingle are tested against each other up to this number; more of them are candidates untested.
TESTED_SETS = 64

SKETCH_BITS = 20
SKETCH_PART = 1 << 16


def _shingles(body: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = Words(body, offsets, lower=True)
    at, found = words.windows(SHINGLE)
    first = np.searchsorted(at, words.first)
    short = {}
    for k in range(1, SHINGLE):
        own_at, own = words.windows(k)
        short.update((words.row[i], h) for i, h in zip(own_at, own, strict=True) if words.counts[words.row[i]] == k) \
            if (words.counts == k).any() else None
    for i in range(len(offsets) - 1):
        own = np.sort(found[first[i]:first[i + 1]])
        if len(own):
            yield own[np.r_[True, own[1:] != own[:-1]]]
        else:
            yield np.array([short[i]] if i in short else [], np.uint64)


def _count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        for _, body, offsets in text_slices(batch.column("text")):
            _, found = Words(body, offsets, lower=True).windows(SHINGLE)
            total += np.bincount((found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
    parts = total.astype(np.int32).reshape(-1, SKETCH_PART)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            counts = np.frombuffer(counts.as_buffer(), np.int32)
            total[part] = total[part] + counts if part in total else counts.astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                                     ["part", "counts"])


def shingle_frequencies(documents: DataFrame) -> np.ndarray:
    """Frequency class of every hash prefix of ``SKETCH_BITS`` bits, on a fine logarithmic scale.

    The sketch has a fixed size. Shingles that share a slot share its count,
    which may cost a comparison later but never a link.
    """
    parts = (documents.select("text").mapInArrow(_count_shingles, "part int, counts binary")
             .repartition(1 << (SKETCH_BITS - 16), "part").mapInArrow(_add_counts, "part int, counts binary"))
    total = np.zeros((1 << (SKETCH_BITS - 16), SKETCH_PART), np.int64)
    for row in parts.collect():
        total[row.part] += np.frombuffer(row.counts, np.int64)
    return (64 * np.log2(1 + total.ravel())).astype(np.uint16)


def shingle_sets(documents: DataFrame, classes: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_shingles, ``shingles`` (a hash of its set, null if empty), and the set's rare ``keys``
    and group ``counts``."""
    shared = documents.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            for row, body, offsets in text_slices(batch.column("text")):
                sizes, names, keys, counts = [], [], [], []
                for own in _shingles(body, offsets):
                    n = len(own)
                    prefix = n - (SIMILAR * n + 99) // 100 + 1
                    ranks = order[own >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) << np.uint64(48) | own >> np.uint64(16)
                    keys.append((np.partition(ranks, prefix - 1)[:prefix] if prefix < n else ranks).view(np.int64))
                    names.append(set_name(own) if n else None)
                    sizes.append(n)
                    counts.append(group_counts(own))
                lengths = np.r_[0, np.cumsum([len(k) for k in keys])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(keys))), pa.array(counts, pa.binary())],
                    ["doc_id", "n_shingles", "shingles", "keys", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, shingles long, keys array<long>, counts binary")


def group_counts(own: np.ndarray) -> bytes | None:
    """Number of shingles in each hash group, as bytes; null if one doesn't fit.

    Larger sets need more groups for the bound to tell them apart: a power of two, with 8 to 16 shingles in each.
    """
    groups = max(GROUPS, 1 << max((len(own) - 1).bit_length() - 4, 0))
    found = np.bincount((own % np.uint64(groups)).astype(np.int64), minlength=groups)
    return found.astype(np.uint8).tobytes() if found.max() < 256 else None


def _may_be_similar(a: dict, b: dict) -> bool:
    if a["counts"] is None or b["counts"] is None:
        return True
    x, y = sorted((np.frombuffer(v["counts"], np.uint8) for v in (a, b)), key=len)
    if len(x) < len(y):
        y = y.reshape(-1, len(x)).sum(0)
    return (100 + SIMILAR) * int(np.minimum(x, y).sum()) >= SIMILAR * (a["n_shingles"] + b["n_shingles"])


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of each group which may be similar."""
    for batch in batches:
        links = set()
        for group in batch.column("sets"):
            sets = list({s["shingles"]: s for s in group.as_py()}.values())
            label = list(range(len(sets)))
            for i in range(1, len(sets)):
                for j in range(i):
                    if label[i] != label[j] and _may_be_similar(sets[i], sets[j]):
                        links.add((sets[i]["shingles"], sets[j]["shingles"]))
                        label = [label[j] if x == label[i] else x for x in label]
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])


def set_name(own: np.ndarray) -> int:
    """A 64-bit hash of a set of shingle hashes."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, blocks = batch.column("shingles").to_pylist(), batch.column("block")
        for row, body, offsets in text_slices(batch.column("text")):
            sets = list(_shingles(body, offsets))
            same = [i for i, own in enumerate(sets) if len(own) and set_name(own) == names[row + i]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[row + i] for i in same], pa.int64()), blocks.take(pa.array([row + i for i in same], pa.int64())),
                 pa.array([sets[i].tobytes() for i in same], pa.binary())], ["shingles", "block", "members"])


class CountTree:
    """An R-tree over count vectors, packed level by level from points in order of size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(points) > FANOUT:
            cuts = np.arange(0, len(points), FANOUT)
            points, sizes = np.maximum.reduceat(points, cuts), np.minimum.reduceat(sizes, cuts)
            self.levels.append((points, sizes))

    def may_overlap(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points whose overlap with ``point`` may make the two similar."""
        at = np.arange(len(self.levels[-1][0]))
        for level, (points, sizes) in enumerate(reversed(self.levels)):
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(points)]
            bound = np.minimum(points[at], point).sum(1)
            at = at[(100 + SIMILAR) * bound >= SIMILAR * (size + sizes[at])]
        return at


def link_block(sets: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """Label of each set: equal for sets that links between different sides connect.

    ``side`` says which cut of a block a set is from; with one cut only, all pairs count.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[i] for i in order], side[order]
    sizes = np.array([len(s) for s in sets])
    lengths = np.r_[0, np.cumsum(sizes)]
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    points = np.zeros((len(sets), GROUPS), np.int32)
    np.add.at(points, (np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(GROUPS)).astype(np.int64)), 1)
    tree, label, here = CountTree(points, sizes), np.arange(len(sets)), np.zeros(len(distinct), bool)
    one_side = (side == side[0]).all()

    def compare(i: int, others: Iterable[int]) -> None:
        for j in others:
            if label[i] != label[j]:
                overlap = np.count_nonzero(here[flat[lengths[j]:lengths[j + 1]]])
                if (100 + SIMILAR) * overlap >= SIMILAR * (sizes[i] + sizes[j]):
                    label[label == label[j]] = label[i]

    for i in range(1, len(sets)):
        near = tree.may_overlap(points[i], sizes[i])
        near = near[(near < i) & (label[near] != label[i])]
        near = near if one_side else near[side[near] != side[i]]
        if len(near):
            own = flat[lengths[i]:lengths[i + 1]]
            here[own] = True
            compare(i, near[np.unique(label[near], return_index=True)[1]])  # one of each group mostly decides
            compare(i, near)
            here[own] = False
    out = np.empty_like(label)
    out[order] = order[label]
    return out


def _link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(m, np.uint64) for m in rows["members"]]
    label, names = link_block(sets, rows["cut"].to_numpy()), rows["shingles"].to_numpy()
    return pd.DataFrame({"a": names, "b": names[label]})[label != np.arange(len(label))]


def similar_groups(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id in its group) of every document."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sets = scratch.write(shingle_sets(documents, shingle_frequencies(documents)), "sets")
    keys = sets.select("shingles", "n_shingles", "counts", F.explode("keys").alias("key"))
    alike = (F.col("n") > 2) | (100 * F.col("small") >= SIMILAR * F.col("large"))  # two sets of very different sizes can't be similar
    shared = scratch.write(
        keys.groupBy("key").agg(F.min("shingles").alias("b"), F.max("shingles").alias("last"), F.count("*").alias("n"),
                                F.min("n_shingles").alias("small"), F.max("n_shingles").alias("large"))
        .where((F.col("b") < F.col("last")) & alike).select("key", "b", "n"), "shared")
    rows = keys.join(broadcast_if_small(shared), "key")
    tested = (rows.where(F.col("n") <= TESTED_SETS).groupBy("key").agg(F.collect_list(F.struct("shingles", "n_shingles", "counts")).alias("sets"))
              .select("sets").mapInArrow(_candidates, "a long, b long"))
    near = connected_components(tested.unionByName(rows.where(F.col("n") > TESTED_SETS).select(F.col("shingles").alias("a"), "b")),
                                scratch, "near")

    # blocks of candidates: small ones are packed together, large ones are cut
    near = near.select(F.col("node").alias("shingles"), "component").unionByName(
        near.select(F.col("component").alias("shingles"), "component").distinct())
    size = scratch.write(near.groupBy("component").agg(F.count("*").alias("n")), "sizes")
    packs = 1 + 2 * (size.where(F.col("n") <= BLOCK_SETS).agg(F.sum("n")).first()[0] or 0) // BLOCK_SETS
    large = F.col("n") > BLOCK_SETS
    near = near.join(broadcast_if_small(size), "component").select("shingles", F.struct(
        F.when(large, F.col("component")).alias("component"),
        F.when(large, F.lit(0)).otherwise(F.pmod(F.xxhash64("component"), F.lit(packs))).cast("long").alias("pack"),
        F.when(large, F.ceil(F.col("n") / BLOCK_SETS)).otherwise(1).cast("long").alias("cuts")).alias("block"))
    chosen = scratch.write(sets.groupBy("shingles").agg(F.min("doc_id").alias("doc_id"))
                           .join(broadcast_if_small(scratch.write(near, "blocks")), "shingles"), "chosen")
    members = (documents.join(broadcast_if_small(chosen), "doc_id")
               .mapInArrow(_members, "shingles long, block struct<component:long,pack:long,cuts:long>, members binary")
               .withColumn("cut", F.pmod("shingles", "block.cuts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("block.cuts") - 1)))
               .withColumn("low", F.least("cut", "other")).withColumn("high", F.greatest("cut", "other")))
    links = members.groupBy("block.component", "block.pack", "low", "high").applyInPandas(_link, "a long, b long")
    groups = connected_components(links, scratch, "links")

    label = F.coalesce("component", "shingles")
    labelled = sets.drop("keys", "counts").join(broadcast_if_small(groups), sets["shingles"] == groups["node"], "left").select(
        "doc_id", "n_shingles", label.alias("label"))
    first = scratch.write(labelled.where("label is not null").groupBy("label")
                          .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first")
    return labelled.join(broadcast_if_small(first), "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document with the smallest id of its group of similar documents."""
    return similar_groups(spark.read.parquet(f"{warehouse}/documents.parquet"), Scratch(spark, "similar-documents"))
