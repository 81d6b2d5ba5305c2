"""Ranked search: the best documents for each item of a query set, by their shared words.

Terms are runs of ASCII letters, digits and all characters above ASCII, with A-Z
lower-cased. A document scores the sum, over the item's terms with repeats, of

    weight(term) * (10**9 * tf div (1000 * tf + 12 * m))

where ``weight`` falls with the number of documents that hold the term, tf is its
count in the document and m its length against the average. All of it is integer
arithmetic, apart from the logarithm in the weights, so ranks don't depend on the
order of summation.

One scan keeps, for every document, the query terms it holds. A second pass then
works on some thousand documents at a time. For each item, every term sets one bit in
the masks of the documents that hold it. Documents with equal masks
form a group, and the terms of the mask, each at its greatest value among these
documents, bound the scores of the group. Groups are scored from the highest bound down, until no
bound reaches the last of the best documents so far. Each task returns its best
ones, and the best of those are the result, which is exact.

Items are searched in blocks of bounded size. Equal rows of the query set count
once; two texts with one ``item_id`` are two items. Null texts have no terms. Documents
without terms don't count in the statistics. Those without a ``doc_id`` do, but are not
returned. Items without a match have no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ballast.llm.storage import Scratch
from ballast.llm.text import TERM_BREAKS, Words, release_memory, text_bytes, text_slices

#: Bytes of item texts that are searched at once. They and their statistics go to every task.
BLOCK_BYTES = 1 << 21
#: Terms held by the documents that are scored together.
GROUPED_TERMS = 1 << 21

MATCHES = "doc_id long, length long, terms array<int>, counts array<int>"


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


class Queries:
    """The terms of a block of items: their hashes in order, and each item's terms with their numbers of repeats."""

    def __init__(self, texts: list[str | None]):
        words = Words(*text_bytes(pa.array(texts, pa.string())), lower=True, separators=TERM_BREAKS)
        self.hashes = np.unique(words.hashes)
        terms = np.searchsorted(self.hashes, words.hashes)
        self.items = [np.unique(terms[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _emit_matches(hashes: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body, offsets in text_slices(batch.column("text")):
                words = Words(body, offsets, lower=True, separators=TERM_BREAKS)
                term = np.minimum(np.searchsorted(hashes, words.hashes), max(len(hashes) - 1, 0))
                known = np.flatnonzero(hashes[term] == words.hashes) if len(hashes) else np.zeros(0, np.int64)
                pairs, counts = np.unique(words.row[known] * max(len(hashes), 1) + term[known], return_counts=True)
                owner, term = np.divmod(pairs, max(len(hashes), 1))
                full = np.flatnonzero(words.counts)
                ends = np.concatenate([[0], np.searchsorted(owner, full, "right")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(full + row)), pa.array(words.counts[full]), _lists(term, ends),
                     _lists(counts, ends)], ["doc_id", "length", "terms", "counts"])
    return run


class Held:
    """Some documents and the query terms they hold, with the value of each term in each of them."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, documents: int, all_terms: int):
        column = lambda name: batch.column(name).combine_chunks() if isinstance(batch, pa.Table) else batch.column(name)
        self.doc = column("doc_id").to_numpy(zero_copy_only=False)
        length = column("length").to_numpy(zero_copy_only=False)
        sizes = column("terms").value_lengths().to_numpy(zero_copy_only=False)
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.term = column("terms").flatten().to_numpy(zero_copy_only=False)
        tf = column("counts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        m = 100 - 25 + (25 * length * documents) // max(all_terms, 1)
        self.value = (1_000_000_000 * tf) // (1000 * tf + 12 * np.repeat(m, sizes))
        self.by_term = np.argsort(self.term, kind="stable")
        self.row = np.repeat(np.arange(len(self.doc)), sizes)
        self.sorted_terms = self.term[self.by_term]

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The sum of weight times value over the terms of each of ``rows``."""
        sizes = self.first[rows + 1] - self.first[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.first[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        sums = np.concatenate([[0], np.cumsum(weights[self.term[at]] * self.value[at])])
        return sums[ends] - sums[ends - sizes]


def mask_groups(held: Held, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(documents, group of each, bound of each group) for the documents that hold any of ``terms``.

    Documents are grouped by which of the terms they hold. A group's bound is the greatest score that its terms allow.
    """
    starts, ends = (np.searchsorted(held.sorted_terms, terms, side) for side in ("left", "right"))
    group, bound = np.zeros(len(held.doc), np.int64), np.zeros(1, np.int64)
    for low in range(0, len(terms), 63):
        masks = np.zeros(len(held.doc), np.int64)
        peaks = np.zeros(min(63, len(terms) - low), np.int64)
        for bit, j in enumerate(range(low, low + len(peaks))):
            at = held.by_term[starts[j]:ends[j]]
            if len(at):
                masks[held.row[at]] |= 1 << bit
                peaks[bit] = weights[j] * held.value[at].max()
        distinct, masks = np.unique(masks, return_inverse=True)
        pairs, group = np.unique(group * len(distinct) + masks, return_inverse=True)
        before, mask = np.divmod(pairs, len(distinct))
        bound = bound[before] + (((distinct[:, None] >> np.arange(len(peaks))) & 1) @ peaks)[mask]
    rows = np.flatnonzero(bound[group] > 0)
    return rows, group[rows], bound


class Best:
    """The highest-scoring documents seen so far, equal scores by ascending id."""

    def __init__(self, most: int):
        self.most, self.score, self.doc = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document must score to be listed, at least."""
        return max(1, int(self.score[-1])) if len(self.score) == self.most else 1

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        score, doc = np.concatenate([self.score, score[score > 0]]), np.concatenate([self.doc, doc[score > 0]])
        order = np.lexsort((doc, -score))[:self.most]
        self.score, self.doc = score[order], doc[order]


def search_held(held: Held, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray, best: Best) -> None:
    """Add the best of the documents to ``best``, scoring mask groups from the highest bound down.

    ``dense`` has one zero for each term of the block, and is left so.
    """
    rows, group, bound = mask_groups(held, terms, weights)
    order = np.argsort(-bound[group], kind="stable")
    rows, bounds = rows[order], bound[group][order]
    dense[terms] = weights
    done, step = 0, 4 * best.most
    while done < len(rows) and bounds[done] >= best.least():
        end = int(np.searchsorted(-bounds, -bounds[min(done + step, len(rows)) - 1], "right"))
        end = min(end, int(np.searchsorted(-bounds, -best.least(), "right")))
        best.add(held.scores(rows[done:end], dense), held.doc[rows[done:end]])
        done, step = end, 2 * step
    dense[terms] = 0


def _grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold some two million terms."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("terms").flatten()) + batch.num_rows
        if size >= GROUPED_TERMS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _emit_best(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, all_terms: int, most: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, dense = [Best(most) for _ in items], np.zeros(len(weights), np.int64)
        for table in _grouped(batches):
            held = Held(table, documents, all_terms)
            for (terms, repeats), found in zip(items, best, strict=True):
                search_held(held, terms, weights[terms] * repeats, dense, found)
            release_memory()
        sizes = [len(b.doc) for b in best]
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), sizes).astype(np.int32)), pa.array(join([b.doc for b in best])),
             pa.array(join([b.score for b in best]))], ["item", "doc_id", "score"])
    return run


def _search_block(documents: DataFrame, block: list[Row], scratch: Scratch, most: int, id_type: str) -> DataFrame:
    queries = Queries([row["text"] for row in block])
    matches = scratch.write(documents.mapInArrow(_emit_matches(queries.hashes), MATCHES), "matches")
    count, length = matches.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(queries.hashes), np.int64)
    for term, held_by in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * held_by + 1)))
    found = (matches.where("doc_id is not null and size(terms) > 0")
             .mapInArrow(_emit_best(queries.items, weights, count, length, most), "item int, doc_id long, score long"))
    highest_first = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    names = scratch.spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"item int, item_id {id_type}")
    return (found.withColumn("rank", F.row_number().over(highest_first)).where(F.col("rank") <= most)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def search(documents: DataFrame, items: DataFrame, scratch: Scratch, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents for every row of ``items`` (item_id, text)."""
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    items, id_type = items.select("item_id", "text").distinct(), items.schema["item_id"].dataType.simpleString()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        found.append(_search_block(documents, block, scratch, most, id_type))
    return reduce(DataFrame.unionByName, found)


def documents_for_benchmark(spark: SparkSession, warehouse: str) -> DataFrame:
    """The 20 documents of a warehouse that match each ``benchmark`` item best."""
    return search(spark.read.parquet(f"{warehouse}/documents.parquet"), spark.read.parquet(f"{warehouse}/benchmark.parquet"),
                  Scratch(spark, "ranked-search"))
