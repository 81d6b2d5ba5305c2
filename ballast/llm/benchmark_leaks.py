"""Documents that contain items of an evaluation benchmark, exactly or with a few edits.

An item of m bytes may differ in ``m // PIECE - 1`` bytes, about one in
twenty. Cut into one piece more than that, it leaves at least one piece
untouched, wherever the edits are. So all texts are scanned for exact pieces by a
rolling hash, and only around a hit does Myers' bit-parallel algorithm compute
the edit distance between the item and the text there.

A-Z and a-z count as equal, and so does all ASCII white space. Edits are
counted in bytes of UTF-8. Items of fewer than ``PIECE`` bytes must occur exactly and
as whole words. Blank items are never reported. Null texts contain nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.text import SPACE, mix, prefix_sums, text_slices

PIECE = 16
#: Bytes of benchmark text that one scan of the documents looks for.
SCAN_BYTES = 16 << 20
FILTER_BITS = 22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[SPACE] = 0x20
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers, one column of bits per byte)."""
    size = len(item)
    where: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        where[byte] |= 1 << i
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = every, 0, size, size
    for byte in text:
        match = where.get(byte, 0)
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(across | up) & every, up & across
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less = more << 1 & every, less << 1 & every
        diagonal = match | down
        up, down = less | ~(diagonal | more) & every, more & diagonal
    return best


class Pieces:
    """The pieces of a block of benchmark items, found by a hash of their first ``PIECE`` bytes."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, _FOLD[np.frombuffer(t.encode(), np.uint8)].tobytes()) for i, t in items]
        self.short: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, text in self.items:
            if len(text) < PIECE and text.strip():
                self.short[len(text.strip())][text.strip()].append(i)
        self.short = {size: dict(texts) for size, texts in self.short.items()}
        self.items = [x for x in self.items if len(x[1]) >= PIECE]
        hashes, owners, starts = [], [], []
        for n, (_, text) in enumerate(self.items):
            count = len(text) // PIECE
            begin = np.arange(count) * len(text) // count
            sums, down = prefix_sums(np.frombuffer(text, np.uint8))
            hashes.append(mix((sums[begin + PIECE] - sums[begin]) * down[begin]))
            owners.append(np.full(count, n))
            starts.append(begin)
        self.hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(self.hashes)
        self.hashes = self.hashes[order]
        self.owners = np.concatenate([*owners, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.starts = np.concatenate([*starts, np.zeros(0, np.int64)])[order].astype(np.int64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def _short_leaks(self, body: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item_id, 0) for every short item that stands in a text as whole words."""
        inside = _IN_WORD[body]
        edge = np.ones(len(body) + 1, bool)
        edge[1:-1] = ~(inside[1:] & inside[:-1])
        edge[offsets] = True
        sums, down = prefix_sums(body)
        for size, texts in self.short.items():
            at = np.flatnonzero(edge[:-size] & edge[size:])
            wanted = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, size)
            hashes = []
            for text in wanted:
                own, factor = prefix_sums(text)
                hashes.append(own[size] * factor[0])
            at = at[np.isin((sums[at + size] - sums[at]) * down[at], np.array(hashes, np.uint64))]
            row = np.searchsorted(offsets, at, "right") - 1
            whole = at + size <= offsets[row + 1]
            found = {(t, body[i:i + size].tobytes()) for t, i in zip(row[whole].tolist(), at[whole].tolist(), strict=True)}
            yield from ((t, item, 0) for t, text in found for item in texts.get(text, ()))

    def leaks(self, body: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item_id, distance) for every item within its error budget in a text."""
        body = _FOLD[body]
        if self.short and len(body):
            yield from self._short_leaks(body, offsets)
        if len(body) < PIECE or not len(self.hashes):
            return
        sums, down = prefix_sums(body)
        windows = mix((sums[PIECE:] - sums[:-PIECE]) * down[:len(body) - PIECE + 1])
        at = np.flatnonzero(self.filter[windows >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, windows[at], side) for side in ("left", "right"))
        count = high - low
        piece = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        at = np.repeat(at, count)
        row = np.searchsorted(offsets, at, "right") - 1
        places = defaultdict(set)
        for text, item, begin in zip(row.tolist(), self.owners[piece].tolist(), (at - self.starts[piece]).tolist(), strict=True):
            places[text, item].add(begin)
        for (text, item), begins in places.items():
            name, wanted = self.items[item]
            budget = len(wanted) // PIECE - 1
            best, seen = budget + 1, -1
            for begin in sorted(begins):
                if begin <= seen:
                    continue
                seen = begin + budget  # one look covers the pieces that edits have shifted a little
                low_end, high_end = max(begin - budget, offsets[text]), min(seen + len(wanted) + budget, offsets[text + 1])
                best = min(best, edit_distance_within(wanted, body[low_end:high_end].tobytes()))
                if not best:
                    break
            if best <= budget:
                yield text, name, best


def find_leaks(documents: DataFrame, benchmark: DataFrame, scan_bytes: int = SCAN_BYTES) -> DataFrame:
    """(doc_id, item_id, distance) of every benchmark item that a document contains.

    ``benchmark`` has item_id and text. It is taken in blocks of about
    ``scan_bytes``, one scan of the documents for each, so its size is not limited.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // scan_bytes

    def scan(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        pieces = spark.sparkContext.broadcast(Pieces([(r.item_id, r.text) for r in own]))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, body, offsets in text_slices(batch.column("text")):
                    found = list(pieces.value.leaks(body, offsets))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([row + t for t, _, _ in found], pa.int64())),
                         pa.array([i for _, i, _ in found], pa.int64()), pa.array([d for _, _, d in found], pa.int32())],
                        ["doc_id", "item_id", "distance"])

        return documents.mapInArrow(run, "doc_id long, item_id long, distance int")

    return reduce(DataFrame.unionByName, map(scan, range(blocks)))


def benchmark_leaks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with their edit distance."""
    return find_leaks(spark.read.parquet(f"{warehouse}/documents.parquet"), spark.read.parquet(f"{warehouse}/benchmark.parquet"))
