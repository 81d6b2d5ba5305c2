"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern and each piece is
encoded on its own: neighbouring tokens whose bytes together form a token
merge, lowest rank first and leftmost among equals, until none can. Pieces of
similar length are merged together as one padded numpy matrix. In each round
every row merges one pair, found by a hashed lookup, and closes the gap, so
the matrix loses a column; rows without a pair left leave it.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballast.llm.text import release_memory

#: Split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
#: Pieces remembered by a worker between texts, and characters encoded together.
CACHED_PIECES = 200_000
MATRIX_CELLS = 1 << 17
GROUP_CHARS = 1 << 19


def load_tokens(path: str | None = None) -> list[bytes]:
    """Tokens by id from a rank file: one base64 token and its rank per line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(ranks)
    for token, rank in ranks:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Rank of the token that two neighbouring tokens form, by open addressing."""

    def __init__(self, tokens: list[bytes], ids: dict[bytes, int]):
        pairs = {(ids[t[:i]], ids[t[i:]]): r for t, r in ids.items() for i in range(1, len(t))
                 if t[:i] in ids and t[i:] in ids}
        self.pairs = pairs
        self.base = np.int64(len(tokens))
        bits = max(10, int(np.ceil(np.log2(4 * len(pairs) + 1))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        keys = np.array([a * int(self.base) + b for a, b in pairs], np.int64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self.probes = self._slot(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            self.ranks[slots[free]] = ranks[free]
            lost = self.keys[slots] != keys
            # a slot that several keys wanted holds the rank written last, as it holds the key
            keys, ranks, slots = keys[lost], ranks[lost], (slots[lost] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks for arrays of neighbours; ``NO_PAIR`` where they form no token or one is padding."""
        keys = left.astype(np.int64) * self.base + right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_PAIR)
        out[(left < 0) | (right < 0)] = NO_PAIR
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (left >= 0) & (right >= 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = tokens, pattern
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.table = PairTable(tokens, self.ids)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return BytePairs, (self.tokens, self.pattern)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            chars, pieces = 0, []
            while at < len(texts) and (not pieces or chars < GROUP_CHARS):
                pieces.append(self.split(texts[at]))
                chars += len(texts[at])
                at += 1
            if len(self.known) > CACHED_PIECES:
                self.known = {}
            new = set().union(*pieces).difference(self.known)
            self.known.update(self._encode_pieces(list(new)))
            out += [b"".join(map(self.known.__getitem__, x)) for x in pieces]
        return out

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ids.get(raw)
            if whole is not None:
                yield piece, whole.to_bytes(4, "little")
            elif len(raw) > WIDTHS[-1]:
                yield piece, self._merge_long(raw)
            else:
                by_width.setdefault(next(w for w in WIDTHS if len(raw) <= w), []).append((piece, raw))
        for width, rows in by_width.items():
            step = MATRIX_CELLS // width
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                yield from zip((p for p, _ in part), self._merge_rows([r for _, r in part], width), strict=True)

    def _merge_rows(self, rows: list[bytes], width: int) -> list[bytes]:
        """Encode byte strings of at most ``width`` bytes together."""
        padded = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width)
        size = np.fromiter(map(len, rows), np.int64, len(rows))
        tokens = np.where(np.arange(width) < size[:, None], self.of_byte[padded], np.int32(-1))
        ranks = self.table(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(rows), -1)
        out: list[bytes] = [b""] * len(rows)
        at = np.arange(len(rows))
        while len(at):
            every = np.arange(len(at))
            left = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(at), np.int64)
            best = ranks[every, left] if ranks.shape[1] else np.full(len(at), NO_PAIR)
            done = best == NO_PAIR
            if done.any():
                for i, row, n in zip(at[done], tokens[done].astype("<u4"), size[done], strict=True):
                    out[i] = row[:n].tobytes()
                keep = ~done
                at, tokens, ranks, size = at[keep], tokens[keep], ranks[keep], size[keep]
                left, best, every = left[keep], best[keep], np.arange(len(at))
                if not len(at):
                    break
            tokens[every, left] = best
            stays = np.ones(tokens.shape, bool)
            stays[every, left + 1] = False
            tokens = tokens[stays].reshape(len(at), -1)
            stays = stays[:, 1:]
            ranks = ranks[stays].reshape(len(at), -1)
            size = size - 1
            for j, has in ((left - 1, left > 0), (left, left < ranks.shape[1])):
                r, c = every[has], j[has]
                ranks[r, c] = self.table(tokens[r, c], tokens[r, c + 1])
        return out

    def _merge_long(self, raw: bytes) -> bytes:
        """The same merges for one very long piece, with a heap over a linked list."""
        pairs = self.table.pairs
        token = self.of_byte[np.frombuffer(raw, np.uint8)].tolist()
        n = len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(pairs[p], i) for i, p in enumerate(zip(token, token[1:], strict=False)) if p in pairs]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if token[i] < 0 or j >= n or pairs.get((token[i], token[j])) != rank:
                continue
            token[i], token[j] = rank, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (p := (token[a], token[after[a]])) in pairs:
                    heapq.heappush(heap, (pairs[p], a))
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        ids = np.frombuffer(ids, "<u4")
        size = self.sizes[ids]
        ends = np.cumsum(size)
        if not len(ids):
            return b""
        return self.bytes[np.repeat(self.starts[ids] - (ends - size), size) + np.arange(ends[-1])].tobytes()


def _with_binary(df: DataFrame, pairs: BytePairs, source: str, targets: list[str],
                 work: Callable[[BytePairs, list], list[list[bytes]]]) -> DataFrame:
    """``df`` with binary columns ``targets``, which ``work`` makes of the values of ``source``."""
    shared = df.sparkSession.sparkContext.broadcast(pairs)
    kept = [f for f in df.schema if f.name not in targets]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                made = [pa.array(x, pa.binary()) for x in work(shared.value, batch.column(source).to_pylist())]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *made], [*(f.name for f in kept), *targets])
            release_memory()

    return df.mapInArrow(run, T.StructType([*kept, *(T.StructField(t, T.BinaryType()) for t in targets)]))


def encode(df: DataFrame, pairs: BytePairs, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text. A null or empty text has none; other columns stay."""
    return _with_binary(df, pairs, text, [ids], lambda p, values: [p.encode([v or "" for v in values])])


def decode(df: DataFrame, pairs: BytePairs, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for. Null ids give no bytes."""
    return _with_binary(df, pairs, ids, [decoded], lambda p, values: [[p.decode(v or b"") for v in values]])


def encode_and_decode(df: DataFrame, pairs: BytePairs, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """``encode``, then ``decode`` its ids, in one pass over the texts."""
    def work(p: BytePairs, values: list) -> list[list[bytes]]:
        coded = p.encode([v or "" for v in values])
        return [coded, [p.decode(c) for c in coded]]

    return _with_binary(df, pairs, text, [ids, decoded], work)


def token_digests(spark: SparkSession, warehouse: str, ranks: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and hashes of its ids and of what they decode to.

    Equal text gives equal hashes, and the second equals the hash of the text,
    so the table proves an encoded corpus whole without holding it.
    """
    pairs = BytePairs(load_tokens(ranks))
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, pairs).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
