"""Vectorised scans of text columns inside Arrow tasks.

A task receives Arrow batches. ``text_slices`` cuts a batch into runs of whole
texts of about half a megabyte, so working arrays stay small whatever the batch
size; ``Words`` finds the words of such a run and gives each a 64-bit hash.
Words are runs of bytes other than ASCII white space (0x20, 0x09 to 0x0D),
which on UTF-8 text equals splitting on the characters. Null texts are empty.

Hashes are equal for equal words in every process and run. Two different
words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEW_LINE = np.zeros(256, bool)
NEW_LINE[0x0A] = True
TERM_BREAKS = np.ones(256, bool)
TERM_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD1342543DE82EF95)
_powers: dict[str, np.ndarray] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64; kept for slices of the usual size."""
    if "up" in _powers and len(_powers["up"]) >= n:
        return _powers["up"][:n], _powers["down"][:n]
    size = max(n, SLICE_BYTES)
    made = {}
    for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        made[name] = np.cumprod(factors)
    if size <= 2 * SLICE_BYTES:
        _powers.update(made)
    return made["up"][:n], made["down"][:n]


def prefix_sums(body: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sums S and factors F such that (S[j] - S[i]) * F[i] depends on the bytes from i to j only."""
    up, down = _powers_to(len(body))
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[(_LOWER if lower else _SAME)][body] * up, out=sums[1:])
    return sums, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give back what earlier Arrow batches used. Workers live on between tasks, and would otherwise keep it."""
    pa.default_memory_pool().release_unused()


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of whole texts with about ``size`` bytes each."""
    body, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(offsets) - 1)
        yield row, body[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    release_memory()


class Words:
    """The words of a run of texts.

    ``starts`` and ``ends``: byte positions; ``first``: index of each text's
    first word, with the total at the end; ``row``: text of each word;
    ``hashes``: one 64-bit hash per word. ``lower`` folds A-Z before hashing.
    With ``NEW_LINE`` as separators, the "words" are the lines that aren't empty;
    with ``TERM_BREAKS``, runs of ASCII letters, digits and all other characters above ASCII.
    """

    def __init__(self, body: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = SPACE):
        space = separators[body]
        n = len(body)
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:] = space[:-1]
        after[:-1] = space[1:]
        if n:
            before[offsets[:-1][offsets[:-1] < n]] = True
            after[offsets[1:] - 1] = True
        self.starts = np.flatnonzero(before & ~space)
        self.ends = np.flatnonzero(after & ~space) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(len(offsets) - 1), self.counts)
        sums, down = prefix_sums(body, lower)
        size = (self.ends - self.starts).astype(np.uint64)
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + size)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of ``k`` words within one text."""
        return windows(self.hashes, self.row, k)


def windows(hashes: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(first index, hash) of every run of ``k`` consecutive items of one row."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, factor = hashes[:n].copy(), np.uint64(1)
    with np.errstate(over="ignore"):
        for j in range(1, k):
            factor = factor * _STEP
            total += hashes[j:j + n] * factor
    at = np.flatnonzero(row[:n] == row[k - 1:])
    return at, mix(total[at])
