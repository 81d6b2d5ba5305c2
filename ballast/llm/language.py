"""Language identification by a small bidirectional recurrent network over bytes.

The network reads a text in pieces of ``PIECE`` bytes, from both ends of each,
and gives every byte probabilities for the languages. A document's
probabilities are the means over all its bytes, so the whole text counts and
a short foreign passage doesn't decide.

The network is trained by backpropagation through time on pieces of at most
``SAMPLE_TEXTS`` labelled texts per language, chosen by a hash of ``doc_id``.
A language is any value of the label column. Null texts, and texts without a
letter of any script, get the label ``und`` and score 0, as do all texts
when no labelled text is given.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballast.llm.text import SPACE, text_slices

PIECE = 48
STATES = 10
SAMPLE_TEXTS = 500
SAMPLE_PIECES = 6
STEPS = 500
BATCH = 256
#: Pieces read side by side; their working arrays fit a processor's cache.
ROWS = 2048
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[SPACE] = 0x20
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_ANY_LETTER = regex.compile(r"\p{L}")


class Reader:
    """One direction of the network: a gated recurrent layer over columns of bytes."""

    def __init__(self, rng: np.random.Generator, states: int):
        self.of_byte = rng.normal(0, 0.3, (256, 3 * states)).astype(np.float32)
        self.of_state = rng.normal(0, states**-0.5, (states, 3 * states)).astype(np.float32)

    def read(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``text`` (byte, row); ``keep`` collects what ``learn`` needs."""
        n = self.of_state.shape[0]
        half = np.repeat([0.5, 1], [2 * n, n]).astype(np.float32)  # a logistic gate is a tanh of half its input
        of_byte, of_state = self.of_byte * half, self.of_state * half
        gate_of_byte, new_of_byte = (np.ascontiguousarray(x) for x in (of_byte[:, :2 * n], of_byte[:, 2 * n:]))
        gate_of_state, new_of_state = (np.ascontiguousarray(x) for x in (of_state[:, :2 * n], of_state[:, 2 * n:]))
        out = np.empty((*text.shape, n), np.float32)
        state = np.zeros((text.shape[1], n), np.float32)
        for t, column in enumerate(text):
            gates = gate_of_byte.take(column, 0)
            gates += state @ gate_of_state
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            own = state @ new_of_state
            new = gates[:, n:] * own
            new += new_of_byte.take(column, 0)
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, gates, new, own))
            state = np.add(new, gates[:, :n] * (state - new), out=out[t])
        return out

    def learn(self, text: np.ndarray, keep: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both tables, from the gradients ``wanted`` of all states."""
        n = self.of_state.shape[0]
        inputs, matrix = np.empty((*text.shape, 3 * n), np.float32), np.zeros_like(self.of_state)
        later = np.zeros_like(wanted[0])
        for t in range(len(text) - 1, -1, -1):
            before, gates, new, own = keep[t]
            slope = wanted[t] + later
            hold, reset = gates[:, :n], gates[:, n:]
            inside = slope * (1 - hold) * (1 - new * new)
            given = np.concatenate([slope * (before - new) * hold * (1 - hold), inside * own * reset * (1 - reset), inside], 1)
            inputs[t] = given
            through = given.copy()
            through[:, 2 * n:] *= reset
            matrix += before.T @ through
            later = slope * hold + through @ self.of_state.T
        flat, symbols = inputs.reshape(-1, 3 * n), text.ravel()
        table = np.stack([np.bincount(symbols, flat[:, i], 256) for i in range(3 * n)], 1)
        return table.astype(np.float32), matrix


class LanguageNetwork:
    """Readers in both directions and the layer that turns their states into language probabilities."""

    def __init__(self, languages: list[str], states: int = STATES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [Reader(rng, states), Reader(rng, states)]
        self.output = rng.normal(0, 0.1, (2 * states + 1, len(languages))).astype(np.float32)

    def byte_probabilities(self, text: np.ndarray) -> np.ndarray:
        """(language, byte, row) for pieces held as columns."""
        n = self.readers[0].of_state.shape[0]
        ahead, back = self.readers[0].read(text).reshape(-1, n), self.readers[1].read(text[::-1])[::-1].reshape(-1, n)
        x = self.output[:n].T @ ahead.T
        x += self.output[n:2 * n].T @ back.T
        x += self.output[2 * n:].T
        np.exp(np.clip(x, -40, 40, out=x), out=x)
        x /= x.sum(0)
        return x.reshape(-1, *text.shape)

    def train(self, pieces: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> LanguageNetwork:
        """Fit to ``pieces`` (rows of bytes) and the index of each one's language."""
        rng = np.random.default_rng(seed)
        n = self.readers[0].of_state.shape[0]
        weights = [self.output, *(w for r in self.readers for w in (r.of_byte, r.of_state))]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pieces), BATCH)
            text, keep = np.ascontiguousarray(pieces[chosen].T), ([], [])
            states = np.concatenate([self.readers[0].read(text, keep[0]), self.readers[1].read(text[::-1], keep[1])[::-1],
                                     np.ones((*text.shape, 1), np.float32)], 2)
            miss = _softmax(states @ self.output)
            miss[:, np.arange(BATCH), labels[chosen]] -= 1
            miss /= miss.shape[0] * BATCH
            slope = miss @ self.output[:-1].T
            slopes = [np.tensordot(states, miss, ((0, 1), (0, 1)))]
            slopes += self.readers[0].learn(text, keep[0], slope[:, :, :n])
            slopes += self.readers[1].learn(text[::-1], keep[1], slope[::-1, :, n:])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of each text; zeros for empty ones."""
        body, size = _FOLD[body], np.diff(offsets)
        count = -(-size // PIECE)
        row = np.repeat(np.arange(len(size)), count)
        start = offsets[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
        total = np.zeros((len(size), len(self.languages)))
        for i in range(0, len(row), ROWS):
            at = start[i:i + ROWS] + np.arange(PIECE)[:, None]
            inside = at < offsets[row[i:i + ROWS] + 1]
            found = self.byte_probabilities(np.where(inside, body[np.minimum(at, len(body) - 1)], 0x20).astype(np.uint8))
            for k, own in enumerate(found):
                total[:, k] += np.bincount(row[i:i + ROWS], (own * inside).sum(0), len(size))
        return total / np.maximum(size, 1)[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, pieces = [], []
        for first, body, offsets in text_slices(batch.column("text")):
            body = _FOLD[body]
            for row in range(len(offsets) - 1):
                last = max(offsets[row + 1] - PIECE, offsets[row])
                for start in np.unique(np.linspace(offsets[row], last, SAMPLE_PIECES).astype(int)):
                    owner.append(first + row)
                    pieces.append(body[start:min(start + PIECE, offsets[row + 1])].tobytes().ljust(PIECE))
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner, pa.int64())), pa.array(pieces, pa.binary())],
                                         ["lang", "piece"])


def train_network(labelled: DataFrame, per_language: int = SAMPLE_TEXTS) -> LanguageNetwork | None:
    """Train on (doc_id, text, lang): evenly spread pieces of ``per_language`` texts of each language; None without any."""
    labelled = (labelled.select("doc_id", "text", "lang", F.xxhash64("doc_id", "text", "lang").alias("row_key"))
                .where("lang is not null and text is not null"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "row_key")
    chosen = (labelled.select("doc_id", "lang", "row_key").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("row_key"))
    table = labelled.join(F.broadcast(chosen), "row_key", "left_semi").dropDuplicates(["row_key"]).mapInArrow(_cut_pieces, "lang string, piece binary").toArrow()
    if not len(table):
        return None
    table = table.sort_by([("lang", "ascending"), ("piece", "ascending")])
    languages, labels = np.unique(table["lang"].to_numpy().astype(str), return_inverse=True)
    pieces = np.frombuffer(b"".join(table["piece"].to_pylist()), np.uint8).reshape(-1, PIECE)
    return LanguageNetwork(languages.tolist()).train(pieces, labels)


def predict_languages(documents: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, body, offsets in text_slices(batch.column("text")):
                n = len(offsets) - 1
                letters = np.diff(np.r_[0, np.cumsum(_LETTER[_FOLD[body]])][offsets]) > 0
                for i in np.flatnonzero(~letters):
                    letters[i] = bool(_ANY_LETTER.search(body[offsets[i]:offsets[i + 1]].tobytes().decode()))
                if model is None:
                    names, score = [UNKNOWN] * n, np.zeros(n)
                else:
                    found = model.predict(body, offsets)
                    names = [model.languages[k] if known else UNKNOWN for k, known in zip(found.argmax(1), letters, strict=True)]
                    score = np.where(letters, np.clip(found.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, n), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw the held-out quarter of them."""
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(documents, train_network(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
