"""A quality classifier that learns without hand-made labels.

Several simple labellers each call a text good or bad, or abstain. None is
reliable, and they overlap. Expectation-maximisation estimates how often each one says what
about good and about bad texts, from the votes on all documents: these fall into
at most 3 ** 11 patterns, so their counts are small however large the corpus is.
That gives each document a probability of being good.

These probabilities then train a linear scorer over hashed character n-grams
and rule values, on a sample of at most ``SAMPLE_TEXTS`` documents. The scorer
judges all documents, and also sees what no labeller looks at.

Null and empty texts are bad: they score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.quality_rules import SYMBOL, Rules, row_sums, text_ngrams
from ballast.llm.text import SPACE, mix, text_slices

SAMPLE_TEXTS = 2500
FEATURES = 1 << 16
#: Weight of the n-gram shares of a text against its rule values.
NGRAM_SCALE = 20.0
#: Largest share of good texts that a labeller may call bad. Without this limit, one kind of bad text that only
#: one labeller sees would pass as good.
MOST_WRONG = 0.01
BAD, ABSTAIN, GOOD = 0, 1, 2
LABELLERS = 11
POWERS = 3**np.arange(LABELLERS)
#: Characters of an n-gram, and the classes they are folded into.
ORDER = 4
CLASSES = 40


def _character_classes() -> np.ndarray:
    """Lower-case letters, capitals, digits, space, full stop and comma, other marks, symbols, other scripts by low bits."""
    classes = np.full(256, 30, np.int32)
    classes[ord("a"):ord("z") + 1] = np.arange(26)
    classes[ord("A"):ord("Z") + 1] = 26
    classes[ord("0"):ord("9") + 1] = 27
    classes[SPACE] = 28
    classes[[ord("."), ord(",")]] = 29
    classes[SYMBOL] = 31
    classes[128:] = 32 + np.arange(128) % 8
    return classes


CHARACTER_CLASS = _character_classes()


def _shares(body: np.ndarray, offsets: np.ndarray) -> tuple[Rules, dict[str, np.ndarray]]:
    """What the labellers look at, as shares of each text."""
    rules = Rules(body, offsets)
    words, chars, kind = np.maximum(rules.n_words, 1), np.maximum(rules.word_chars, 1), CHARACTER_CLASS[body]
    ends = row_sums((body == ord(".")) | (body == ord("!")) | (body == ord("?")), offsets)
    lines = 1 + row_sums(body == 0x0A, offsets)
    return rules, {"repeats": rules.n_repeat_words / words, "symbols": rules.n_symbols / chars,
                   "capitals": row_sums(kind == 26, offsets) / chars,
                   "shouting": row_sums(np.r_[False, (kind[1:] == 26) & (kind[:-1] == 26)][:len(kind)], offsets) / chars,
                   "copied lines": rules.n_dup_lines / lines,
                   "stutters": rules.n_stutters / words,
                   "letters": row_sums((kind < 27) | (kind > 31), offsets) / np.maximum(row_sums(~SPACE[body], offsets), 1),
                   "symbols a word": rules.n_symbols / words, "word length": rules.word_chars / words, "sentence length": rules.n_words / np.maximum(ends, 1)}


def votes(rules: Rules, shares: dict[str, np.ndarray]) -> np.ndarray:
    """(text, labeller): BAD, ABSTAIN or GOOD."""
    def vote(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))

    length, sentence = shares["word length"], shares["sentence length"]
    return np.stack([
        vote(rules.n_words < 10, rules.n_words > 100),
        vote(shares["repeats"] > 0.2, shares["repeats"] < 0.02),
        vote(shares["symbols"] > 0.05, shares["symbols"] < 0.002),
        vote(shares["capitals"] > 0.3, shares["capitals"] < 0.08),
        vote(shares["shouting"] > 0.2, shares["shouting"] < 0.02),
        vote(shares["copied lines"] > 0.3, np.zeros(len(length), bool)),
        vote(shares["stutters"] > 0.1, shares["stutters"] < 0.02),
        vote(shares["letters"] < 0.8, shares["letters"] > 0.9),
        vote(shares["symbols a word"] > 0.3, shares["symbols a word"] < 0.02),
        vote((length < 2.5) | (length > 12), (length > 3.5) & (length < 8)),
        vote((sentence > 80) | (sentence < 2), (sentence > 4) & (sentence < 40))], 1)


class WeakLabels:
    """How often each labeller gives each vote to bad and to good texts.

    ``most_wrong`` limits the share of good texts that a labeller calls bad.
    """

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, most_wrong: float = MOST_WRONG):
        n = patterns.shape[1] if patterns.size else LABELLERS
        self.says = np.tile([[0.3, 0.3, 0.4], [0.01, 0.3, 0.69]], (n, 1, 1))  # at first, two calls of bad outweigh all others
        self.share = np.array([0.2, 0.8])
        for _ in range(rounds if len(counts) else 0):
            weight = self.chances(patterns) * counts[:, None]
            self.share = (weight.sum(0) + 1) / (weight.sum() + 2)
            for i in range(n):
                said = np.stack([np.bincount(patterns[:, i], weight[:, k], 3) for k in (0, 1)]) + 0.1
                said /= said.sum(1, keepdims=True)
                if said[1, BAD] > most_wrong:
                    said[1] *= np.where(np.arange(3) == BAD, most_wrong / said[1, BAD], (1 - most_wrong) / (1 - said[1, BAD]))
                self.says[i] = said

    def chances(self, patterns: np.ndarray) -> np.ndarray:
        """(pattern, class): probabilities of bad and good."""
        x = np.log(self.share) + sum(np.log(self.says[i][:, patterns[:, i]]).T for i in range(patterns.shape[1]))
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)


def _rule_slots(shares: dict[str, np.ndarray]) -> np.ndarray:
    """(text, rule): feature of each share's size class."""
    return np.stack([(mix(np.floor(4 * np.log2(x + 0.01)).astype(np.int64).view(np.uint64) + np.uint64(i << 32))
                      % np.uint64(FEATURES)).astype(np.int64) for i, x in enumerate(shares.values())], 1)


def _ngram_slots(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row, codes = text_ngrams(CHARACTER_CLASS[body], offsets, ORDER, CLASSES)
    return row, (codes * 0x9E3779B1 >> 8) % FEATURES


def _patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, body, offsets in text_slices(batch.column("text")):
            found, counts = np.unique(votes(*_shares(body, offsets)) @ POWERS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["pattern", "n"])


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, body, offsets in text_slices(batch.column("text")):
            rules, shares = _shares(body, offsets)
            row, slots = _ngram_slots(body, offsets)
            pairs, counts = np.unique(row * FEATURES + slots, return_counts=True)
            size = np.bincount(row, minlength=len(offsets) - 1)
            own = pairs // FEATURES
            cut = np.searchsorted(own, np.arange(len(offsets))).astype(np.int32)
            rules_cut = (np.arange(len(offsets)) * len(shares)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes(rules, shares) @ POWERS), pa.ListArray.from_arrays(pa.array(cut), pa.array(pairs % FEATURES)),
                 pa.ListArray.from_arrays(pa.array(cut), pa.array((NGRAM_SCALE * counts / size[own]).astype(np.float32))),
                 pa.ListArray.from_arrays(pa.array(rules_cut), pa.array(_rule_slots(shares).ravel()))],
                ["pattern", "slots", "shares", "rules"])


def _unpack(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // POWERS % 3


def learn_labels(documents: DataFrame) -> WeakLabels:
    """Estimate the labellers' accuracies from their votes on all documents."""
    table = (documents.select("text").mapInArrow(_patterns, "pattern long, n long")
             .groupBy("pattern").agg(F.sum("n").alias("n")).toArrow().sort_by("pattern"))
    return WeakLabels(_unpack(table["pattern"].to_numpy()), table["n"].to_numpy())


def train_scorer(documents: DataFrame, labels: WeakLabels, most: int = SAMPLE_TEXTS, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic scorer, fitted to the labels' probabilities on ``most`` documents chosen by a hash.

    Copies with one ``doc_id`` count once.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    chosen = keyed.select("doc_id", "row_key").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "row_key").limit(most)
    table = (keyed.join(F.broadcast(chosen.select("row_key")), "row_key", "left_semi").dropDuplicates(["row_key"])
             .mapInArrow(_examples, "pattern long, slots array<long>, shares array<float>, rules array<long>").toArrow().combine_chunks())
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    if not len(table):
        return weights
    truth = labels.chances(_unpack(table["pattern"].to_numpy()))[:, 1]
    each = np.arange(len(truth))
    slots, shares, rules = (table[c].combine_chunks() for c in ("slots", "shares", "rules"))
    row = np.r_[np.repeat(each, slots.value_lengths().to_numpy()), np.repeat(each, rules.value_lengths().to_numpy())]
    value = np.r_[shares.flatten().to_numpy(), np.ones(len(rules.flatten()))]
    slot = np.r_[slots.flatten().to_numpy(), rules.flatten().to_numpy()]
    for _ in range(rounds):
        miss = truth - 1 / (1 + np.exp(-np.bincount(row, weights[slot] * value, len(truth))))
        slope = np.bincount(slot, miss[row] * value, FEATURES) / len(truth) - 1e-5 * weights
        squares += slope**2
        weights += 0.3 * slope / np.sqrt(squares)
    return weights


def classify(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, quality, kept) of every document: the probability that it is good, and whether that is at least a half."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, body, offsets in text_slices(batch.column("text")):
                rules, shares = _shares(body, offsets)
                (row, slots), n = _ngram_slots(body, offsets), len(offsets) - 1
                mean = np.bincount(row, shared.value[slots], n) / np.maximum(np.bincount(row, minlength=n), 1)
                score = 1 / (1 + np.exp(-(NGRAM_SCALE * mean + shared.value[_rule_slots(shares)].sum(1))))
                score = np.where(rules.n_words > 0, score, 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, n), pa.array(score), pa.array(score >= 0.5)],
                                                 ["doc_id", "quality", "kept"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, quality double, kept boolean")


def document_classes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality of every document, learned from the votes of simple labellers on all of them."""
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text")
    return classify(documents, train_scorer(documents, learn_labels(documents)))
