"""A hashed maximum-entropy language model over whole corpora.

The probability of a word is that of its class in its context times that of
the word within the class. Both factors are trained: a softmax over ``CLASSES``
classes, and one over the groups of words in the class. Their weights are looked up
by hashed features of the preceding words: the last word, the last two classes, and
two skips further back. The most frequent words of a class are groups of their own.
Other words share a group, and each has its share of that by counts, with one added
to every word and to one unseen word, so that all probabilities sum to one.

- One pass counts all words of the training texts, and which words follow
  which. Words with equal endings form a bucket, and buckets with similar
  neighbours a class.
- The number of weights follows the number of distinct words, up to ``MOST_FEATURES`` rows.
- The weights are trained in ``ROUNDS`` rounds over disjoint parts of the
  training texts, which together are all of them. In a round, every task makes
  gradient updates over its texts. Each row of weights then moves by the mean of
  the tasks' changes, weighted by how often a task met it.
- Scoring looks up frequent words in an array of at most ``HEAD_WORDS``. The
  vocabulary grows with the corpus, so all rarer words get their counts by a join.

Tokens are words with A-Z in lower case, then one end of text. Null texts are
empty and consist of their end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.storage import Scratch
from ballast.llm.text import Words, mix, text_slices

CLASSES = 32
BUCKETS = 2048
NEIGHBOURS = 64
GROUPS = CLASSES  # of words in a class; both softmaxes share the rows of weights
OWN_GROUPS = 16
#: Rows of weights at least and at most. Every task holds two copies, of 32 MB each at most.
FEATURES = 1 << 13
MOST_FEATURES = 1 << 18
WORDS_PER_FEATURE = 16
ROUNDS = 2
BATCH_TOKENS = 1 << 12
#: Updates that a task makes in a round at least; with few texts it goes over them again, for the
#: classes only: the many groups would learn few texts by heart.
LEAST_UPDATES = 40
HEAD_WORDS = 1 << 20

END = np.uint64(0x5851F42D4C957F2D)
END_BUCKET = BUCKETS  # the end of a text is a bucket and a class of its own
HELD_WORDS = 1 << 21


class Tokens:
    """The tokens of a run of texts: hash, bucket, text and place in it."""

    def __init__(self, body: np.ndarray, offsets: np.ndarray):
        words = Words(body, offsets, lower=True)
        rows = len(offsets) - 1
        at = np.arange(len(words.row)) + words.row
        self.row = np.repeat(np.arange(rows), words.counts + 1)
        self.place = np.arange(len(self.row)) - (words.first[:-1] + np.arange(rows))[self.row]
        self.hashes = np.full(len(self.row), END)
        self.hashes[at] = words.hashes
        ending = np.zeros(len(at), np.uint64)
        for i in range(1, 4):
            ending = ending << np.uint64(8) | np.where(words.ends - i >= words.starts, body[np.maximum(words.ends - i, 0)] | 0x20, 0)
        self.bucket = np.full(len(self.row), END_BUCKET)
        self.bucket[at] = (mix(ending) % np.uint64(BUCKETS)).astype(np.int64)

    def before(self, values: np.ndarray, steps: int, none: int) -> np.ndarray:
        """The value ``steps`` tokens earlier in the same text, or ``none``."""
        out = np.full(len(values), none, values.dtype)
        if steps < len(values):
            out[steps:] = values[:-steps]
        out[self.place < steps] = none
        return out


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, bucket, n), and (null, bucket * NEIGHBOURS + hashed earlier bucket, n) for neighbours."""
    pairs = np.zeros((BUCKETS + 1) * NEIGHBOURS, np.int64)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        words, buckets, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.argsort(words, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(words[order]) != 0])
        return pa.RecordBatch.from_arrays(
            [pa.array(words[order][first].view(np.int64)), pa.array(buckets[order][first]), pa.array(np.add.reduceat(counts[order], first))],
            ["word", "bucket", "n"])

    for batch in batches:
        for _, body, offsets in text_slices(batch.column("text")):
            tokens = Tokens(body, offsets)
            for steps in (1, 2):
                pairs += np.bincount(tokens.bucket * NEIGHBOURS + tokens.before(tokens.bucket, steps, END_BUCKET) % NEIGHBOURS,
                                     minlength=len(pairs))
            words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
            held.append((words, tokens.bucket[first], counts))
            if sum(len(x[0]) for x in held) > HELD_WORDS:
                yield flush()
    if held:
        yield flush()
    seen = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64()), pa.array(seen), pa.array(pairs[seen])], ["word", "bucket", "n"])


def neighbour_classes(pairs: np.ndarray, classes: int = CLASSES, seed: int = 3) -> np.ndarray:
    """Class of each bucket, by clustering what stands before it; ``pairs`` is (bucket, hashed neighbour)."""
    rng, weight = np.random.default_rng(seed), pairs.sum(1)
    profile = np.sqrt((pairs + 0.01) / (pairs + 0.01).sum(1, keepdims=True))
    seen = np.flatnonzero(weight)
    out = np.zeros(len(pairs), np.int64)
    if len(seen):
        centres = profile[rng.choice(seen, min(classes - 1, len(seen)), replace=False, p=weight[seen] / weight.sum())]
        for _ in range(25):
            out = (profile @ centres.T).argmax(1)
            for k in range(len(centres)):
                own = out == k
                if weight[own].sum():
                    centre = (profile[own] * weight[own, None]).sum(0)
                    centres[k] = centre / np.linalg.norm(centre)
    return np.append(out, classes - 1)


class WordGroups:
    """The groups of words in each class: its most frequent words one by one, and the others by their endings.

    ``sums`` (class, group) is the total of the words' counts, with one added to each and to an unseen word.
    """

    def __init__(self, classes: np.ndarray, pairs: np.ndarray, bucket_sums: np.ndarray,
                 words: np.ndarray, buckets: np.ndarray, counts: np.ndarray):
        self.of_bucket = np.full(len(classes), OWN_GROUPS)
        for k in range(CLASSES - 1):
            own = np.flatnonzero(classes[:-1] == k)
            if len(own):
                self.of_bucket[own] += neighbour_classes(pairs[own], GROUPS - OWN_GROUPS + 1)[:-1]
        order = np.lexsort((words, -counts, classes[buckets]))
        of = classes[buckets[order]]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        top, rank = order[rank < OWN_GROUPS], rank[rank < OWN_GROUPS]
        self.sums = np.zeros((CLASSES, GROUPS))
        np.add.at(self.sums, (classes, self.of_bucket), bucket_sums)
        np.subtract.at(self.sums, (classes[buckets[top]], self.of_bucket[buckets[top]]), counts[top] + 1)
        self.sums[:, OWN_GROUPS:] += 1
        self.sums[classes[buckets[top]], rank] = counts[top] + 1
        order = np.argsort(words[top])
        self.words, self.of_word = words[top][order], rank[order]

    def find(self, tokens: Tokens) -> np.ndarray:
        """The group of each token within its class."""
        out = self.of_bucket[tokens.bucket]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, tokens.hashes), len(self.words) - 1)
            out = np.where(self.words[at] == tokens.hashes, self.of_word[at], out)
        return out


def feature_rows(distinct_words: int) -> int:
    """Rows of weights for a vocabulary: a power of two, one row for about ``WORDS_PER_FEATURE`` words."""
    return min(max(FEATURES, 1 << (distinct_words // WORDS_PER_FEATURE).bit_length()), MOST_FEATURES)


class EntropyModel:
    """Softmax over word classes, and over the groups in a class, with weights looked up by hashed context features.

    ``prior`` holds the log share of each class without context, ``group_prior`` that of each group in its class.
    """

    def __init__(self, classes: np.ndarray, prior: np.ndarray, groups: WordGroups | None = None, features: int = FEATURES):
        self.classes, self.prior, self.groups = classes, prior.astype(np.float32), groups
        if groups:
            share = groups.sums / groups.sums.sum(1, keepdims=True)
            self.group_prior = np.log(np.maximum(share, 1e-13)).astype(np.float32)
        self.weights = np.zeros((features, CLASSES), np.float32)

    def features(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Class of each token, its context's feature rows, its group, and the feature rows of the context in that class."""
        own, size = self.classes[tokens.bucket], np.uint64(len(self.weights))
        last, second, third, fourth = (tokens.before(own, i, CLASSES - 1).astype(np.uint64) for i in range(1, 5))
        each = np.uint64(CLASSES)
        contexts = [tokens.before(tokens.hashes, 1, END), last * each + second, second * each + third, third * each + fourth]
        hashes = np.stack([mix(x + np.uint64(i << 40)) for i, x in enumerate(contexts)])
        inner = mix(hashes + (own.astype(np.uint64) + np.uint64(1)) * END)
        return own, (hashes % size).astype(np.int64), self.groups.find(tokens), (inner % size).astype(np.int64)

    def _exponents(self, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        x = self.weights.take(rows[0], 0)
        x += prior
        for r in rows[1:]:
            x += self.weights.take(r, 0)
        return np.clip(x, -60, 60, out=x)

    def log_probabilities(self, rows: np.ndarray, within: np.ndarray | None = None) -> np.ndarray:
        """Natural log probabilities (token, class), or (token, group) in the classes ``within``."""
        x = self._exponents(rows, self.prior if within is None else self.group_prior[within])
        x -= np.log(np.exp(x) @ np.ones(CLASSES, np.float32))[:, None]
        return x

    def score(self, own: np.ndarray, rows: np.ndarray, group: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Natural log probability of each token's class and group."""
        at = np.arange(len(own))
        return self.log_probabilities(rows)[at, own] + self.log_probabilities(inner, own)[at, group]

    def learn(self, own: np.ndarray, rows: np.ndarray, group: np.ndarray, inner: np.ndarray, rate: float, met: np.ndarray,
              again: bool = False) -> None:
        """One gradient step, for the classes only if the tokens come ``again``.

        Every weight row moves by the mean of its own gradients; ``met`` counts the uses of each row.
        """
        for wanted, used, prior in ((own, rows, self.prior), (group, inner, self.group_prior[own]))[:1 if again else 2]:
            miss = self._exponents(used, prior)
            np.exp(miss, out=miss)
            miss *= (-1 / (miss @ np.ones(CLASSES, np.float32)))[:, None]
            miss[np.arange(len(wanted)), wanted] += 1
            for r in used:
                order = np.argsort(r)
                r = r[order]
                first = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
                count = np.diff(np.r_[first, len(r)])
                change = np.add.reduceat(miss.take(order, 0), first)
                change *= (rate / (count + 4)).astype(np.float32)[:, None]
                self.weights[r[first]] += change
                met[r[first]] += count


def _average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each row of weights, by how often each task met the row."""
    total: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, changes, met in zip(*(batch.column(i) for i in range(3)), strict=True):
            n = np.frombuffer(met.as_buffer(), np.float32)[:, None]
            own = np.frombuffer(changes.as_buffer(), np.float16).reshape(len(n), CLASSES) * n
            old = total.get(part.as_py())
            total[part.as_py()] = (old[0] + own, old[1] + n) if old else (own, n)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([(w / np.maximum(n, 1)).astype(np.float32).tobytes() for w, n in total.values()], pa.binary())],
        ["part", "changes"])


def train_weights(texts: DataFrame, model: EntropyModel, rounds: int = ROUNDS) -> EntropyModel:
    """Train on all ``texts`` (doc_id, text), each in one of the rounds."""
    parts = 8
    for number in range(rounds):
        shared, rate = texts.sparkSession.sparkContext.broadcast(model), 0.6 / (1 + number)

        def run(batches: Iterable[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own, held = copy(shared.value), []
            own.weights, met = own.weights.copy(), np.zeros(len(own.weights), np.float32)
            for batch in batches:
                for _, body, offsets in text_slices(batch.column("text")):
                    found = own.features(Tokens(body, offsets))
                    for i in range(0, len(found[0]), BATCH_TOKENS):
                        part = [x[..., i:i + BATCH_TOKENS] for x in found]
                        own.learn(*part, rate, met)
                        if len(held) < LEAST_UPDATES:
                            held.append(part)
            for i in range(len(held), LEAST_UPDATES if held else 0):
                own.learn(*held[i % len(held)], rate, met, again=True)
            if held:
                own.weights -= shared.value.weights
                pieces = [[x.tobytes() for x in np.split(y, parts)] for y in (own.weights.astype(np.float16), met)]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *map(pa.array, pieces)], ["part", "changes", "met"])

        mine = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text")
        made = (mine.mapInArrow(run, "part int, changes binary, met binary").repartition(parts, "part")
                .mapInArrow(_average, "part int, changes binary").collect())
        if made:
            model.weights = model.weights + np.concatenate([np.frombuffer(r.changes, np.float32) for r in sorted(made)]).reshape(-1, CLASSES)
    return model


def score_texts(documents: DataFrame, training: DataFrame, scratch: Scratch) -> DataFrame:
    """Score every row of ``documents`` by a model of the ``training`` texts (both doc_id, text).

    Returns doc_id, n_tokens, n_known, train_tokens, ``base_score`` (add-one
    unigram) and ``score`` (this model), both log10 probabilities of the text.
    """
    tallies = scratch.write(training.select("text").mapInArrow(_tally, "word long, bucket long, n long"), "tallies")
    pairs = np.zeros((BUCKETS + 1) * NEIGHBOURS)
    for r in tallies.where("word is null").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        pairs[r.bucket] = r.n
    pairs = pairs.reshape(-1, NEIGHBOURS)[:-1]
    classes = neighbour_classes(pairs)
    counts = scratch.write(tallies.where("word is not null").groupBy("word")
                           .agg(F.first("bucket").alias("bucket"), F.sum("n").alias("n")), "counts")
    scratch.drop("tallies")
    sums = np.zeros(BUCKETS + 1)
    n = v = 0
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sums[r.bucket] = r.n + r.v
        n, v = n + r.n, v + r.v

    # frequent words: those of at least the smallest power of two that keeps the array within its bound
    sizes = {r.power: r.v for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("v")).collect()}
    least = next(p for p in range(64) if sum(v for q, v in sizes.items() if q >= p) <= HEAD_WORDS)
    frequent = F.col("n") >= 2**least
    head = counts.where(frequent).select("word", "bucket", "n").toArrow()
    words = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    groups = WordGroups(classes, pairs, sums, words, head["bucket"].to_numpy(), head["n"].to_numpy())
    total = groups.sums.sum(1)
    model = train_weights(training, EntropyModel(classes, np.log((total + 1) / (total + 1).sum()), groups, feature_rows(v)))
    shared = documents.sparkSession.sparkContext.broadcast(
        (model, words[order], np.log10(head["n"].to_numpy() + 1.0)[order], np.log10(np.maximum(groups.sums, 1))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, share, sums = shared.value
        for batch in batches:
            for start, body, offsets in text_slices(batch.column("text")):
                tokens, rows = Tokens(body, offsets), len(offsets) - 1
                features = model.features(tokens)
                own, group = features[0], features[2]
                found = np.concatenate([model.score(*(x[..., i:i + BATCH_TOKENS] for x in features)) for i in range(0, len(own), BATCH_TOKENS)])
                at = np.minimum(np.searchsorted(words, tokens.hashes), max(len(words) - 1, 0))
                known = words[at] == tokens.hashes if len(words) else np.zeros(len(own), bool)
                common = np.bincount(tokens.row[known], share[at[known]], rows).astype(float)
                classed = np.bincount(tokens.row, found / np.log(10) - sums[own, group], rows)
                rare = np.bincount(tokens.row[~known], minlength=rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, rows), pa.array(np.bincount(tokens.row, minlength=rows)),
                     pa.array(np.bincount(tokens.row[known], minlength=rows)), pa.array(common, pa.float64()), pa.array(classed, pa.float64()),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)].astype(np.int32)), pa.array(tokens.hashes[~known].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_known", "common", "classed", "rare"])

    scored = scratch.write(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, common double, classed double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(~frequent), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_share")))
    share = F.col("common") + F.coalesce("rare_share", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (share - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"), (share + F.col("classed")).alias("score"))


def document_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(documents, documents.where(~held_out), Scratch(spark, "language-model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
