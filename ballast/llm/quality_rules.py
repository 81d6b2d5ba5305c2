"""Quality rules: plain counts, and a band of perplexity for each language.

Texts that are short or repeat themselves fail the plain rules. The others are
judged by an n-gram model: text far less predictable than its language usually is
(symbols, shouting, broken encodings) or far more predictable (one word over
and over) lies outside the language's band and is rejected.

The model is a modified Kneser-Ney model of ``ORDER`` bytes, each as it stands in
the text. Spark counts the n-grams of all texts that pass the plain rules and have few
symbols and capitals, so the model grows with what the corpus holds. An odd text would explain
itself, so texts form two halves, with equal texts in the same one, and each half is
judged by the counts of the other. Near copies in the other half still make a good text
predictable, so what is too predictable is judged by ``SHORT_ORDER`` bytes only.

Every n-gram of any text gets its probability by joins with the next shorter ones.
Scoring looks up the ``HEAD_NGRAMS`` most frequent in a sorted array and the others by a join.

Null and empty texts have no words and fail. Texts without a language are judged
with the others of their script. A band comes only from the texts it judges:
with fewer than ``LEAST_TEXTS`` of them it is wider, as their quartiles are less
certain, and with fewer than ``FEWEST_TEXTS`` there is none and the plain rules decide.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ballast.llm.storage import Scratch, broadcast_if_small
from ballast.llm.text import NEW_LINE, SPACE, Words, mix, text_slices

#: Bytes of an n-gram. Its code holds them as they are, so no two n-grams share one.
ORDER = 6
BYTES = 256
SHORT_ORDER = 4
#: Up to this order there are few n-grams (65,536), and the model is made in one piece.
BASE_ORDER = 2
#: N-grams sent to every task, some 50 MB, and those that a task counts before it passes them on.
HEAD_NGRAMS = 1 << 21
HELD_NGRAMS = 1 << 22
#: Costs are whole millionths of -log10 of a probability, so their sums don't depend on the order.
COST_UNIT = 1_000_000
#: Columns for the counts of each half of the texts.
HALVES = ("first", "second")
COSTS = (*HALVES, *(f"short_{c}" for c in HALVES))
LEAST_WORDS = 10
REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Texts with more symbols or capitals per hundred characters don't teach the model.
SYMBOL_PERCENT = 1
CAPITAL_PERCENT = 30
#: Width of a band, in distances from the median to the quartile on that side, and what a text of n characters
#: may lie further off, times the square root of n: the mean over a short text varies more.
BAND_WIDTH = 12.0
SHORT_TEXT_SLACK = 1.5
LEAST_TEXTS = 200
#: Smallest distance to a quartile that counts among fewer texts than that: a few copies of one would make it zero.
LEAST_SPREAD = 0.005
FEWEST_TEXTS = 10

SYMBOL = np.zeros(256, bool)
SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of flagged bytes of each text."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _repeats_in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether an item occurs more than once in its own row."""
    keys = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


class Rules:
    """The plain counts of a run of texts, as arrays with one value per text."""

    NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def __init__(self, body: np.ndarray, offsets: np.ndarray):
        words = Words(body, offsets)
        filled = ~SPACE[body]
        self.n_words = words.counts
        self.word_chars = row_sums(filled & ((body & 0xC0) != 0x80), offsets)
        self.n_symbols = row_sums(SYMBOL[body], offsets)
        lines = Words(body, offsets, separators=NEW_LINE)
        sums = np.r_[0, np.cumsum(filled)]
        with_word = sums[lines.ends] > sums[lines.starts]
        keys = mix(lines.hashes + lines.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[with_word]
        first = np.unique(keys, return_index=True)[1]
        n, own = len(offsets) - 1, lines.row[with_word]
        self.n_dup_lines = np.bincount(own, minlength=n) - np.bincount(own[first], minlength=n)
        at, found = words.windows(REPEAT_WINDOW)
        at = at[_repeats_in_row(found, words.row[at])]
        change = np.zeros(len(words.hashes) + 1, np.int32)
        change[at] += 1
        change[at + REPEAT_WINDOW] -= 1
        self.n_repeat_words = np.bincount(words.row[np.cumsum(change)[:-1] > 0], minlength=n)
        again = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
        self.n_stutters = np.bincount(words.row[1:][again], minlength=n)  # words equal to the one before
        self.failed = (self.n_words < LEAST_WORDS) | (100 * self.n_repeat_words > REPEAT_PERCENT * self.n_words)


@lru_cache(1 << 16)
def _script(letter: str) -> str:
    return unicodedata.name(letter, "LATIN").split()[0]


def text_script(text: str | None) -> str:
    """The script of most letters of a text; Latin if it has none."""
    found: Counter[str] = Counter()
    for character, n in Counter(text or "").items():
        if character.isalpha():
            found[_script(character)] += n
    return max(found, key=lambda script: (found[script], script), default="LATIN")


def _peers(batch: pa.RecordBatch) -> pa.Array:
    """The language of each text, or else its script."""
    unknown = batch.column("lang").is_null()
    scripts = [f"script {text_script(t.as_py())}" for t in batch.column("text").filter(unknown)]
    return pc.replace_with_mask(batch.column("lang"), unknown, pa.array(scripts, batch.column("lang").type))


def text_ngrams(symbols: np.ndarray, offsets: np.ndarray, order: int = ORDER, classes: int = BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of every n-gram that lies within one text; ``symbols`` has one number below ``classes`` for each byte."""
    n = len(symbols) - order + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = symbols[:n].astype(np.int64)
    for i in range(1, order):
        codes *= classes
        codes += symbols[i:n + i]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:n] == row[order - 1:]
    return row[:n][inside], codes[inside]


def _merge(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys with the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (code, first, second, uses): occurrences in the texts of each half that teach, and in all texts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        first = np.flatnonzero(np.r_[True, keys[1:] >> 2 != keys[:-1] >> 2][:len(keys)])
        if len(first):
            sums = [np.add.reduceat(np.where(keys & 3 == kind, counts, 0), first) for kind in (1, 2)]
            rows = pa.RecordBatch.from_arrays(
                [*map(pa.array, (keys[first] >> 2, *sums, np.add.reduceat(counts, first)))], ["code", *HALVES, "uses"])
            yield from (rows.slice(i, 1 << 17) for i in range(0, len(rows), 1 << 17))

    for batch in batches:
        half = batch.column("half").to_numpy()
        for start, body, offsets in text_slices(batch.column("text")):
            rules = Rules(body, offsets)
            capitals = row_sums((body >= ord("A")) & (body <= ord("Z")), offsets)
            teaches = (~rules.failed & (100 * rules.n_symbols <= SYMBOL_PERCENT * rules.word_chars)
                       & (100 * capitals <= CAPITAL_PERCENT * rules.word_chars))
            kind = np.where(teaches, half[start:start + len(teaches)] + 1, 0)
            row, codes = text_ngrams(body, offsets)
            held.append(np.unique(codes << 2 | kind[row], return_counts=True))
            if sum(len(keys) for keys, _ in held) > HELD_NGRAMS:
                held = [_merge(held)]
                if len(held[0][0]) > HELD_NGRAMS // 2:
                    yield from flush(*held.pop())
    if held:
        yield from flush(*_merge(held))


def discounts(of: list[int]) -> np.ndarray:
    """What n-grams that occur 0, 1, 2 and more times leave to the lower order; ``of`` counts those that occur 1 to 4 times."""
    of = [max(n, 1) for n in of]
    y = of[0] / (of[0] + 2 * of[1])
    out = np.clip([0, *(i - (i + 1) * y * of[i] / of[i - 1] for i in range(1, 4))], 0.05, [1, 0.95, 1.9, 2.9])
    out[0] = 0
    return out


class KneserNey:
    """Modified Kneser-Ney probabilities: per order, sorted n-gram codes with their log10 probability, and the
    log10 weight that each context leaves to the next lower order."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, classes: int = BYTES, order: int = 4):
        self.classes, self.order = classes, order
        levels = [(codes, counts)]
        for n in range(order - 1, 0, -1):  # lower orders count the characters before an n-gram, not its occurrences
            lower, before = np.unique(levels[0][0] % classes**n, return_counts=True)
            levels.insert(0, (lower, before))
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.rests: list[tuple[np.ndarray, np.ndarray]] = []
        for n, (own, count) in enumerate(levels, 1):
            cut = discounts([int(np.count_nonzero(count == i)) for i in range(1, 5)])[np.minimum(count, 3)]
            contexts, inverse = np.unique(own // classes, return_inverse=True)
            total = np.bincount(inverse, count)
            rest = np.bincount(inverse, cut) / total
            lower = np.full(len(own), -np.log10(classes)) if n == 1 else self._look_up(own % classes**(n - 1), n - 1)
            self.grams.append((own, np.log10((count - cut) / total[inverse] + rest[inverse] * 10**lower)))
            self.rests.append((contexts, np.log10(rest)))

    def _look_up(self, codes: np.ndarray, n: int) -> np.ndarray:
        """log10 probability of the last character of n-grams after the others."""
        if not n:
            return np.full(len(codes), -np.log10(self.classes))

        def find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(table[0], keys), max(len(table[0]) - 1, 0))
            return (table[0][at] == keys, table[1][at]) if len(table[0]) else (np.zeros(len(keys), bool), np.zeros(len(keys)))

        known, out = find(self.grams[n - 1], codes)
        out = np.where(known, out, 0.0)
        rest = ~known
        if rest.any():
            seen, weight = find(self.rests[n - 1], codes[rest] // self.classes)
            out[rest] = np.where(seen, weight, 0.0) + self._look_up(codes[rest] % self.classes**(n - 1), n - 1)
        return out

    def every_ngram(self) -> np.ndarray:
        """log10 probabilities by n-gram code, spread from the sorted arrays for fast reading."""
        return self._look_up(np.arange(self.classes**self.order), self.order).astype(np.float32)


def _lengthen(own: DataFrame, lower: DataFrame, order: int) -> DataFrame:
    """Probabilities of n-grams from their counts and the probabilities without their first byte."""
    of = own.agg(*(F.count_if(F.col(c) == i).alias(f"{c}{i}") for c in HALVES for i in range(1, 5))).first()
    same_context = Window.partitionBy(F.shiftright("code", 8))

    def probability(half: str) -> Column:
        count, shorter = F.col(half), F.col(f"p_{half}")
        once, twice, more = (F.lit(float(x)) for x in discounts([of[f"{half}{i}"] for i in range(1, 5)])[1:])
        cut = F.when(count == 0, 0.0).when(count == 1, once).when(count == 2, twice).otherwise(more)
        total, rest = F.sum(count).over(same_context), F.sum(cut).over(same_context)
        return F.when(total > 0, (count - cut + rest * shorter) / total).otherwise(shorter).alias(f"p_{half}")

    short = [f"p_short_{c}" for c in HALVES]
    lower = lower.select(F.col("code").alias("shorter"), *(f"p_{c}" for c in COSTS))
    out = own.join(lower, F.col("code") % BYTES**(order - 1) == F.col("shorter")).select("code", "uses", *map(probability, HALVES), *short)
    return out.withColumns({c: F.col(f"p_{half}") for c, half in zip(short, HALVES, strict=True)}) if order <= SHORT_ORDER else out


def ngram_costs(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """code and uses of every n-gram in ``documents`` (text, half), and ``COSTS``: by the counts of each half, that of its last
    byte after all others, and after the last few."""
    levels = {ORDER: scratch.write(documents.select("text", "half").mapInArrow(_count, "code long, first long, second long, uses long")
                                   .groupBy("code").agg(*(F.sum(c).alias(c) for c in (*HALVES, "uses"))), "ngrams")}
    for n in range(ORDER - 1, BASE_ORDER - 1, -1):  # lower orders count the bytes before an n-gram, not its occurrences
        levels[n] = scratch.write(levels[n + 1].groupBy((F.col("code") % BYTES**n).alias("code")).agg(
            *(F.count_if(F.col(c) > 0).alias(c) for c in HALVES), F.sum("uses").alias("uses")), "ngrams")
    table = levels[BASE_ORDER].toArrow().sort_by("code")
    codes, base = table["code"].to_numpy(), {"code": np.arange(BYTES**BASE_ORDER)}
    for c in HALVES:
        count = table[c].to_numpy()
        base[f"p_{c}"] = base[f"p_short_{c}"] = 10.0 ** KneserNey(codes[count > 0], count[count > 0], order=BASE_ORDER).every_ngram().astype(float)
    known = documents.sparkSession.createDataFrame(pa.table(base))
    for n in range(BASE_ORDER + 1, ORDER + 1):
        known = scratch.write(_lengthen(levels[n], known, n), "probabilities")
    return known.select("code", "uses", *(F.round(-COST_UNIT * F.log10(f"p_{c}")).cast("int").alias(c) for c in COSTS))


def split_by_use(costs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The most frequent n-grams, at most ``HEAD_NGRAMS``, and the others if there are any."""
    if costs.count() <= HEAD_NGRAMS:
        return costs, None
    size = F.floor(8 * F.log2("uses"))
    least, total = None, 0
    for r in sorted(costs.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), reverse=True):
        total += r.n
        if total > HEAD_NGRAMS:
            break
        least = r.size
    head = F.lit(False) if least is None else size >= least
    return costs.where(head), costs.where(~head)


def score_documents(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """doc_id, lang, peers, the plain counts, base_failed, ``surprise``: mean -log10 probability of a byte, and ``short_surprise`` after fewer bytes.

    ``peers`` names the texts to compare with: the language, or the script if that is null. Both are null for a text shorter than an n-gram.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text",
                                 F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))
    head, others = split_by_use(ngram_costs(documents, scratch))
    table = head.select("code", *COSTS).toArrow().sort_by("code")
    # the last entry stands for all n-grams that aren't in the array
    shared = documents.sparkSession.sparkContext.broadcast(
        (np.append(table["code"].to_numpy(), BYTES**ORDER), np.stack([np.append(table[c].to_numpy(), 0).astype(np.int32) for c in COSTS])))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, costs = shared.value
        for batch in batches:
            peers, half = _peers(batch), batch.column("half").to_numpy()
            for start, body, offsets in text_slices(batch.column("text")):
                rules, (row, codes) = Rules(body, offsets), text_ngrams(body, offsets)
                n = len(offsets) - 1
                found, which = np.unique(codes, return_inverse=True)
                at = np.searchsorted(known, found)
                at = np.where(known[at] == found, at, len(known) - 1)[which]
                other = 1 - half[start:start + n][row]
                sums = [pa.array(np.bincount(row, costs[of, at], minlength=n).astype(np.int64)) for of in (other, other + 2)]
                rare = at == len(known) - 1
                cut = np.searchsorted(row[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, n) for c in ("doc_id", "lang")), peers.slice(start, n),
                     *(pa.array(getattr(rules, c), pa.int64()) for c in Rules.NAMES), pa.array(rules.failed),
                     batch.column("half").slice(start, n), pa.array(np.bincount(row, minlength=n)), *sums,
                     pa.ListArray.from_arrays(pa.array(cut), pa.array(codes[rare]))],
                    ["doc_id", "lang", "peers", *Rules.NAMES, "base_failed", "half", "n_ngrams", "cost", "short_cost", "rare"])

    columns = ", ".join(f"{c} long" for c in Rules.NAMES)
    scored = documents.mapInArrow(run, f"doc_id long, lang string, peers string, {columns}, base_failed boolean, "
                                       "half long, n_ngrams long, cost long, short_cost long, rare array<long>")
    if others is not None:
        scored = scratch.write(scored.withColumn("place", F.monotonically_increasing_id()), "frequent")
        first = F.col("half") == 0
        more = (scored.select("place", "half", F.explode("rare").alias("code")).join(others, "code").groupBy("place").agg(
            F.sum(F.when(first, F.col("second")).otherwise(F.col("first"))).alias("more"),
            F.sum(F.when(first, F.col("short_second")).otherwise(F.col("short_first"))).alias("short_more")))
        scored = scored.join(more, "place", "left").withColumns(
            {"cost": F.col("cost") + F.coalesce("more", F.lit(0)), "short_cost": F.col("short_cost") + F.coalesce("short_more", F.lit(0))})
    means = (F.when(F.col("n_ngrams") > 0, F.col(of) / F.col("n_ngrams") / COST_UNIT).alias(name)
             for of, name in (("cost", "surprise"), ("short_cost", "short_surprise")))
    return scored.select("doc_id", "lang", "peers", *Rules.NAMES, "base_failed", *means)


def judge_documents(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """``score_documents`` with ``kept``: whether a text passes the plain rules and lies in the band of its peers, if they have one."""
    scored = scratch.write(score_documents(documents, scratch), "scored")
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(q) for c, q in (("short_surprise", "short"), ("surprise", "q"))]
    width = BAND_WIDTH * F.sqrt(F.greatest(LEAST_TEXTS / F.col("n"), F.lit(1.0)))
    below, above = (F.greatest(F.col(q)[i + 1] - F.col(q)[i], F.when(F.col("n") < LEAST_TEXTS, LEAST_SPREAD)) for i, q in enumerate(("short", "q")))
    bands = scratch.write(scored.where("not base_failed").groupBy(F.col("peers").alias("of")).agg(*quartiles, F.count("*").alias("n"))
                          .where(F.col("n") >= FEWEST_TEXTS)
                          .select("of", (F.col("short")[1] - width * below).alias("low"), (F.col("q")[1] + width * above).alias("high")), "bands")
    slack = SHORT_TEXT_SLACK / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = (F.col("short_surprise") >= F.col("low") - slack) & (F.col("surprise") <= F.col("high") + slack)
    return (scored.join(broadcast_if_small(bands), scored["peers"] == bands["of"], "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("of").isNull() | F.coalesce(inside, F.lit(False))))
            .drop("peers", "short_surprise", "of", "low", "high"))


def document_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """The plain counts, surprise and verdict of every document."""
    documents = spark.read.parquet(f"{warehouse}/documents.parquet")
    return judge_documents(documents, Scratch(spark, "quality-rules")).select(
        "doc_id", *Rules.NAMES, "base_failed", "kept", "surprise")
