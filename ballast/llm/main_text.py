"""The main text of web pages, by a conditional random field over their blocks.

A page is cut into its leaf blocks: runs of text between block-level tags.
Each block is described by hashed features: the names and classes of the tags
around it, and its length, punctuation and links. A linear-chain conditional
random field labels the blocks of a page together as main text or not; Viterbi
decoding finds the best labels, and the main blocks are joined by line ends.

The field is trained on labelled pages: rows with a page's html and its main
text. ``pages_labelled_by_markup`` derives them from pages whose own tags
say which part is the article.

In a block, character references are decoded and white space becomes one
space. Scripts, styles, comments and titles are never text. Null and
empty pages, and pages without a main block, have the empty text.
"""

from __future__ import annotations

import html
import re
import warnings
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes delimit a value only after an equals sign. A tag that never ends takes the rest of the page, so no place
# is looked at again and again.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|title|textarea|select|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)|[^=>])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]+)", re.IGNORECASE)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_SIBLING = frozenset("p li dt dd tr td th option".split())

#: Words in tag names, classes and ids of page parts that aren't the article.
SIDE_PARTS = re.compile(
    r"\b(?:nav|menu|header|footer|aside|sidebar|form|ads?|advert\w*|banner|cookies?|notice|promo|related|share|social|"
    r"comments?|newsletter|breadcrumbs?)\b")
FEATURES = 1 << 13
SAMPLE_PAGES = 400


class Around:
    """An open tag and what is known of all tags around it. Blocks share it, however deep they lie."""

    __slots__ = ("article", "label", "name", "names", "side")

    def __init__(self, name: str, label: str, outer: Around | None):
        self.name, self.label = name, label
        names = frozenset(label.split())
        self.names = names if outer is None else outer.names if names <= outer.names else outer.names | names
        self.article = name in ("article", "main") or (outer is not None and outer.article)
        self.side = bool(SIDE_PARTS.search(label)) or (outer is not None and outer.side)


class Block:
    """One leaf block: its text, how much of it is linked, and the innermost tag around it."""

    __slots__ = ("around", "linked", "text")

    def __init__(self, text: str, linked: int, around: Around | None):
        self.text, self.linked, self.around = text, linked, around


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[Around] = []
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, linked, open_tags[-1] if open_tags else None))
            parts.clear()
        linked = 0

    for tag in TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            if any(outer.name == "a" for outer in open_tags[-3:]):
                linked += tag.start() - at
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if name in BLOCK_TAGS:
            close()
        if not name or name in VOID_TAGS:
            continue
        if open_names[name] and (tag["end"] or name in CLOSED_BY_SIBLING):
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i].name == name:
                    open_names.subtract(outer.name for outer in open_tags[i:])
                    del open_tags[i:]
                    break
                if not tag["end"] and open_tags[i].name in BLOCK_TAGS:
                    break
        if not tag["end"]:
            named = NAMES.findall(tag["attributes"]) if "=" in tag["attributes"] else ()
            open_tags.append(Around(name, " ".join([name, *named]).lower(), open_tags[-1] if open_tags else None))
            open_names[name] += 1
    parts.append(page[at:])
    close()
    return blocks


@lru_cache(1 << 16)
def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def block_features(blocks: list[Block]) -> list[list[int]]:
    """Hashed features of each block of a page."""
    out = []
    for i, block in enumerate(blocks):
        text, size = block.text, len(block.text)
        marks = sum(map(text.count, ".,;:!?"))
        names = block.around.names if block.around else ()
        out.append([_slot(f) for f in (
            "any", *(f"in {w}" for w in names), f"own {block.around.label if block.around else ''}",
            f"size {size.bit_length()}", f"marks {marks.bit_length()}", f"links {4 * block.linked // max(size, 1)}",
            f"ends {text[-1] if text[-1] in '.,;:!?' else ''}", f"copyright {'©' in text}",
            f"first {i == 0}", f"last {i == len(blocks) - 1}")])
    return out


class BlockField:
    """A linear-chain conditional random field with two labels, 1 for main text."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 2))
        self.steps = np.zeros((2, 2))

    def train(self, pages: list[tuple[list[list[int]], list[int]]], rounds: int = 60, rate: float = 0.5) -> BlockField:
        """Follow the gradient of the labels' log probability; ``pages`` has features and labels of each page."""
        pages = sorted((p for p in pages if p[0]), key=lambda p: -len(p[0]))
        if not pages:
            return self
        size = np.array([len(f) for f, _ in pages])
        place = np.concatenate([i * size[0] + np.arange(n) for i, n in enumerate(size)])
        flat = np.array([s for features, _ in pages for own in features for s in own])
        owner = np.repeat(np.arange(len(place)), [len(own) for features, _ in pages for own in features])
        truth = np.concatenate([labels for _, labels in pages]).astype(int)
        inside = np.arange(size[0]) < size[:, None]
        squares, step_squares = np.full_like(self.weights, 1e-6), np.full((2, 2), 1e-6)
        wanted_steps = np.zeros((2, 2))
        starts = np.cumsum(size) - size
        follows = np.setdiff1d(np.arange(len(truth)), starts)
        np.add.at(wanted_steps, (truth[follows - 1], truth[follows]), 1)
        for _ in range(rounds):
            own = np.stack([np.bincount(owner, self.weights[flat, k], len(place)) for k in (0, 1)], 1)
            score = np.zeros((len(pages) * size[0], 2))
            score[place] = own
            score = score.reshape(len(pages), size[0], 2)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, size[0]):
                ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.steps, 1)
            for t in range(size[0] - 2, -1, -1):
                later = np.logaddexp.reduce(self.steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(inside[:, t + 1, None], later, 0)
            whole = np.logaddexp.reduce(ahead[np.arange(len(pages)), size - 1], 1)
            chance = np.exp(ahead + behind - whole[:, None, None]).reshape(-1, 2)[place]
            pairs = np.exp(ahead[:, :-1, :, None] + self.steps + (score + behind)[:, 1:, None, :] - whole[:, None, None, None])
            miss = np.eye(2)[truth] - chance
            slope = np.stack([np.bincount(flat, miss[owner, k], FEATURES) for k in (0, 1)], 1) - 0.1 * self.weights
            step_slope = wanted_steps - pairs[inside[:, 1:]].sum(0) - 0.1 * self.steps
            squares += slope**2
            step_squares += step_slope**2
            self.weights += rate * slope / np.sqrt(squares)
            self.steps += rate * step_slope / np.sqrt(step_squares)
        return self

    def decode(self, features: list[list[int]]) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        side = main = 0.0
        back = []
        for own in features:
            a, b = self.weights[own].sum(0).tolist()
            from0, from1 = side + stay0 < main + to0, side + to1 < main + stay1
            side, main = a + (main + to0 if from0 else side + stay0), b + (main + stay1 if from1 else side + to1)
            back.append((int(from0), int(from1)))
        labels, label = [], int(main > side)
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return labels[::-1]


def text_by_markup(page: str | None) -> str | None:
    """The text that a page's own tags mark as its article; None if they mark none."""
    blocks = page_blocks(page)
    marked = [b for b in blocks if b.around and b.around.article]
    return "\n".join(b.text for b in marked if not b.around.side) if marked else None


def text_outside_side_parts(page: str | None) -> str | None:
    """The text of a page without navigation, advertisements and the like; None if nothing is left."""
    return "\n".join(b.text for b in page_blocks(page) if not (b.around and b.around.side)) or None


def pages_labelled_by_markup(pages: DataFrame, most: int = SAMPLE_PAGES) -> DataFrame:
    """(html, main_text) of at most ``most`` pages whose tags mark an article, chosen by a hash of the page.

    If no page has such a tag, a warning says so, and the text outside side parts counts as main text.
    """
    pages = pages.where("html is not null").select("html", F.xxhash64("html").alias("order"))

    def last(of: DataFrame) -> int | None:
        return of.select("order").distinct().orderBy("order").limit(most).agg(F.max("order")).first()[0]

    marked, label = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s/>]")), text_by_markup
    end = last(marked)
    if end is None and (end := last(pages)) is not None:
        warnings.warn("no page marks its article; the text outside side parts is learned instead", stacklevel=2)
        marked, label = pages, text_outside_side_parts
    chosen = marked.where(F.col("order") <= F.lit(end)).dropDuplicates(["order"])  # copies count once
    return chosen.select("html", F.udf(label, "string")("html").alias("main_text")).where("main_text is not null")


def train_field(labelled: DataFrame) -> BlockField:
    """Train on labelled pages (html, main_text); a block is main text if it is a line of that."""
    examples = []
    for page, text in labelled.collect():
        blocks, lines = page_blocks(page), set(text.split("\n"))
        examples.append((block_features(blocks), [int(b.text in lines) for b in blocks]))
    return BlockField().train(examples)


def extract_main_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """(page_id, url, text) of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                blocks = page_blocks(page.as_py())
                labels = shared.value.decode(block_features(blocks))
                texts.append("\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{warehouse}/pages.parquet")
    texts = extract_main_text(pages, train_field(pages_labelled_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
