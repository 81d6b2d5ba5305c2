"""Removal of personal data, and of the words that give it away.

Protected entities are e-mail and IP addresses, card and phone numbers, and keys or
tokens. Every one is found and replaced. What stands beside them can still reveal
them: a name that the corpus shows mostly next to one address says whose address
was removed. The information that a term gives about an entity is measured over
all documents:

    known entity:  IC(e) = -log2 P(e)
    told by term:  PMI(e, t) = log2 (P(e, t) / (P(e) P(t)))
    still unknown: IC(e) - PMI(e, t) = -log2 P(e | t)

In documents with the entity, a term that leaves at most ``REMOVE_BITS`` unknown is
removed, and one that leaves at most ``SHORTEN_BITS`` is generalised to its initial.
P(e | t) is the share of the term's documents in which the entity stands within ``NEAR``
words of it. Copies of one text prove nothing, so a term must stand beside the entity in
documents with ``LEAST_CONTEXTS`` different surroundings of it.

Everything runs as Spark SQL expressions. Null texts are empty. Rows with the same ``doc_id``
and text get the same result; otherwise each row is a document of its own, with or without a ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.llm.storage import Scratch, broadcast_if_small

REMOVE_BITS = 1.0
SHORTEN_BITS = 3.0
NEAR = 8
LEAST_CONTEXTS = 2

# A match can begin inside a run of its own characters only where the last match ended. Without
# this condition, every place of a very long run would be tried.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{32,}+",
}
NEEDS = {"email": "@", "phone": "+"}
WORD = r"[\p{L}\p{M}]{3,}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SPANS = "array<struct<start:int,end:int,value:string>>"
TERMS = "array<struct<term:string,removed:boolean>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def running_totals(numbers: Column, block: int = 128) -> Column:
    """Sums of an array up to each element. Blocks are summed first, so that long arrays take time in proportion."""
    number_of = lambda i: (i / block).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), number_of(F.size(numbers))), lambda b: _total(F.slice(numbers, b * block + 1, block)))
    before = lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, F.lit(1), b)))
    return _with(_with(blocks, before), lambda starts: F.transform(numbers, lambda _, i: (
        starts[number_of(i)] + _total(F.slice(numbers, number_of(i) * block + 1, i % block + 1)))))


def _parts(text: Column, pattern: Column) -> Column:
    """The matches of a pattern, and the texts before, between and after them."""
    return F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))


def find_spans(text: Column, pattern: Column) -> Column:
    """All matches with their positions in characters, the end being exclusive."""
    def positions(parts: Column) -> Column:
        values, gaps = parts["values"], F.slice(parts["gaps"], F.lit(1), F.size(parts["values"]))
        ends = _with(F.zip_with(values, gaps, lambda v, g: F.length(v) + F.length(g)), lambda sizes: running_totals(sizes))
        return F.zip_with(values, ends, lambda v, end: F.struct(
            (end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    return _with(_parts(text, pattern), lambda parts: F.when(F.size(parts["values"]) > 0, positions(parts)).otherwise(
        F.array().cast(SPANS)))


def passes_luhn(digits: Column) -> Column:
    """Whether the last of the digits is the right check digit."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (i % 2 + 1)
        return F.when(n > 9, n - 9).otherwise(n)

    return _total(F.transform(F.split(F.reverse(digits), ""), value)) % 10 == 0


def is_entity(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one of its entities."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _where_possible(kind: str, text: Column, found: Column, otherwise: Column) -> Column:
    """``found`` only for texts that can hold the kind, since most can't."""
    return F.when(text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]"), found).otherwise(otherwise)


def find_entities(text: Column) -> Column:
    """A struct with the spans of each kind of protected entity."""
    of = lambda kind: F.filter(find_spans(text, F.lit(PATTERNS[kind])), lambda span: is_entity(kind, span["value"]))
    return F.struct(*(_where_possible(k, text, of(k), F.array().cast(SPANS)).alias(k) for k in PATTERNS))


def _words(text: Column) -> Column:
    """Words of a text that aren't part of an entity."""
    either = "|".join([*PATTERNS.values(), WORD])
    return F.filter(F.regexp_extract_all(text, F.lit(either), F.lit(0)), lambda word: word.rlike(r"^[\p{L}\p{M}]+$"))


def _surroundings(kind: str, text: Column) -> Column:
    """Every entity of a kind with the words near it."""
    def near(parts: Column) -> Column:
        before = lambda i: _with(_words(parts["gaps"][i]), lambda w: F.slice(w, F.greatest(F.size(w) - NEAR + 1, F.lit(1)), NEAR))
        after = lambda i: F.slice(_words(parts["gaps"][i + 1]), 1, NEAR)
        every = F.transform(parts["values"], lambda value, i: F.struct(
            F.concat(F.lit(f"{kind}:"), value).alias("entity"), is_entity(kind, value).alias("valid"),
            F.array_sort(F.array_distinct(F.concat(before(i), after(i)))).alias("terms")))
        return F.filter(every, lambda e: e["valid"])

    empty = F.array().cast("array<struct<entity:string,valid:boolean,terms:array<string>>>")
    return _where_possible(kind, text, _with(_parts(text, F.lit(PATTERNS[kind])), near), empty)


def revealing_terms(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """(row_key, terms): what to remove or shorten in each document, for those that have such terms.

    ``documents`` has row_key and text.
    """
    near = F.array_sort(F.array_distinct(F.flatten(F.collect_list("e.terms"))))
    entities = scratch.write(
        documents.select("row_key", F.explode(F.concat(*(_surroundings(k, F.col("text")) for k in PATTERNS))).alias("e"))
        .groupBy("row_key", F.col("e.entity").alias("entity")).agg(near.alias("terms")), "entities")
    beside = (entities.select("row_key", "entity", F.xxhash64("terms").alias("context"), F.explode("terms").alias("term"))
              .groupBy("entity", "term").agg(F.count_distinct("row_key").alias("together"), F.count_distinct("context").alias("contexts")))
    beside = scratch.write(beside.where(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts"), "beside")
    terms = broadcast_if_small(scratch.write(beside.select("term").distinct(), "terms"))
    held = (documents.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("term"))
            .join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("held_by")))
    unknown_bits = -F.log2(F.col("together") / F.col("held_by"))
    telling = scratch.write(beside.join(held, "term").where(unknown_bits <= SHORTEN_BITS)
                            .select("entity", "term", (unknown_bits <= REMOVE_BITS).alias("removed")), "telling")
    return scratch.write(
        entities.select("row_key", "entity").join(telling, "entity")
        .groupBy("row_key", "term").agg(F.max("removed").alias("removed"))
        .groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("term", "removed"))).cast(TERMS).alias("terms")), "revealing")


def _replaced(text: Column, pattern: Column, replacement: Callable[[Column], Column]) -> Column:
    """``text`` with every match replaced."""
    return _with(_parts(text, pattern), lambda parts: F.concat(F.array_join(F.zip_with(
        F.slice(parts["gaps"], F.lit(1), F.size(parts["values"])), parts["values"],
        lambda gap, value: F.concat(gap, replacement(value))), ""), F.element_at(parts["gaps"], -1)))


def _marker(kind: str) -> Callable[[Column], Column]:
    """Puts the name of a kind in the place of its entities."""
    def marked(text: Column) -> Column:
        named = _replaced(text, F.lit(PATTERNS[kind]), lambda value: F.when(is_entity(kind, value), f"[{kind}]").otherwise(value))
        return _where_possible(kind, text, named, text)
    return marked


def _any_of(terms: Column, passed_over: str) -> Column:
    """A pattern for whole words out of ``terms``. What ``passed_over`` matches is matched too, to keep terms in it out."""
    return F.concat(F.lit(rf"{passed_over}|(?<![\p{{L}}\p{{M}}])(?:"), F.array_join(terms["term"], "|"), F.lit(r")(?![\p{L}\p{M}])"))


def sanitise(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """``documents`` with ``text`` sanitised, and two last columns for what was found in the text as it came.

    ``entities`` has the spans of each kind, and ``term_spans`` those of revealing terms. Entities become
    their kind in square brackets. Columns named entities, term_spans, row_key or terms are dropped.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    kept = documents.drop("entities", "term_spans", "row_key", "terms")
    keyed = kept.withColumn("text", whole).withColumn("row_key", F.xxhash64("doc_id", "text"))
    terms = broadcast_if_small(revealing_terms(keyed.select("row_key", "text"), scratch))
    joined = keyed.join(terms, "row_key", "left")
    text, terms = F.col("text"), F.col("terms")
    in_terms = lambda value: F.array_contains(terms["term"], value)
    clean = text
    for kind in PATTERNS:
        clean = _with(clean, _marker(kind))
    removed = lambda v: F.exists(terms, lambda t: (t["term"] == v) & t["removed"])
    shortened = _replaced(clean, _any_of(terms, r"\[[a-z]++\]"), lambda v: (
        F.when(~in_terms(v), v).when(removed(v), "").otherwise(F.concat(F.substring(v, 1, 1), F.lit(".")))))
    told = F.filter(find_spans(text, _any_of(terms, "|".join(PATTERNS.values()))), lambda span: in_terms(span["value"]))
    return joined.select(
        *(F.when(terms.isNull(), clean).otherwise(shortened).alias("text") if c == "text" else F.col(c) for c in kept.columns),
        _with(text, find_entities).alias("entities"), F.when(terms.isNull(), F.array().cast(SPANS)).otherwise(told).alias("term_spans"))


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def personal_data_spans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Where the documents of a warehouse hold personal data, and words that reveal it.

    Spans are written kind:start:end. The digest covers addresses and numbers; ``spans`` adds secrets and terms.
    """
    documents = spark.read.parquet(f"{warehouse}/documents.parquet").select("doc_id", "text")
    found, base = sanitise(documents, Scratch(spark, "disclosure")), ("email", "ip", "card", "phone")
    lists = {kind: _listed(kind, F.col("entities")[kind]) for kind in PATTERNS}
    return found.select(
        "doc_id", *(F.size(F.col("entities")[kind]).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(F.array_join(F.concat(*(lists[kind] for kind in base)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*lists.values(), _listed("term", F.col("term_spans"))), ",").alias("spans"))
