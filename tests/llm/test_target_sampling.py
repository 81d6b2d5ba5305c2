import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from ballast.llm import target_sampling as sampling


def features(text, longest_run, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + k]) for k in range(1, longest_run + 1) for i in range(len(words) - k + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % buckets for run in runs)


def expected(documents, target, percent, least_words, longest_run, buckets, seed):
    found = [(doc, *features(text, longest_run, buckets)) for doc, text in documents]
    corpus = sum((f for _, _, f in found), Counter())
    wanted = sum((features(text, longest_run, buckets)[1] for text in target), Counter())
    s, t = corpus.total() + buckets, wanted.total() + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    rows = []
    for doc, n_words, f in found:
        weight, noise = sum(gain[b] * n for b, n in f.items()), None
        if doc is not None:
            h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
            noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc, f.total(), weight, None if noise is None else weight + noise, n_words))
    enough = sorted((-r[3], r[0]) for r in rows if r[0] is not None and r[4] >= least_words)
    rank = {doc: i for i, (_, doc) in enumerate(enough[:len(enough) * percent // 100], 1)}
    return sorted(((*r[:4], rank.get(r[0])) for r in rows), key=str)


def test_same_draw_as_in_plain_python(spark, scratch, invented_documents, monkeypatch):
    monkeypatch.setattr(sampling, "PIECE", 100)
    documents = [*invented_documents, (None, "one two three four five"), (10**6, "Éa É ſ\x00b_c9")]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(4).selectExpr("*", "1 as features", "2 as rank")
    target = [text for _, text in invented_documents[::9]]
    items = spark.createDataFrame([(text,) for text in target], "text string")
    for longest_run in (1, 3):
        got = sampling.sample_towards(df, items, scratch, 30, 4, longest_run, 500, 7)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect()), key=str) == expected(documents, target, 30, 4, longest_run, 500, 7)


def test_draws_texts_like_the_target_and_takes_empty_tables(spark, scratch):
    documents = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.repeat(F.lit("red green "), 12))
                                        .otherwise(F.repeat(F.lit("salt pepper "), 12)).alias("text"))
    target = spark.createDataFrame([("green and red",)], "text string")
    drawn = sampling.sample_towards(documents, target, scratch).where("rank is not null")
    assert drawn.count() == 40 and drawn.where("doc_id % 4 = 0").count() == 40
    assert sorted(r["rank"] for r in drawn.collect()) == list(range(1, 41))
    assert sampling.sample_towards(documents.where("false"), target, scratch).count() == 0
    assert sampling.sample_towards(documents, target.where("false"), scratch).where("rank is not null").count() == 40
