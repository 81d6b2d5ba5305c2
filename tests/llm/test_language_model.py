import math
import random
from collections import Counter

import numpy as np
import pytest

from ballast.llm import language_model as model


@pytest.fixture
def texts():
    """Invented texts in two "languages", whose words never mix."""
    rng = random.Random(8)
    kinds = [["ka", "lo", "mi"], ["ster", "wund", "ach"]]
    word = lambda kind: "".join(rng.choices(kind, k=rng.randint(1, 4)))
    rows = [(i, " ".join(word(kinds[i % 2]).title() for _ in range(rng.randint(5, 60)))) for i in range(300)]
    return rows + [(900, None), (901, ""), (902, "unseen Unseen words")]


@pytest.mark.parametrize("head", [model.HEAD_WORDS, 40])
def test_base_score_by_plain_counts_and_gain_on_held_out_texts(spark, scratch, texts, monkeypatch, head):
    monkeypatch.setattr(model, "HEAD_WORDS", head)
    tokens = {i: [w.lower() for w in (t or "").split()] + [None] for i, t in texts}
    counts = Counter(w for i in tokens if i % 7 and i < 900 for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in model.score_texts(df, df.where("doc_id % 7 != 0 and doc_id < 900"), scratch).collect()}
    assert len(got) == len(texts)
    for i, own in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    held_out = [got[i] for i in range(0, 300, 7)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.1 * sum(r.n_tokens for r in held_out)


def test_class_probabilities_sum_to_one():
    own = model.EntropyModel(np.zeros(model.BUCKETS + 1, int), np.zeros(model.CLASSES))
    own.weights[:] = np.random.default_rng(1).normal(size=own.weights.shape)
    rows = np.random.default_rng(2).integers(0, model.FEATURES, (4, 50))
    assert np.allclose(np.exp(own.log_probabilities(rows)).sum(1), 1, atol=1e-5)


def test_context_tells_words_of_one_class_apart(spark, scratch):
    rng = random.Random(3)
    follows = {"aaa": "kasten", "bbb": "moosten"}  # equal endings, so one class
    texts = [(i, " ".join(f"{w} {follows[w]}" for w in rng.choices(["aaa", "bbb"], k=20))) for i in range(200)]
    odd = [(900, "aaa kasten bbb moosten " * 5), (901, "aaa moosten bbb kasten " * 5)]
    df = spark.createDataFrame(texts + odd, "doc_id long, text string")
    got = {r.doc_id: r.score for r in model.score_texts(df, df.where("doc_id < 900"), scratch).collect()}
    assert got[900] > got[901] + 1


def test_rows_of_weights_follow_the_vocabulary():
    assert [model.feature_rows(n) for n in (0, 400_000, 1_000_000, 10**9)] == [1 << 13, 1 << 15, 1 << 16, model.MOST_FEATURES]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, row int, word int")
    some = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert model.score_texts(none, none, scratch).collect() == []
    assert [r.n_known for r in model.score_texts(some, none, scratch).collect()] == [0]
