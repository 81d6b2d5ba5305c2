import random

import numpy as np

from ballast.llm import quality_classifier as classifier


def test_estimates_accuracies_of_labellers_from_votes_alone():
    rng = np.random.default_rng(3)
    truth, right = rng.random(30_000) < 0.7, np.array([0.95, 0.9, 0.8, 0.7, 0.65])
    votes = np.where(rng.random((len(truth), 5)) < right, truth[:, None], ~truth[:, None]) * 2
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    labels = classifier.WeakLabels(patterns, counts, most_wrong=1)
    assert np.allclose(labels.says[:5, 1, classifier.GOOD], right, atol=0.03)
    assert abs(labels.share[1] - 0.7) < 0.03


def test_separates_noise_from_prose(spark):
    rng = random.Random(6)
    prose = lambda n: ". ".join(" ".join("".join(rng.choices(["ba", "ri", "no", "te", "lu"], k=rng.randint(2, 3))) for _ in range(9)).capitalize()
                                for _ in range(n)) + "."
    rows = [(i, prose(15)) for i in range(120)]
    noise = [lambda: " ".join(f"{w}%%%" for w in prose(12).split()), lambda: prose(12).upper() + "!!", lambda: "again and again " * 60]
    rows += [(200 + i, noise[i % 3]()) for i in range(30)] + [(900, None), (901, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in classifier.classify(df, classifier.train_scorer(df, classifier.learn_labels(df))).collect()}
    assert len(got) == len(rows)
    assert [i for i in range(120) if not got[i].kept] == []
    assert [(i, got[i].quality) for i in got if i >= 200 and got[i].kept] == []
    assert got[900].quality == got[901].quality == 0
    none = df.where("false")
    assert classifier.classify(none, classifier.train_scorer(none, classifier.learn_labels(none))).count() == 0
