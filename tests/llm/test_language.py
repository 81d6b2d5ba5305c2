import random

import numpy as np

from ballast.llm import language

SYLLABLES = {"aa": ["tha", "wo", "ing", "er"], "bb": ["ção", "lh", "os", "ei"], "cc": ["sch", "ung", "ü", "ein"]}


def invented(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_and_odd_ones(spark, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 80)
    rng = random.Random(2)
    rows = [(i, invented(rng, lang, rng.randint(4, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=240))]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 .. 3\n", "bb"), (903, "日本", None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    network = language.train_network(df.where("doc_id % 4 != 0"), 60)
    assert network.languages == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in language.predict_languages(df, network).collect()}
    assert len(got) == len(rows) + len(odd)
    held_out = [got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in network.languages


def test_without_labels_every_text_is_unknown(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.train_network(df) is None
    assert [tuple(r) for r in language.predict_languages(df, None).collect()] == [(1, "und", 0.0)]
    assert language.predict_languages(df.where("false"), None).count() == 0


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    reader = language.Reader(rng, 3)
    text, wanted = rng.integers(0, 5, (6, 4)).astype(np.uint8), rng.normal(size=(6, 4, 3)).astype(np.float32)
    keep = []
    reader.read(text, keep)
    for table, slope in zip((reader.of_byte, reader.of_state), reader.learn(text, keep, wanted), strict=True):
        for at in [(0, 0), (1, 4), (2, 8)]:
            values = []
            for step in (0.01, -0.01):
                table[at] += step
                values.append(float((reader.read(text) * wanted).sum()))
                table[at] -= step
            assert abs((values[0] - values[1]) / 0.02 - slope[at]) < 0.02
