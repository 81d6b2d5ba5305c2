import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ballast.llm import quality_rules as rules


def expected(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def invented(rng, n):
    return " ".join("".join(rng.choices(["ba", "ri", "no", "te", "lu", "é"], k=rng.randint(1, 4))) for _ in range(n))


def test_counts_equal_plain_ones_and_verdicts_reject_only_odd_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(rules, "LEAST_TEXTS", 50)
    rng = random.Random(4)
    texts = [f"{invented(rng, 40)}.\n{invented(rng, 30)}." for _ in range(150)]
    odd = [None, "", " \n\n ", "short text", "same words here again today " * 9, f"line\nline\n \n \n{invented(rng, 30)}",
           " ".join(f"{w}***" for w in invented(rng, 60).split()), invented(rng, 60).upper()]
    rows = [(i, t, "xx" if i % 3 else None) for i, t in enumerate(texts + odd)]
    got = {r.doc_id: r for r in rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), scratch).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = expected(text)
        assert tuple(got[i][c] for c in rules.Rules.NAMES) == want
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert all(got[i].kept for i in range(len(texts)))
    assert [got[i].kept for i in range(len(texts), len(rows))] == [False] * 5 + [True] + [False] * 2


def test_few_texts_in_another_script_are_kept_and_their_odd_ones_rejected(spark, scratch):
    rng = random.Random(6)
    cyrillic = str.maketrans("barinotelué", "баринотелуэ")
    clean = lambda: f"{invented(rng, 40)}.\n{invented(rng, 30)}."
    rows = [(clean(), "xx") for _ in range(1500)]
    few = [(clean().translate(cyrillic), lang) for lang, n in (("yy", 150), (None, 150), ("zz", 3)) for _ in range(n)]
    few += [(clean(), None) for _ in range(150)]
    # made up for the test: deliberately spoilt by symbols
    odd = [(" ".join(f"{w}***" for w in clean().translate(cyrillic).split()), lang) for lang in ("yy", None)]
    rows = [(i, *r) for i, r in enumerate(rows + few + odd)]
    got = {r.doc_id: r.kept for r in rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), scratch).collect()}
    assert all(got[i] for i in range(len(rows) - len(odd)))
    assert not any(got[i] for i in range(len(rows) - len(odd), len(rows)))


def test_each_letter_counts_in_any_script(spark, scratch):
    rng = random.Random(8)
    cyrillic, other = (str.maketrans("barinotelué", letters) for letters in ("баринотелуэ", "СИшРХЦъЭУыѕ"))
    rows = [(i, f"{invented(rng, 40)}.\n{invented(rng, 30)}.".translate(cyrillic), "xx") for i in range(300)]
    # made up for the test: the same syllables in other letters, as after a wrong decoding
    rows.append((300, f"{invented(rng, 40)}.\n{invented(rng, 30)}.".translate(other), "xx"))
    got = {r.doc_id: r.kept for r in rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), scratch).collect()}
    assert [i for i in got if not got[i]] == [300]


def test_costs_equal_a_model_made_in_one_piece_also_without_frequent_ngrams(spark, scratch, monkeypatch):
    rng = random.Random(9)
    rows = [(i % 50, f"{invented(rng, 30)}. É{i}", "xx") for i in range(60)] + [(None, "#ba " * 3, None), (7, None, None), (8, "ba", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    halves = documents.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))
    found = [Counter(), Counter()]
    for r in halves.where("text like '%É%'").collect():
        data = r.text.encode()
        found[r.half].update(int.from_bytes(data[i:i + rules.ORDER]) for i in range(len(data) - rules.ORDER + 1))
    costs = rules.ngram_costs(halves, scratch).toPandas().sort_values("code")
    assert set(costs["code"]) >= set(found[0] + found[1])
    for counts, column in zip(found, rules.HALVES, strict=True):
        codes = np.array(sorted(counts))
        model = rules.KneserNey(codes, np.array([counts[c] for c in codes]), order=rules.ORDER)
        want = -rules.COST_UNIT * model._look_up(costs["code"].to_numpy(), rules.ORDER)
        assert np.abs(costs[column] - want).max() <= 2

    def scores():
        return Counter(tuple(r) for r in rules.score_documents(documents, scratch).collect())

    whole = scores()
    assert sum(whole.values()) == len(rows)
    for most in (500, 0):
        monkeypatch.setattr(rules, "HEAD_NGRAMS", most)
        assert scores() == whole


def test_script_of_most_letters():
    texts = ["plain", "Привет, abc", "καλημέρα", "123 !", "", None, "नमस्ते"]
    assert [rules.text_script(t) for t in texts] == ["LATIN", "CYRILLIC", "GREEK", "LATIN", "LATIN", "LATIN", "DEVANAGARI"]


def test_probabilities_after_any_context_sum_to_one():
    rng = random.Random(1)
    text = rng.choices(range(4), [8, 4, 2, 1], k=3000)
    found = Counter(text[i] * 64 + text[i + 1] * 16 + text[i + 2] * 4 + text[i + 3] for i in range(len(text) - 3))
    codes = np.array(sorted(found))
    model = rules.KneserNey(codes, np.array([found[c] for c in codes]), classes=4)
    each = 10.0 ** model.every_ngram().astype(float).reshape(-1, 4)
    assert np.allclose(each.sum(1), 1, atol=1e-5) and (np.diff(each.mean(0)) < 0).all()


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, kept int, surprise int")
    assert rules.judge_documents(df, scratch).collect() == []
