import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ballast.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def expected(documents, items, most):
    held = [(doc, terms(text)) for doc, text in documents]
    held = [(doc, found) for doc, found in held if found]
    all_terms, df = sum(sum(f.values()) for _, f in held), Counter(t for _, f in held for t in f)
    weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in set(items):
        scores = []
        for doc, found in held:
            m = 75 + (25 * sum(found.values()) * len(held)) // all_terms
            score = sum(n * weight[t] * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t, n in terms(text).items() if t in found)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_same_ranking_as_scoring_every_document(spark, scratch, invented_documents):
    documents = [*invented_documents, (None, "one two words"), (10**6, "é9-É9 one"), (10**6 + 1, "é9 é9 É9 ONE")]
    long_item = " ".join(text or "" for _, text in invented_documents[:12])
    items = [(1, invented_documents[20][1]), (2, long_item), (2, long_item), (3, None), (4, "nowhere-to-be-found"),
             (5, "One one É9 words"), (None, "a b c d e x")]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3).selectExpr("*", "1 as score", "'x' as terms")
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = search.search(df, queries, scratch, 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (r[0] is None, *(x or 0 for x in r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(documents, [i for i in items if i[0]], 7) + [
        r for r in expected(documents, [items[-1]], 7)], key=key)
    assert search.search(df.where("false"), queries, scratch).count() == 0
    assert search.search(df, queries.where("false"), scratch).count() == 0


def test_blocks_of_items_give_the_same_result(spark, scratch, invented_documents, monkeypatch):
    df = spark.createDataFrame(invented_documents, "doc_id long, text string")
    items = spark.createDataFrame([(i, text) for i, text in invented_documents if text], "item_id long, text string")
    whole = sorted(search.search(df, items, scratch, 3).collect())
    monkeypatch.setattr(search, "BLOCK_BYTES", 7000)
    assert sorted(search.search(df, items, scratch, 3).collect()) == whole


def test_bounds_hold_and_groups_of_low_bounds_are_skipped():
    rng = np.random.default_rng(1)
    lists = [np.sort(rng.choice(100, rng.integers(1, 60), replace=False)) for _ in range(3000)]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    flat = np.concatenate(lists)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(3000)), pa.array(rng.integers(60, 500, 3000)), search._lists(flat, ends),
         search._lists(rng.integers(1, 5, len(flat)), ends)], ["doc_id", "length", "terms", "counts"])
    held, wanted = search.Held(batch, 3000, 800_000), np.arange(0, 100, 1)
    weights = rng.integers(0, 3000, 100) // (1 + np.arange(100) ** 2)
    rows, group, bound = search.mask_groups(held, wanted, weights)
    scores = held.scores(rows, weights)
    assert (bound[group] >= scores).all()
    scored, whole = [], search.Held.scores
    best = search.Best(20)
    held.scores = lambda rows, w: scored.append(len(rows)) or whole(held, rows, w)
    search.search_held(held, wanted, weights, np.zeros(100, np.int64), best)
    assert best.doc.tolist() == rows[np.lexsort((rows, -scores))[:20]].tolist() and sum(scored) < len(rows)
