import numpy as np
import pytest

from ballast.llm import similar_documents as similar


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(documents):
    sets = {d: shingles(t) for d, t in documents}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("block", [similar.BLOCK_SETS, 4])
def test_groups_equal_those_of_all_pairs(spark, scratch, invented_documents, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_SETS", block)
    df = spark.createDataFrame(invented_documents, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(df, scratch).collect()}
    assert got == expected(invented_documents)
    assert len({g for _, g in got.values()}) < len(got) - 10


def test_tree_bound_never_loses_a_similar_pair():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 2**63, 150, dtype=np.uint64))
    sets = [np.unique(np.r_[rng.choice(base, 140, replace=False), rng.integers(0, 2**63, rng.integers(1, 25), dtype=np.uint64)])
            for _ in range(80)] + [np.unique(rng.integers(0, 2**63, 120, dtype=np.uint64)) for _ in range(40)]
    label = similar.link_block(sets, np.zeros(len(sets), int))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                group = [group[j] if g == group[i] else g for g in group]
    assert len(set(zip(label, group, strict=True))) == len(set(label)) == len(set(group))


def test_empty_table_and_clashing_columns(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string, shingles long, keys string")
    assert similar.similar_groups(df, scratch).collect() == []
