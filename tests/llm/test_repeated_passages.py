from collections import defaultdict

from ballast.llm import repeated_passages as passages


def expected(documents, size):
    first = {}
    for doc, text in sorted(documents):
        words = (text or "").split()
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), doc)
    out = {}
    for doc, text in documents:
        words = (text or "").split()
        gone = {i + j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < doc for j in range(size)}
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_same_words_removed_as_by_comparing_all_windows(spark, scratch, invented_documents):
    df = spark.createDataFrame(invented_documents, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeated_passages(df, scratch).collect()}
    assert got == expected(invented_documents, passages.WINDOW)
    assert sum(r[1] for r in got.values()) > 500


def test_factors_cover_shared_runs_and_name_their_first_document(spark, scratch):
    a, b = " ".join(f"a{i}" for i in range(20)), " ".join(f"b{i}" for i in range(20))
    df = spark.createDataFrame([(1, a), (2, b), (3, f"x {a} {b} y"), (None, a), (3, f"x {a} {b} y")], "doc_id long, text string")
    factors = defaultdict(set)
    for r in passages.repeated_factors(df, scratch).collect():
        factors[r.doc_id].add((r.begin, r.end, r.source))
    assert factors == {3: {(1, 21, 1), (21, 41, 2)}}


def test_empty_table_and_extra_columns(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string, window long, anchor long, cuts string")
    assert passages.remove_repeated_passages(df, scratch).collect() == []


def test_texts_with_one_id_are_judged_each_by_its_own_words(spark, scratch):
    shared, other = " ".join(f"s{i}" for i in range(15)), " ".join(f"o{i}" for i in range(40))
    rows = [(1, shared), (2, "short"), (2, f"a b {shared} c"), (2, other), (2, None), (2, f"a b {shared} c"), (3, f"{other} z"), (None, shared)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = passages.remove_repeated_passages(df, scratch).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in got) == sorted(
        [(1, 15, 0, shared), (2, 1, 0, "short"), (2, 18, 15, "a b c"), (2, 18, 15, "a b c"), (2, 40, 0, other), (2, 0, 0, ""),
         (3, 41, 40, "z"), (0, 15, 0, shared)])
