from ballast.llm import repeated_lines as lines


def expected(documents, size=3):
    seen, out = set(), {}
    for doc, text in sorted(documents, key=lambda d: d[0]):
        parts = (text or "").split("\n")
        full = [i for i, line in enumerate(parts) if line]
        gone = set()
        for i in range(len(full) - size + 1):
            window = tuple(parts[j] for j in full[i:i + size])
            gone |= set(full[i:i + size]) if window in seen else set()
            seen.add(window)
        out[doc] = (len(gone), text if not gone else "\n".join(p for i, p in enumerate(parts) if i not in gone))
    return out


def test_same_lines_removed_as_by_reading_in_order(spark, scratch):
    passage = "one\ntwo\n\nthree\nfour"
    documents = [(1, f"start\n{passage}\nend"), (2, f"{passage}\nown"), (3, "one\ntwo\nother"), (4, None), (5, ""),
                 (6, "same\n" * 6), (7, f"own\n{passage}\n{passage}\nlast\n"), (8, "\n\n"), (9, "one\ntwo\nthree"), (10, "same\nsame")]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.lines_removed, r.text) for r in lines.remove_repeated_lines(df, scratch).collect()}
    assert got == expected(documents)
    assert got[2] == (4, "\nown") and got[6] == (5, "same\n")


def test_rows_without_id_copies_and_clashing_columns(spark, scratch):
    text = "a\nb\nc"
    df = spark.createDataFrame([(None, text, 1, "s", 5), (2, text, 1, "s", 5), (2, text, 1, "s", 5), (3, text, 1, None, 5)],
                               "doc_id long, text string, lines_removed int, starts string, later_id int")
    got = lines.remove_repeated_lines(df, scratch)
    assert got.columns == ["doc_id", "starts", "later_id", "text", "lines_removed"]
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, text), (2, text), (2, text), (3, "")]
    assert {(r.starts, r.later_id) for r in got.collect()} == {("s", 5), (None, 5)}
    assert lines.remove_repeated_lines(df.where("false"), scratch).count() == 0


def test_different_texts_with_one_id_keep_what_only_they_have(spark, scratch):
    texts = [(1, "a\nb\nc\nd"), (2, "own\ntext\nhere"), (2, "x\na\nb\nc"), (2, None), (2, "")]
    got = lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), scratch)
    assert sorted(r.text or "" for r in got.collect()) == ["", "", "a\nb\nc\nd", "own\ntext\nhere", "x"]


def test_long_lists_of_repeats_are_shuffled_instead_of_broadcast(spark, scratch, monkeypatch):
    monkeypatch.setattr(lines, "BROADCAST_ROWS", 50)
    documents = [(i, "\n".join(map(str, range(i, 100)))) for i in range(3)]
    got = lines.remove_repeated_lines(spark.createDataFrame(documents, "doc_id long, text string"), scratch)
    assert {r.doc_id: (r.lines_removed, r.text) for r in got.collect()} == expected(documents)
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan
