import random

from ballast.llm import benchmark_leaks as leaks


def distance_within(item, text):
    """Smallest edit distance to any part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(60):
        item = bytes(rng.choices(b"abc", k=rng.randint(1, 90)))
        text = bytes(rng.choices(b"abc", k=rng.randint(0, 120))) + item[:rng.randint(0, 80)]
        assert leaks.edit_distance_within(item, text) == distance_within(item, text)


def test_finds_exactly_the_items_within_the_budget(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    items = [(i, text(rng.randint(20, 200))) for i in range(12)] + [(90, "short"), (91, None), (92, "")]
    documents = [(0, None), (1, ""), (2, items[0][1].upper()), (3, text(500))]
    for doc in range(4, 60):
        body = list(rng.choice(items[:12])[1])
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(body))
            body[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        documents.append((doc, text(rng.randint(0, 80)) + "".join(body) + text(rng.randint(0, 80))))
    want = set()
    for doc, body in documents:
        for item, wanted in items:
            if wanted and len(wanted) >= leaks.PIECE:
                found = distance_within(wanted.encode().lower(), (body or "").encode().lower())
                if found <= len(wanted) // leaks.PIECE - 1:
                    want.add((doc, item, found))
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for scan_bytes in (leaks.SCAN_BYTES, 400):
        assert {tuple(r) for r in leaks.find_leaks(docs, bench, scan_bytes).collect()} == want
    assert len(want) > 20
    assert leaks.find_leaks(docs.where("false"), bench).count() == 0
    assert leaks.find_leaks(docs, bench.where("false")).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: Six Times\n7?"), (2, "six times 77"), (3, "six times"), (4, "7"), (5, None), (6, "a 7, b 7")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "six times 7"), (2, " 7 "), (3, "  "), (4, "7")], "item_id long, text string")
    got = sorted(tuple(r) for r in leaks.find_leaks(docs, bench).collect())
    assert got == [(1, 1, 0), (1, 2, 0), (1, 4, 0), (4, 2, 0), (4, 4, 0), (6, 2, 0), (6, 4, 0)]
