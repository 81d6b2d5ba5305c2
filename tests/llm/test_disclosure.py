import re

import pytest
from pyspark.sql import functions as F

from ballast.llm import disclosure as D

# Made-up addresses and numbers, for the tests only.
PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TEXTS = ["a@b.c_d@e.f.g", "x@y a@b..c @a.b a@-.-", "a@b.c@d.e x%+y@m-1.org.", "é a.b@c.d 😀 q@r.st", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.0.00.1 1.2.3",
         "11.2.3.444 1.1.1.1", "4539 1488 0343 6467 5", "4539-1488-0343-6467", "4539148803436467 4539148803436468", "45391488034364671234567",
         "+1 (377) 555-0271 +4930 1234", "+1((((( +12-)", "+44 20 7946 0958+1 202 555 0143", "", None, "+1.2.3.4.5.6.7.8 a@b.c", "5.6@7.8.9.10"]


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


VALID = {"email": lambda v: True, "ip": lambda v: all(int(p) <= 255 for p in v.split(".")), "card": luhn,
         "phone": lambda v: 8 <= sum(c.isdigit() for c in v) <= 15}


def test_same_entities_as_plain_patterns(spark):
    many = " ".join(f"{'n' * (i % 7)}u{i}@mail.example 10.0.{i % 300}.1" for i in range(700))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, many])], "i int, text string")
    for row in rows.select("text", D.find_entities(F.coalesce("text", F.lit(""))).alias("found")).collect():
        for kind, pattern in PLAIN.items():
            want = [(*m.span(), m[0]) for m in pattern.finditer(row["text"] or "") if VALID[kind](m[0])]
            assert [tuple(s) for s in row["found"][kind]] == want, (kind, row["text"])


@pytest.mark.parametrize("text", ["x" * 400_000, "1" * 400_000, "a@" * 200_000, "a." * 200_000, "1 " * 200_000, "+1(" * 130_000, "1." * 200_000])
def test_long_runs_take_time_in_proportion(spark, text):
    found = spark.range(1).select(D.find_entities(F.concat(F.lit(text), F.col("id").cast("string"))).alias("found")).first()["found"]
    assert sum(len(found[kind]) for kind in ("email", "card", "phone")) == 0


def test_words_that_reveal_an_entity_go_with_it(spark, scratch):
    address = "o.quist@mail.example"
    documents = [
        (1, f"Write to Quistgaard in Velmora at {address} about roses"), (2, f"the roses of Quistgaard are red: {address}"),
        (3, f"Quistgaard, who left Velmora, still reads {address} daily"), (4, "Velmora has a harbour and red roses"),
        (5, "a day in Velmora"), (6, "Quistgaardian Velmora the about daily"), (7, None), (8, ""), (None, f"{address} alone"),
        (9, "copied words beside b@c.example here"), (10, "copied words beside b@c.example here"), (11, "key 0123456789abcdef0123456789abcdef.")]
    documents += [(i, "roses are red about the daily harbour in the day") for i in range(20, 60)]
    df = spark.createDataFrame([(*d, 1, "t") for d in documents], "doc_id long, text string, row_key int, terms string").repartition(3)
    got = D.sanitise(df, scratch)
    assert got.columns == ["doc_id", "text", "entities", "term_spans"]
    texts = {r["doc_id"]: r for r in got.collect()}
    assert texts[1]["text"] == "Write to  in V. at [email] about roses"
    assert [tuple(s) for s in texts[1]["term_spans"]] == [(9, 19, "Quistgaard"), (23, 30, "Velmora")]
    assert texts[2]["text"] == "the roses of  are red: [email]"
    assert texts[5]["text"] == "a day in Velmora" and texts[6]["text"] == "Quistgaardian Velmora the about daily"
    assert texts[9]["text"] == "copied words beside [email] here" and texts[11]["text"] == "key [secret]."
    assert texts[7]["text"] == texts[8]["text"] == "" and texts[None]["text"] == "[email] alone"
    assert got.count() == len(documents) and D.sanitise(df.where("false"), scratch).count() == 0


def test_no_python_in_the_plan(spark, scratch):
    df = spark.createDataFrame([(1, "a b@c.example")], "doc_id long, text string")
    plan = D.sanitise(df, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
