import random

import numpy as np

import corpus_pipeline
from ballast.llm.byte_pairs import BytePairs, load_tokens


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(9)
    line = lambda n: " ".join("".join(rng.choices(["ba", "ri", "no", "te", "lu", "so"], k=rng.randint(2, 4))) for _ in range(n)) + "."
    clean = {i: "\n".join(line(12) for _ in range(4)) for i in range(40)}
    item = line(14)
    notice = "\n".join(line(6) for _ in range(3))
    texts = clean | {
        100: "too short", 101: None, 102: "again and again " * 20,  # rejected by the plain rules
        110: f"{notice}\n{line(20)}", 111: f"{line(20)}\n{notice}",  # the second loses the notice
        120: clean[3], 121: " ".join(["edited", *clean[4].split()[1:]]),  # an exact and a near copy
        130: f"{line(20)} {item} {line(20)}"}  # holds a benchmark item
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    cut = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert notice in cut[110][0] and notice not in cut[111][0] and cut[111][1] == len(cut[111][0])

    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == set(clean) | {110, 111}
    assert all(r.decodes_to_text and r.n_tokens == len(r.token_ids) // 4 for r in result.values())
    tokens = load_tokens()
    assert b"".join(tokens[i] for i in np.frombuffer(result[0].token_ids, "<u4")).decode() == clean[0]
    assert BytePairs(tokens).decode(bytes(result[1].token_ids)).decode() == clean[1]
