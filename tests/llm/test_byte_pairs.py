import hashlib
import random

import numpy as np
import pytest
import tiktoken

from ballast.llm import byte_pairs


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(byte_pairs.load_tokens())


def odd_texts():
    rng = random.Random(1)
    return ["", " ", "a" * 3000, "ab" * 400, " " * 500, "\n\n x  y\t\t", "don't we'll <|endoftext|>", "\U0001F600é́ 日本語" * 40,
            *("".join(rng.choices("thean -.,0\n", k=n)) for n in (1, 3, 50, 400, 4000)),
            *("".join(rng.choices("thean", k=n)) for n in (127, 128, 129, 2000))]


def test_ids_equal_those_of_the_public_library_and_decode_to_the_text(pairs):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=pairs.ids, special_tokens={})
    for text, ids in zip(odd_texts(), pairs.encode(odd_texts()), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_tables_keep_other_columns_and_take_nulls(spark, pairs):
    df = spark.createDataFrame([(1, "some text", b"old"), (2, None, None)], "id int, text string, token_ids binary")
    rows = byte_pairs.decode(byte_pairs.encode(df, pairs), pairs).orderBy("id").collect()
    assert [(r.id, r.text, bytes(r.decoded)) for r in rows] == [(1, "some text", b"some text"), (2, None, b"")]
    assert byte_pairs.encode(df.where("false"), pairs).count() == 0


def test_digests_prove_the_round_trip(spark, tmp_path):
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in byte_pairs.token_digests(spark, str(tmp_path)).collect():
        assert r.decoded_sha256 == hashlib.sha256(b"some text" if r.doc_id == 1 else b"").hexdigest()
        assert r.n_tokens == (2 if r.doc_id == 1 else 0)
