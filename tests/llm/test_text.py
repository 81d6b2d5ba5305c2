import numpy as np
import pyarrow as pa
import pytest

from ballast.llm import text as T


@pytest.mark.parametrize("texts", [[], [None], ["", None, ""], [" \n"]])
def test_texts_without_words_in_a_fresh_process(texts, monkeypatch):
    monkeypatch.setattr(T, "_powers", {})
    words = T.Words(*T.text_bytes(pa.array(texts, pa.string())))
    assert len(words.hashes) == 0 and words.counts.tolist() == [0] * len(texts)
    assert all(len(found) == 0 for found in words.windows(3))


def test_terms_are_ascii_letters_digits_and_all_above():
    words = T.Words(*T.text_bytes(pa.array(["a-b_C9 é!ü", "c9"])), lower=True, separators=T.TERM_BREAKS)
    assert words.counts.tolist() == [5, 1] and words.hashes[2] == words.hashes[5]
    assert len(np.unique(words.hashes)) == 5
