import random

import pytest

WORDS = [a + b for a in "ba ke li mo nu ra si to vu ze".split() for b in "n r s t lo mi".split()]


@pytest.fixture
def scratch(spark):
    from ballast.llm.storage import Scratch

    return Scratch(spark, "test")


@pytest.fixture
def invented_documents():
    """Documents of invented words with exact copies, edited copies, shared passages and odd texts."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    shared = [text(n) for n in (12, 13, 14, 30)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "a b c d", "a b c d e", "x " * 40]
    for _ in range(25):
        words = text(rng.randint(20, 90)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            copy = words[:]
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append("\n".join([" ".join(copy[:15]), " ".join(copy[15:])]))
        if rng.random() < 0.6:
            texts.append(f"{text(9)} {rng.choice(shared)}\n{text(4)} {rng.choice(shared)} {shared[3][:40]}")
    rng.shuffle(texts)
    return [(3 * i - 20, t) for i, t in enumerate(texts)]
