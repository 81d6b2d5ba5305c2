import time

import pytest

from ballast.llm import main_text
from ballast.llm.main_text import block_features, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>No text</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">one</a></li><li><a href="/b">two</a></li></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy this now.</div><article><h1>A title &amp; more %d</h1>
<p><b>First   words\nof <i>the</i> text %d.<br><p>Second&#33; paragraph, with  a <a title="x>y" href="#">link</a> inside it %d.</p>
<div class="comments">I disagree.</div></article><footer>&copy; somebody</footer>"""
TEXT = "A title & more {0}\nFirst words of the text {0}.\nSecond! paragraph, with a link inside it {0}."


def test_learned_field_finds_the_article(spark):
    pages = spark.createDataFrame([(i, f"u{i}", PAGE % (i, i, i), i) for i in range(30)] + [(90, None, None, 1), (91, "u", "", 1), (92, "u", "<p", 1)],
                                  "page_id int, url string, html string, text int")
    field = main_text.train_field(main_text.pages_labelled_by_markup(pages))
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, field).collect()}
    assert {i: got[i] for i in range(30)} == {i: TEXT.format(i) for i in range(30)}
    assert got[90] == got[91] == ""
    assert len(got) == 33
    assert main_text.extract_main_text(pages.where("false"), field).count() == 0


def test_few_marked_pages_among_many_are_all_found(spark):
    plain = [(f"<body><p>Page {i}.</p></body>",) for i in range(300)]
    pages = spark.createDataFrame(plain + [(PAGE % (i, i, i),) for i in range(5)], "html string")
    assert {r.main_text for r in main_text.pages_labelled_by_markup(pages, most=5).collect()} == {TEXT.format(i) for i in range(5)}
    with pytest.warns(UserWarning, match="no page marks"):
        labelled = main_text.pages_labelled_by_markup(spark.createDataFrame(plain, "html string"), most=5)
    assert labelled.count() == 5


def test_decoding_finds_the_best_of_all_label_rows():
    field = main_text.BlockField()
    field.weights[:6] = [[0.2, 0.9], [1.5, 0.1], [0.3, 0.4], [0, 2], [1, 1.2], [0.5, 0.2]]
    field.steps[:] = [[0.7, -0.4], [-0.6, 0.5]]
    features = [[0], [1, 2], [2], [3, 5], [4], [1]]

    def score(labels):
        own = sum(field.weights[f, k].sum() for f, k in zip(features, labels, strict=True))
        return own + sum(field.steps[a, b] for a, b in zip(labels, labels[1:], strict=False))

    every = [[n >> i & 1 for i in range(6)] for n in range(64)]
    assert field.decode(features) == max(every, key=score)


def test_a_field_without_labelled_pages_finds_nothing():
    field = main_text.BlockField().train([])
    assert field.decode(main_text.block_features(main_text.page_blocks(PAGE))) == [0] * 8


@pytest.mark.parametrize("page", ["<a " * 350_000, "<!x" * 350_000, "<div>" * 100_000 + "text", "<b>x</i>" * 120_000, "<p a='" * 170_000,
                                  '<p a=">' * 150_000, "<script " * 130_000, "<div>x" * 20_000])
def test_broken_pages_of_a_megabyte_take_seconds(page):
    began = time.process_time()
    block_features(page_blocks(page))
    assert time.process_time() - began < 20


@pytest.mark.parametrize("page, text", [("<p title=it's>Hello</p> you", "Hello|you"), ('<p a="x>y" b=\'>\'>Hi</p>', "Hi"), ("<p>1 < 2 <a href=x", "1 < 2"),
                                        ('<p a = "1" "stray>A</p>', "A"), ("<p a=>B</p>", "B"), ("a<!doctype html>b", "ab")])
def test_no_markup_stays_in_the_text(page, text):
    assert "|".join(b.text for b in page_blocks(page)) == text
