"""Page text, language-model scores and search on rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest

from shoptalk.llm import language_model, wrappers


def page(title, *paragraphs, host="a.example", extra=""):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f"<html><head><title>t</title><script>var a='</p><p>no';</script></head><body class='has-sidebar'><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        f"<div class=\"cookie-notice\">We use cookies</div><div id=content><h1>{title}</h1>{body}{extra}</div><footer>&copy; us</footer>"
    )


def test_pages_give_their_main_text(spark):
    long = "word " * 60
    rows = [
        (1, "http://a.example/1", page("One", long, "a &amp; b<br>c"), "clash"),
        (2, "http://a.example/2", page("Two", long, extra="<aside>side</aside><div class='comments'><p>reader</p></div>"), "clash"),
        (3, "http://b.example/", "<article><h1>T</h1><p><b>x<br><p>y   z</article><div>ad</div>", None),
        (4, None, None, None),
        (5, "nonsense", "", None),
        (6, "http://a.example/odd", "<main><p>other layout</p></main>", None),
    ]
    out = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert got == {
        1: f"One\n\n{long.strip()}\n\na & b c",
        2: f"Two\n\n{long.strip()}",
        3: "T\n\nx\n\ny z",
        4: "",
        5: "",
        6: "other layout",
    }


BODY = "word " * 60


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f"<body><h1>Title</h1><div class=intro>lead</div><div class=content>{BODY}</div></body>", ["Title", "lead", BODY]),
        (f"<main><h1>Title</h1><p>{BODY}</p><article><p>{BODY * 2}</p></article></main>", ["Title", BODY, BODY * 2]),
        (f"<body><div class='content has-sidebar'>{BODY}</div></body>", [BODY]),
        ("<article><p id='share-prices'>up</p><p class='social'>life</p></article>", ["up", "life"]),
        ("<article><header><h1>Headline</h1></header><p>x</p></article>", ["Headline", "x"]),
        ("<header>Site</header><article><div class='article-header'><h1>Headline</h1></div>x</article>", ["Headline", "x"]),
        (f"<article class=lead>one</article><article class=more>{BODY}</article>", ["one", BODY]),
        ("<article><div class=comments>only text</div></article>", ["only text"]),
        ("<div><ul><li><a href=/>Home</a> | <a href=/b>News</a></ul><p>See <a href=/c>this</a></div>", ["See this"]),
        ("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after</article>", ["deep", "after"]),
        ("<article>" + "<font>a " * 5000 + "</article>", ["a " * 5000]),
        ("<div class=ad>buy</div><article></article>", []),
    ],
)
def test_regions_leave_no_text_behind(html, expected):
    assert wrappers.main_text(html) == "\n\n".join(t.strip() for t in expected)
    wrappers.pattern(wrappers.expression(wrappers.page_outline(wrappers.parse(html))))


@pytest.mark.parametrize("broadcast_chars", [0, 1 << 20])
def test_texts_of_the_template_go(spark, broadcast_chars):
    notice = "<div class=box>Subscribe to our letter</div>"
    rows = [(i, "http://a.example/x", f"<article><h2>News</h2><p>{f'text {i} ' * 9}</p>{notice}<p>more {i}</p></article>") for i in range(5)]
    # Copies of one page are no proof of a template.
    rows += [(10 + i, "http://b.example/x", f"<article><p>same</p>{notice}</article>") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_main_text(pages, broadcast_chars).collect()}
    for i in range(5):
        assert got[i] == f"News\n\n{(f'text {i} ' * 9).strip()}\n\nmore {i}"
        assert got[10 + i] == "same\n\nSubscribe to our letter"
    assert wrappers.extract_main_text(pages.limit(0), broadcast_chars).count() == 0


def test_alignment_finds_optional_and_repeated_parts():
    pages = ["<div><h1>a</h1><p>x</p></div>", "<div><h1>b</h1><p>x</p><p>y</p><hr><ul></ul></div>"]
    one, two = (wrappers.expression(wrappers.page_outline(wrappers.parse(p))) for p in pages)
    assert wrappers.pattern(wrappers.aligned(one, two)) == "<><div><h1>#</>(<p>#</>)+(<ul></>)?</></>"


def test_wrappers_stay_small():
    whole = None
    for i in range(300):
        html = "".join(f"<div class={chr(97 + (i * j) % 26)}{chr(97 + j % 26)}x>t{i}</div><p>x</p>" for j in range(100))
        page = wrappers.expression(wrappers.page_outline(wrappers.parse(html)))
        whole = wrappers.aligned(whole, page) if whole else page
    assert len(whole[wrappers.INSIDE]) <= wrappers.WIDEST


def test_scores_follow_counts_and_learn(spark):
    texts = [("The cat sat on the mat " * (1 + i % 4)).strip() + f" {i % 7}" for i in range(300)] + [None, "unseen wörds"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score(docs).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if not rows[i].held_out for w in own)
    total, types = sum(counts.values()), len(counts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in own)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
    held = [r for r in rows.values() if r.held_out and r.n_tokens > 5 and r.doc_id < 300]
    # Word order is regular, so context must beat word frequencies.
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("size", [0, 1, 30, 31, 32, 33, 200])
def test_training_meets_every_subword_once(size):
    ids, end = np.arange(size), 999
    windows = np.concatenate([language_model.training_windows(ids, end, 5 + i, 2) for i in range(2)])
    assert sorted(x for x in windows[:, 1:].ravel() if x >= 0) == [*range(size), end]
