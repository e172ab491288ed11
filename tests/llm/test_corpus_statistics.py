"""Importance draw, spelling variants and passage dedup against plain Python on texts made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptalk.llm import importance, spelling, substring_dedup

DOCS = "doc_id long, text string, source string, n_words string, weight string, slot string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "s", "clash", "clash", "clash") for i, t in rows], DOCS)


def prose(seed, n, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def text(*parts):
    return " ".join(w for p in parts for w in (p if isinstance(p, list) else [p]))


# Importance draw -------------------------------------------------------------

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(value):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(LOWER))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + pairs]


def test_importance_follows_its_definition(spark):
    shared = text(prose(1, 30))
    rows = [
        (0, f"{shared}\n{text(prose(2, 25))}\n\n one\n—\ntwo"),
        (1, f"{shared}\n{shared}"),
        (1, f"{shared}\n{shared}"),
        (2, None),
        (3, ""),
        (4, " \n...\n "),
        (5, "ÉTÉ Été " * 20),
        (9_007_199_254_740_993, text(prose(3, 5000, 9000))),
        (None, text(prose(4, 40))),
        *[(i, text(prose(i, 30))) for i in range(10, 30)],
    ]
    target = [text(prose(2, 60)), None, "été\nété", ""]
    got = importance.draw(frame(spark, rows), spark.createDataFrame([(t,) for t in target], "text string")).collect()

    s = Counter(b for _, t in rows for b in features(t)[1])
    t = Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    expected = {}
    for i, value in rows:
        n, found = features(value)
        gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (n, len(found), weight, score)
    assert {r._doc: (r.n_words, r.n_features, r.weight, r.score) for r in got} == expected
    assert len(got) == len(expected)
    able = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i is not None, i or 0))
    assert {r.rank: r._doc for r in got if r.rank} == dict(enumerate(able[: len(able) // 4], 1))


def test_resample_keeps_rows_and_columns(spark):
    docs = frame(spark, [(i, text(prose(i, 30))) for i in range(8)])
    target = spark.createDataFrame([(text(prose(1, 30)),)], "text string")
    drawn = importance.resample(docs, target, percent=50)
    assert drawn.columns == docs.columns
    assert drawn.count() == 4
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0), percent=100).count() == 8


# Spelling variants -----------------------------------------------------------


def one_error(a, b):
    """Whether one inserted, deleted or replaced code point separates two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(alphabet="abé", min_size=6, max_size=9), min_size=1, max_size=40, unique=True))
def test_search_finds_every_word_with_one_error(words):
    found = set()
    for reverse in (False, True):
        turned = [w[::-1] for w in words] if reverse else words
        for query, word in spelling.near_in_block(turned, turned, reverse):
            found |= {(words[q], words[w]) for q, w in zip(query, word, strict=True)}
    assert found == {(a, b) for a in words for b in words if one_error(a, b)}


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])
def test_spelling_forms_follow_their_definition(spark, block):
    rng = random.Random(5)
    base = ["language", "größte", "aaaaaa", "aaaaaaa", "commerce", "possible"]
    counts = {w: 3000 + i for i, w in enumerate(base)}
    for w in base:
        for _ in range(12):
            at = rng.randrange(len(w))
            changed = rng.choice([w[:at] + w[at + 1 :], w[:at] + "x" + w[at:], w[:at] + "y" + w[at + 1 :]])
            counts.setdefault(changed, rng.choice([4, 5, 40, 700]))
    rows = [*counts.items(), (None, 50), ("", 50), ("short", 50)]
    got = spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long"), block=block).collect()

    able = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((x for x in able if one_error(w, x)), key=lambda x: (-able[x], x)) for w in able}
    form = {w: near[w][0] if near[w] and able[near[w][0]] >= 5 * able[w] else None for w in able}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {w: (form[w], root(w), able[w], len(near[w]), able.get(form[w])) for w in able}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected
    assert len(got) == len(expected)


def test_no_words_give_no_forms(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


# Passages of earlier documents -----------------------------------------------


def without_passages(rows, span=13):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    order = {i: -1 if i is None else i for i, _ in words}
    first = {}
    for i, w in words:
        for j in range(len(w) - span + 1):
            key = tuple(w[j : j + span])
            first[key] = min(first.get(key, order[i]), order[i])
    out = []
    for i, w in words:
        gone = set()
        for j in range(len(w) - span + 1):
            if first[tuple(w[j : j + span])] < order[i]:
                gone |= set(range(j, j + span))
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        out.append((i, len(w), len(gone), kept))
    return sorted(out, key=str)


def passages():
    shared, often = prose(50, 60, 10**6), prose(51, 13, 10**6)
    return [
        (3, text(prose(1, 20), shared, prose(2, 20))),
        (5, text(prose(3, 20), shared[:30], prose(4, 9), shared[30:], "end")),
        (5, text("another", "row", "of", "five", shared[10:40])),
        (7, text(shared[:12], "x", shared[12:24])),  # twelve words are too few
        (8, text(prose(1, 20), "\t\x0b", shared).replace(" ", "\n")),
        (9, text(often, often)),
        (None, text(prose(5, 15), shared[:14])),
        (10, None),
        (11, ""),
        (12, text(["a"] * 40)),
        (13, text(["a"] * 14, "\x85 ", ["a"] * 13)),
        (9_007_199_254_740_993, text(prose(6, 20_000, 10**6), often)),
        (9_007_199_254_740_992, text(prose(7, 30), often)),
        *[(100 + i, text(prose(100 + i, 5), often, prose(200 + i, 5))) for i in range(60)],
    ]


@pytest.mark.parametrize("sizes", [{}, {"SLICE": 3000, "GROUP": 20}])
def test_later_passages_go(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(substring_dedup, name, value)
    got = substring_dedup.dedup_passages(frame(spark, passages()))
    assert sorted((tuple(r) for r in got.collect()), key=str) == without_passages(passages())


def test_no_documents_have_no_passages(spark):
    assert substring_dedup.dedup_passages(frame(spark, passages()).limit(0)).count() == 0
