"""Quality rules, line dedup and near duplicates against plain Python on texts made up for the tests."""

import re
from collections import Counter

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptalk.llm import line_dedup, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def prose(seed, n=80):
    return " ".join(f"w{xxhash.xxh32_intdigest(f'{seed}-{i}') % 5000}" for i in range(n)) + "."


def rows(texts):
    return [(i, t, "s", "clash") for i, t in enumerate(texts)]


TEXTS = [
    prose(1),
    None,
    "",
    " \n\t\x0b ",
    "a b c " * 40,
    "same line here\nsame line here\n\n" + prose(2),
    prose(3) + " # | <" * 40,
    "très long " + prose(4, 60),
    prose(5, 30_000),
    prose(1),
]


def counts(text):
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(zip(w, w[1:], w[2:], strict=False))
    repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(w),
        sum(map(len, w)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_counts_and_verdict(spark):
    got = {r.doc_id: r for r in quality.assess(spark.createDataFrame(rows(TEXTS), SCHEMA)).collect()}
    for i, text in enumerate(TEXTS):
        expected = counts(text)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert [i for i in got if got[i].kept] == [0, 5, 7, 8, 9]


def test_keep_good_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 7, 8, 9]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_rules_with_most_rejections_per_second_come_first():
    cheap, costly, idle = (quality.Rule(n, None) for n in ("cheap", "costly", "idle"))
    measured = [quality.Measured(idle, 0.001, 0), quality.Measured(costly, 1.0, 50), quality.Measured(cheap, 0.1, 40)]
    assert quality.order_rules(measured) == [cheap, costly, idle]


def test_later_repeats_go_and_first_stay(spark):
    shared, short = prose(10, 60), "Read more."
    three = "\n".join(prose(i, 20) for i in (20, 21, 22, 23))
    texts = [
        f"{short}\n{shared}\n{prose(11)}",
        f"{prose(12)}\n{shared}\n{short}\n{prose(13)}",
        three,
        f"{prose(14)}\n{three}\n{prose(15)}",
        f"{prose(16)}\n\n{prose(16)}",
        None,
        "",
        f"{short}\n{shared}\n{prose(11)}",
    ]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    out = line_dedup.dedup_lines(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {
        0: texts[0],
        1: f"{prose(12)}\n{short}\n{prose(13)}",
        2: three,
        3: f"{prose(14)}\n{prose(15)}",
        4: f"{prose(16)}\n",
        5: None,
        6: "",
        7: "",
    }
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_repeats_are_extended_along_the_text_that_shares_most(spark):
    common, before, after = prose(30, 30), prose(31, 24), prose(32, 24)
    texts = [
        f"{prose(33, 20)}\n{common}\n{prose(34, 20)}",
        f"{prose(35, 20)}\n{common}\n{after}\n{prose(36, 20)}",
        f"{prose(37, 20)}\n{before}\n{common}\n{prose(38, 20)}",
        f"{prose(39, 20)}\n{before}\n{common}\n{after}\n{prose(40, 20)}",
    ]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert got == {
        0: texts[0],
        1: f"{prose(35, 20)}\n{after}\n{prose(36, 20)}",
        2: f"{prose(37, 20)}\n{before}\n{prose(38, 20)}",
        3: f"{prose(39, 20)}\n{prose(40, 20)}",
    }


def fingerprint(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aB \n\té\x1c ", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint_of(text) % (1 << 64) == fingerprint(text)


@pytest.mark.parametrize("pair_limit", [32, 2])
def test_links_connect_all_close_fingerprints(spark, pair_limit):
    base = [xxhash.xxh64_intdigest(str(i)) for i in range(6)]
    prints = {b ^ (1 << i) ^ (1 << j) for b in base for i in range(0, 64, 7) for j in range(0, 64, 9)} | {0, (1 << 64) - 1}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), pair_limit=pair_limit)
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    def groups(pairs):
        root.update({p: p for p in signed})
        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in signed}

    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    found = [(r.src, r.dst) for r in links.collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in found)
    assert groups(found) == groups(close)


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 400), prose(2, 400), prose(1, 400).upper(), None, "", prose(2, 400)]
    data = [*rows(texts), (0, prose(1, 400), "s", "clash"), (None, prose(3), "s", "clash")]
    docs = spark.createDataFrame(data, SCHEMA)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=lambda x: (x is None, x)) == [0, 1, 3, None]
    assert simhash.keep_one(docs.limit(0)).count() == 0
