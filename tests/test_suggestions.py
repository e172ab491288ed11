"""Suggested category keywords against a plain search through all of them."""

import datetime as dt
import random
import re

import pytest

from shoptalk import schema as S
from shoptalk.functions.rules import RuleBook
from shoptalk.plans.suggestions import suggest_category_keywords


def searched(posts, rules, least):
    """Try every keyword with every category in every round."""
    unmatched = [(t, c) for t, c in posts if not any(k in t for k, _ in rules)]
    right = sum(next((label for k, label in rules if k in t), "OTHER") == c for t, c in posts)
    out = []
    while True:
        keywords = {w for t, _ in unmatched for w in re.findall(r"[^\W_]{3,}", t)}
        found = []
        for k in keywords:
            hit = [c for t, c in unmatched if k in t]
            found += [(hit.count("OTHER") - hit.count(c), k, c, hit.count(c), hit.count("OTHER")) for c in set(hit) - {"OTHER"}]
        if not found or -min(found)[0] < least:
            return out
        score, k, c, gained, lost = min(found)
        right -= score
        unmatched = [(t, x) for t, x in unmatched if k not in t]
        out.append((len(out) + 1, k, c, gained, lost, pytest.approx(right / len(posts))))


def test_suggestions_equal_a_plain_search(spark):
    rng = random.Random(5)
    words = ["phone", "phones", "xphone7", "été", "tele", "television", "hat", "hats", "ok", "vision", "rule", "東京都"]
    posts = []
    for _ in range(150):
        text = " ".join(rng.sample(words, 3))
        likely = "TECH" if "phone" in text else "TV" if "tele" in text else "OTHER"
        posts.append((text, likely if rng.random() < 0.8 else rng.choice(["TECH", "TV", "OTHER", "WEAR"])))
    t = dt.datetime(2020, 4, 1)
    tweets = spark.createDataFrame([{"id": i, "captured_at": t, "text": x} for i, (x, _) in enumerate(posts)], S.TWEETS)
    notes = spark.createDataFrame(
        [(i, i, "a", t, c, None, None) for i, (_, c) in enumerate(posts)],
        "annotation_id long, tweet_id long, annotator string, annotated_at timestamp, category string, is_promotional boolean, sentiment string",
    )
    rules = (("rule", "WEAR"),)
    got = [tuple(r) for r in suggest_category_keywords(tweets, notes, RuleBook(category=rules), least=3).collect()]
    assert got == searched(posts, rules, 3) and len(got) > 1
    assert suggest_category_keywords(tweets.limit(0), notes).count() == 0
