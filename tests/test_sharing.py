"""The export for partners and the recognition of automated accounts, over posts made up for the test."""

import datetime as dt
import hashlib
import hmac

from shoptalk import schema as S
from shoptalk.functions.rules import RuleBook
from shoptalk.plans.automated import automated_accounts
from shoptalk.plans.sharing import EXPORTED, anonymised_posts

T0 = dt.datetime(2020, 4, 1)


def post(i, user, text="amazon", country=None, year=None, minute=0):
    created = year and f"Thu May 05 18:25:48 +0000 {year}"
    return {
        "id": i,
        "captured_at": T0,
        "created_at": f"Wed Apr 01 {i % 24:02}:{minute:02}:00 +0000 2020",
        "text": text,
        "place": {"country_code": country},
        "user": {"id": user, "created_at": created},
    }


def exported(spark, posts, least=3):
    df = anonymised_posts(spark.createDataFrame(posts, S.TWEETS), RuleBook(), b"secret", least)
    assert tuple(df.columns) == EXPORTED
    return sorted((r.author_key, r.country or "", r.account_year or "") for r in df.collect())


def key(user):
    return hmac.new(b"secret", str(user).encode(), hashlib.sha256).hexdigest()


def test_small_groups_lose_what_sets_them_apart(spark):
    large = [post(i, i, country="US", year=2011) for i in range(3)]
    small = [post(10 + i, i % 2, country="FR", year=2011) for i in range(6)]
    ignored = [post(30, None), post(31, 8, text="nothing to buy")]
    shown = [(key(i), "US", "2011") for i in range(3)]
    # Two accounts alone would be all posts without country and year.
    assert exported(spark, large + small + ignored) == sorted(shown)
    hidden = [(key(i % 2), "", "") for i in range(6)] + [(key(7), "", "")]
    assert exported(spark, [*large, *small, post(40, 7)]) == sorted(shown + hidden)


def test_templates_and_schedules_give_automated_accounts_away(spark):
    posts = [post(i, 1, f"Deal {i}! https://t.example/{i}", minute=i % 60) for i in range(30)]
    posts += [post(100 + i, 2, " ".join("abcdefgh"[int(d)] for d in f"{i:03o}"), minute=30 * (i % 2)) for i in range(30)]
    posts += [post(200 + i, 3, " ".join("abcdefgh"[int(d)] for d in f"{i:03o}"), minute=i % 60) for i in range(30)]
    posts += [post(300 + i, 4, "same") for i in range(5)]
    found = automated_accounts(spark.createDataFrame(posts, S.TWEETS)).collect()
    assert {(r.user_id, r.posts, r.minutes) for r in found} == {(1, 30, 30), (2, 30, 2)}
