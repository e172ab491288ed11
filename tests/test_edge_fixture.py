"""Ten reports over eleven hand-written JSON lines, including a non-post notice
and a malformed line.  The posts and accounts are made up for the test."""

import pytest

from shoptalk.plans import derived
from shoptalk.plans import reports as R
from shoptalk.sources.posts_json import read_posts

LINES = [
    '{"id":1,"created_at":"Wed Apr 01 09:30:10 +0000 2020","text":"ebay or amazon phone deal","lang":"en","retweet_count":5,"place":{"country_code":"US"},"entities":{"hashtags":[{"text":"sale"},{"text":"sale"},{"text":"Sale"}]},"user":{"id":10,"name":"User 10","screen_name":"u10","verified":true,"location":"city_1","followers_count":900,"created_at":"Mon Mar 02 10:00:00 +0000 2009"}}',
    '{"id":2,"created_at":"Wed Apr 01 09:31:00 +0000 2020","text":"Amazon Deal","lang":"en","retweet_count":1,"entities":{"hashtags":[{"text":"sale"}]},"user":{"id":10,"screen_name":"u10","followers_count":905,"created_at":"Mon Mar 02 10:00:00 +0000 2009"}}',
    '{"id":3,"created_at":"Thu Apr 02 09:30:59 +0000 2020","text":"snapdeal jeans","lang":"fil","retweet_count":0,"place":{"country_code":"IN"},"entities":{"hashtags":[]},"user":{"id":11,"screen_name":"u11","followers_count":50,"created_at":"Mon Jun 15 08:00:00 +0000 2015"}}',
    '{"id":4,"created_at":"Thu Apr 02 23:45:00 +0000 2020","text":"home depot run","lang":"pt","place":null,"user":{"id":12,"screen_name":"u12","followers_count":50,"created_at":"Mon Jun 15 08:00:00 +0000 2015"}}',
    '{"id":5,"created_at":"Thu Apr 02 00:00:01 +0000 2020","text":"lowest notebook price","lang":"fa","retweet_count":100,"place":{"country_code":"NA"},"user":{"id":13,"screen_name":"u13","followers_count":7,"created_at":"Wed Jan 01 00:00:00 +0000 2020"}}',
    '{"id":6,"created_at":"Thu Apr 02 23:45:30 +0000 2020","text":"targeted makeup offer","lang":"en-gb","retweet_count":2,"place":{"country_code":"GB"},"entities":{"hashtags":[{"text":"glow"}]},"user":{"screen_name":"u14","followers_count":3,"created_at":"Sun Jan 01 00:00:00 +0000 2012"}}',
    '{"id":7,"created_at":"Thu Apr 02 12:00:00 +0000 2020","lang":"en","entities":{"hashtags":[{"text":"ghost"}]},"user":{"id":15,"screen_name":"u15","followers_count":5000,"created_at":"Wed Jan 01 00:00:00 +0000 2020"}}',
    '{"id":8,"text":"amazon Electronics book","lang":"und","retweet_count":0,"place":{"country_code":"US"},"user":{"id":16,"screen_name":"u16","followers_count":1}}',
    '{"id":9,"created_at":"Thu Apr 02 12:15:00 +0000 2020","text":"wayfair sofa","lang":"en","retweet_count":3,"entities":{"hashtags":[{"text":null},{"text":"decor"}]},"user":{"id":17,"screen_name":"u17"}}',
    '{"limit":{"track":42}}',
    "this line is not JSON",
]

EXPECTED = {
    "retailer_mentions": [("AMAZON", 2), ("HOME DEPOT", 1), ("Lowes", 1), ("SNAPDEAL", 1), ("TARGET", 1), ("WAY FAIR", 1)],
    "posts_by_country": [("US", 2), ("GB", 1), ("IN", 1), ("NA", 1)],
    "posts_by_minute": [(None, 1), ("00:00", 1), ("09:30", 2), ("12:15", 1), ("23:45", 2)],
    "posts_by_language": [("EN", 3), ("PR", 2), ("FI", 1)],
    "posts_by_category": [("BEAUTY", 1), ("BOOKS", 1), ("ELECTRONICS", 1), ("FASHION", 1), ("HOUSEHOLD", 1), ("MOBILES", 1)],
    "top_hashtags": [("sale", 3), ("Sale", 1), ("decor", 1)],
    "retweets_by_retailer": [("AMAZON", 2), ("Lowes", 1), ("SNAPDEAL", 1), ("TARGET", 1), ("WAY FAIR", 1)],
    "offers_by_retailer": [("AMAZON", 1), ("SNAPDEAL", 1), ("TARGET", 1)],
    "top_followed": [("u15", 5000), ("u10", 905), ("u10", 900), ("u11", 50), ("u12", 50), ("u13", 7), ("u14", 3), ("u16", 1), (None, None), (None, None)],
    "posts_by_account_year": [("2020", 2), ("2015", 2), ("2012", 0), ("2009", 2)],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "posts.json"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return read_posts(spark, str(path)).cache()


def test_raw_keeps_every_line(raw):
    assert raw.count() == 11


@pytest.mark.parametrize("name", list(EXPECTED))
def test_report(raw, name):
    out = getattr(R, name)(raw).collect()
    assert [(r[1], r[2]) for r in out] == EXPECTED[name]
    assert [r[0] for r in out] == list(range(1, len(out) + 1))


def test_category_shares(raw):
    out = derived.category_shares(R.posts_by_category(raw)).collect()
    assert [r["pct"] for r in out] == [16.7] * 6


def test_follower_table_keeps_last_value_per_name(raw):
    out = derived.top_followed_by_name(R.top_followed(raw)).collect()
    by_name = {r["screen_name"]: (r["first_rank"], r["count"]) for r in out}
    assert by_name["u10"] == (2, 900)
    assert [r["first_rank"] for r in out] == sorted(r["first_rank"] for r in out)
    assert by_name[None] == (9, None)


def test_hashtag_rank_band(raw):
    out = derived.hashtag_rank_band(R.top_hashtags(raw)).collect()
    assert [(r[1], r[2]) for r in out] == [("Sale", 1), ("decor", 1)]


def test_minute_curve(raw):
    out = derived.minute_curve(R.posts_by_minute(raw)).collect()
    assert [r["hour_fraction"] for r in out] == [None, 0.0, 9.5, 12.25, 23.75]


def test_empty_category_report_has_schema(spark, raw):
    empty = raw.limit(0)
    out = R.posts_by_category(empty)
    assert out.collect() == []
    assert out.columns == ["rank", "category", "count"]
