"""Hourly forecasts against the same model in plain Python, and held-out errors."""

import math
import random

import pytest

from shoptalk.plans import forecast
from shoptalk.plans.inputs import tweets_and_rules


def plain_forecast(series, first, last, fading, blend):
    days = max((last - first + 1) // 24, 1)
    sites = sorted({s for s, _ in series})
    total = sum((1 - fading) ** d for d in range(days))
    own = {
        (s, a): sum(series.get((s, last + 1 + a - 24 * (d + 1)), 0) * (1 - fading) ** d for d in range(days)) / total
        for s in sites
        for a in range(24)
    }
    everything = sum(own.values())
    out = {}
    for s, a in own:
        a_day = sum(own[s, x] for x in range(24))
        share = sum(own[x, a] for x in sites) / everything if everything else 0
        out[s, last + 1 + a] = own[s, a] * (1 - blend) + a_day * share * blend
    return out


@pytest.mark.parametrize(("hours", "fading", "blend"), [(130, 0.3, 0.25), (24, 0.05, 1.0), (5, 0.5, 0.0)])
def test_forecast_follows_its_definition(spark, hours, fading, blend):
    rng = random.Random(hours)
    series = {(s, 1000 + h): rng.randrange(1, 9) for s in "ABC" for h in range(hours) if rng.random() < 0.6}
    series["A", 1000] = 2
    last = 1000 + hours - 1
    rows = spark.createDataFrame([(*k, n) for k, n in series.items()], "ecomsite string, hour long, posts long")
    got = forecast.expected_posts(rows, 1000, [last], [(fading, blend)]).collect()
    expected = plain_forecast(series, 1000, last, fading, blend)
    assert {(r.ecomsite, r.hour) for r in got} == set(expected)
    assert all(math.isclose(r.expected, expected[r.ecomsite, r.hour], abs_tol=1e-9) for r in got)


def test_forecast_beats_repeating_the_day_before(spark, sf001, scratch):
    tweets, book = tweets_and_rules(spark, sf001)
    ahead, errors = forecast.forecast_retailer_mentions(spark, tweets, book, scratch)
    rows = ahead.collect()
    assert errors["squared_error"] < errors["squared_error_day_before"]
    assert len(rows) == len({(r.ecomsite, r.hour_start) for r in rows}) == 24 * len({r.ecomsite for r in rows})
    assert all(r.posts >= 0 for r in rows)


def test_no_posts_give_no_forecast(spark, sf001, scratch):
    tweets, book = tweets_and_rules(spark, sf001)
    assert forecast.forecast_retailer_mentions(spark, tweets.limit(0), book, scratch)[0].count() == 0
