"""Shared audiences from stored summaries against exact counts."""

import os

from shoptalk.plans import overlap
from shoptalk.plans.inputs import tweets_and_rules


def test_overlap_is_within_five_percent(spark, sf001, scratch):
    tweets, book = tweets_and_rules(spark, sf001)
    found, error = overlap.retailer_audience_overlap(spark, tweets, book, scratch)
    assert error <= 0.05
    posts = {}
    for r in overlap.account_days(tweets, book).collect():
        posts.setdefault(r.day, set()).add((r.ecomsite, r.user_id))
    for r in found.where("last_day = (DATE '2020-04-04')").collect():
        week = set().union(*(rows for day, rows in posts.items() if 0 <= (r.last_day - day).days < 7))
        a, b = ({u for site, u in week if site == s} for s in (r.site_a, r.site_b))
        assert abs(r.accounts_either - len(a | b)) <= 0.05 * len(a | b)
        assert abs(r.accounts_both - len(a & b)) <= 0.05 * len(a | b)


def test_a_new_day_is_added_without_the_earlier_posts(spark, scratch):
    rows = [("A", "2020-04-01", 1), ("A", "2020-04-01", 2), ("B", "2020-04-01", 3), ("A", "2020-04-02", 1), ("B", "2020-04-02", 2)]
    posts = spark.createDataFrame(rows, "ecomsite string, d string, user_id long").selectExpr("ecomsite", "date(d) AS day", "user_id")
    path = os.path.join(scratch, "summaries")
    answers = []
    for day in ("2020-04-01", "2020-04-02", "2020-04-02"):
        overlap.add_days(posts.where(f"day = '{day}'"), path)
        summaries = overlap.read_summaries(spark, path)
        found = overlap.audience_overlap(summaries, overlap.weeks_ending(summaries)).collect()
        answers.append({str(r.last_day): (r.site_a, r.site_b, r.accounts_either, r.accounts_both) for r in found})
    assert answers[0] == {"2020-04-01": ("A", "B", 3.0, 0.0)}
    assert answers[1] == answers[2] == {**answers[0], "2020-04-02": ("A", "B", 3.0, 1.0)}
