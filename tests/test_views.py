"""The named views hold as many rows as the size report says."""

import json
import os
from shoptalk.operators.labelling import register_views
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.plans.labels import relation_sizes_job


def test_views_match_their_sizes(spark, sf0001):
    tweets, book = tweets_and_rules(spark, sf0001)
    register_views(tweets, book)
    for name, rows in relation_sizes_job(spark, sf0001).collect():
        assert spark.table(name).count() == rows, name
