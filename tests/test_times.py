"""Post times: strict layout, and instants that no session time zone changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptalk.functions.text import post_time, post_wall_clock, utc_date

GOOD = "Sat Apr 04 16:30:00 +0000 2020"


@pytest.mark.parametrize(
    "text", [GOOD + "\n", GOOD.replace(":00 +", ":60 +"), GOOD.replace("16:", "24:"), GOOD.replace("Sat", "Sun"), " " + GOOD]
)
def test_other_layouts_are_no_times(spark, text):
    assert spark.range(1).select(post_wall_clock(F.lit(text))).first()[0] is None


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney", "America/New_York"])
def test_instants_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        at = post_time(F.lit(GOOD))
        seconds, day = spark.range(1).select(F.unix_seconds(at), utc_date(at)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dt.datetime.fromtimestamp(seconds, dt.timezone.utc) == dt.datetime(2020, 4, 4, 16, 30, tzinfo=dt.timezone.utc)
    assert day == dt.date(2020, 4, 4)
