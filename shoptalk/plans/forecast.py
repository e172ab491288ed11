"""Forecast each retailer's posts for the next 24 hours.

The model is seasonal.  A retailer's expected posts in an hour of the day are a mean over
the same hour of earlier days, in which each day counts ``1 - fading`` times as much as
the one after it.  This is blended with the retailer's posts a day spread
over the hours as all retailers' posts are, which steadies retailers with few posts.
``fading`` and the blend are those that would have forecast the last days best.

Posts are counted per retailer and hour first; all further work is on these counts,
which grow with the time covered and not with the posts.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptalk.functions.rules import RuleBook
from shoptalk.functions.text import utc_instant
from shoptalk.plans.inputs import tweets_and_rules
from shoptalk.plans.timeline import current_retail_times
from shoptalk.session import scratch_path

FADING = (0.05, 0.15, 0.3, 0.5, 0.75)
BLENDS = (0.0, 0.25, 0.5, 0.75, 1.0)
#: How many past days the settings are tried on.
TRIED_DAYS = 5

Settings = tuple[float, float]


def hourly_series(raw: DataFrame, book: RuleBook = RuleBook()) -> DataFrame:
    """``(ecomsite, hour, posts)`` over current retail posts; ``hour`` counts from the epoch, UTC."""
    hour = F.floor(F.unix_seconds(utc_instant(F.col("wall"))) / 3600)
    rows = current_retail_times(raw, book)
    return rows.groupBy("ecomsite", hour.alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


def expected_posts(series: DataFrame, first: int, lasts: list[int], settings: list[Settings]) -> DataFrame:
    """``(last, fading, blend, ecomsite, hour, expected)``: forecasts of the 24 hours after each ``last``.

    A forecast reads only the hours up to ``last``.  ``first`` is the first hour of the
    series; days that it cuts short are left out, unless there is no whole one.
    Every retailer of the series gets a row for every hour.
    """
    made = F.array(
        *[
            F.struct(F.lit(last).alias("last"), F.lit(fading).alias("fading"), F.lit(max((last - first + 1) // 24, 1)).alias("days"))
            for last, fading in product(lasts, sorted({s[0] for s in settings}))
        ]
    )
    age = F.col("last") - F.col("hour")
    weight = F.pow(1 - F.col("fading"), F.floor(age / 24))
    # Every retailer has all 24 hours, those without posts with nothing.
    empty = series.select("ecomsite").distinct().select(
        "ecomsite", F.inline(made), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ahead"), F.lit(0.0).alias("part")
    )
    known = series.select("ecomsite", "hour", "posts", F.inline(made)).where((age >= 0) & (age < 24 * F.col("days")))
    parts = known.select("ecomsite", "last", "fading", "days", (23 - age % 24).cast("int").alias("ahead"), (F.col("posts") * weight).alias("part"))
    total_weight = (1 - F.pow(1 - F.col("fading"), F.col("days"))) / F.col("fading")
    own = (
        parts.unionByName(empty)
        .groupBy("ecomsite", "last", "fading", "days", "ahead")
        .agg(F.sum("part").alias("part"))
        .withColumn("own", F.col("part") / total_weight)
    )
    case = ["last", "fading"]
    a_day = F.sum("own").over(Window.partitionBy(*case, "ecomsite"))
    share = F.try_divide(F.sum("own").over(Window.partitionBy(*case, "ahead")), F.sum("own").over(Window.partitionBy(*case)))
    spread = own.withColumn("spread", a_day * F.coalesce(share, F.lit(0.0)))
    blends = F.array(*[F.struct(F.lit(f).alias("f"), F.lit(b).alias("blend")) for f, b in settings])
    return (
        spread.select("*", F.inline(blends))
        .where("f = fading")
        .select(
            *case,
            "blend",
            "ecomsite",
            (F.col("last") + 1 + F.col("ahead")).alias("hour"),
            (F.col("own") * (1 - F.col("blend")) + F.col("spread") * F.col("blend")).alias("expected"),
        )
    )


def squared_errors(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """``forecast`` with ``error``, the squared difference to the posts that came."""
    came = forecast.join(series, ["ecomsite", "hour"], "left")
    return came.withColumn("error", F.pow(F.col("expected") - F.coalesce("posts", F.lit(0)), 2))


def best_settings(series: DataFrame, first: int, last: int) -> Settings:
    """The settings that would have forecast the last days up to ``last`` best."""
    every = list(product(FADING, BLENDS))
    lasts = [last - 24 * d for d in range(1, TRIED_DAYS + 1) if last - 24 * (d + 1) >= first]
    if not lasts:
        return FADING[1], BLENDS[2]
    tried = squared_errors(expected_posts(series, first, lasts, every), series.where(F.col("hour") <= last))
    best = tried.groupBy("fading", "blend").agg(F.sum("error").alias("e")).orderBy("e", "fading", "blend").first()
    return best.fading, best.blend


def forecast_retailer_mentions(
    spark: SparkSession, raw: DataFrame, book: RuleBook, folder: str
) -> tuple[DataFrame, dict]:
    """``(ecomsite, hour_start, posts)`` for the 24 hours after the latest post, and a test of the method.

    The last 24 hours are forecast from those before, settings included.  The sum of
    squared errors is given beside that of repeating the day before, and stored in ``folder``.
    """
    path = os.path.join(folder, "series")
    hourly_series(raw, book).write.mode("overwrite").parquet(path)
    series = spark.read.parquet(path)
    first, last = series.agg(F.min("hour"), F.max("hour")).first()
    if last is None:
        return spark.createDataFrame([], "ecomsite string, hour_start timestamp, posts double"), {}
    day_before = series.where(F.col("hour") <= last - 24)
    chosen = best_settings(day_before, first, last - 24)
    sites = series.select("ecomsite", F.lit(last - 24).alias("hour"), F.lit(0).cast("long").alias("posts")).distinct()
    held = expected_posts(day_before.unionByName(sites), first, [last - 24], [chosen])
    repeated = held.select("ecomsite", "hour").join(
        day_before.select("ecomsite", (F.col("hour") + 24).alias("hour"), F.col("posts").alias("expected")),
        ["ecomsite", "hour"],
        "left",
    )
    errors = {
        name: float(squared_errors(df.fillna(0, ["expected"]), series).agg(F.sum("error")).first()[0])
        for name, df in (("squared_error", held), ("squared_error_day_before", repeated))
    }
    scores = spark.createDataFrame([(errors["squared_error"], errors["squared_error_day_before"])], list(errors))
    scores.write.mode("overwrite").parquet(os.path.join(folder, "metrics"))
    ahead = expected_posts(series, first, [last], [best_settings(series, first, last)])
    return ahead.select(
        "ecomsite", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.col("expected").alias("posts")
    ), errors


def forecast_retailer_mentions_job(spark, folder: str, out: str | None = None) -> DataFrame:
    tweets, book = tweets_and_rules(spark, folder)
    return forecast_retailer_mentions(spark, tweets, book, out or scratch_path(spark, "forecast"))[0]
