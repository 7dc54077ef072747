"""Daily viewings per viewing country, forecast two weeks ahead.

Several simple forecasts compete: the mean of the same weekday and the mean of
all days over some past weeks, and the count two weeks before. The one with the
least error in past fortnights is used, so weekly patterns count where there are
any and don't add noise where there are none. The fact table is read once, for
daily counts; the rest works on one row per country and day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import viewings
from tessera.sources import tables
from tessera.sources.sinks import saved_table

AHEAD = 14
# Weeks of the past that a mean may cover.
WEEKS = (2, 4, 8, 12)
# Past fortnights in which forecasts compete.
TRIALS = 2


def daily_viewings(viewing_fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """(country, day, viewings) for days with any; null and unknown locations drop."""
    started = viewings(viewing_fact, ["location_id", "started_at"]).withColumn("day", F.to_date("started_at"))
    per_location = started.groupBy("location_id", "day").agg(F.count("*").alias("viewings"))
    named = per_location.join(location_dim.select("location_id", "country"), "location_id")
    return named.groupBy("country", "day").agg(F.sum("viewings").alias("viewings"))


def candidate_forecasts(counts: DataFrame, countries: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """(country, day, and a column per forecast) for the fortnight from ``start``, made
    of counts from ``first`` to the day before ``start`` only."""
    known = max((start - first).days, 1)
    age = F.date_diff(F.lit(start), F.col("day"))
    past = counts.withColumn("age", age).filter("age > 0").withColumn("weekday", F.pmod(-F.col("age"), F.lit(7)))
    recent = lambda weeks: F.sum(F.when(F.col("age") <= 7 * weeks, F.col("viewings")))
    same = past.groupBy("country", "weekday").agg(
        *[(recent(w) / max(1, min(w, known // 7))).alias(f"weekday_{w}") for w in WEEKS]
    )
    level = past.groupBy("country").agg(*[(recent(w) / min(7 * w, known)).alias(f"level_{w}") for w in WEEKS])
    before = past.select("country", F.date_add("day", AHEAD).alias("day"), F.col("viewings").cast("double").alias("before"))
    ahead = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=AHEAD - 1)))
    days = countries.select("country", F.explode(ahead).alias("day"))
    days = days.withColumn("weekday", F.pmod(F.date_diff("day", F.lit(start)), F.lit(7)))
    found = days.join(same, ["country", "weekday"], "left").join(level, "country", "left").join(before, ["country", "day"], "left")
    return found.drop("weekday").fillna(0.0)


def forecast_demand(counts: DataFrame, countries: DataFrame, first: dt.date, start: dt.date) -> DataFrame:
    """(country, day, forecast) for the fortnight from ``start``, from earlier counts only."""
    errors: dict[str, float] = {}
    for trial in range(1, TRIALS + 1):
        past = start - dt.timedelta(days=AHEAD * trial)
        if past - dt.timedelta(days=AHEAD) < first:
            break
        made = candidate_forecasts(counts, countries, first, past)
        names = made.columns[2:]
        held = made.join(counts, ["country", "day"], "left").fillna(0, "viewings")
        row = held.agg(*[F.sum(F.abs(F.col(n) - F.col("viewings"))).alias(n) for n in names]).first()
        errors = {n: errors.get(n, 0.0) + (row[n] or 0.0) for n in names}
    best = min(errors, key=errors.get) if errors else f"level_{WEEKS[-1]}"
    return candidate_forecasts(counts, countries, first, start).select("country", "day", F.col(best).alias("forecast"))


def run_viewing_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The last fortnight's viewings with their forecast. The next fortnight's is written."""
    fact, locations = tables.viewing_fact(spark, root), tables.location_dim(spark, root)
    counts = saved_table(daily_viewings(fact, locations), "daily-viewings")
    countries = locations.select("country").distinct()
    day = F.to_date("started_at")
    first, last = fact.agg(F.min(day), F.max(day)).first()
    if last is None:
        return counts.select("country", "day", "viewings", F.lit(0.0).alias("forecast"))
    start = last - dt.timedelta(days=AHEAD - 1)
    held_out = forecast_demand(counts, countries, first, start).join(counts, ["country", "day"], "left").fillna(0, "viewings")
    saved_table(forecast_demand(counts, countries, first, last + dt.timedelta(days=1)), "demand-forecast")
    error = held_out.agg(F.sum(F.abs(F.col("forecast") - F.col("viewings")))).first()[0]
    logging.getLogger(__name__).info("held-out error over %d days: %.1f viewings", AHEAD, error or 0.0)
    return held_out.select("country", "day", "viewings", "forecast")
