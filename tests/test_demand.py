"""Demand forecasts: no look ahead, patterns found, and at least as good as the count two weeks before."""

import datetime as dt
import random

import pytest

from tessera.plans.demand import daily_viewings, forecast_demand, run_viewing_demand_forecast
from tessera.sources import tables
from tests.conftest import data_root

SCHEMA = "country string, day date, viewings long"
FIRST = dt.date(2026, 1, 1)


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
def test_error_is_at_most_that_of_the_count_two_weeks_before(spark, root):
    path = data_root(root)
    fact, locations = tables.viewing_fact(spark, path), tables.location_dim(spark, path)
    counts = {(r.country, r.day): r.viewings for r in daily_viewings(fact, locations).collect()}
    found = run_viewing_demand_forecast(spark, path).collect()
    countries = {r.country for r in locations.collect()}
    last = max(r.started_at for r in fact.select("started_at").collect()).date()
    days = [last - dt.timedelta(days=i) for i in range(14)]
    assert sorted((r.country, r.day) for r in found) == sorted((c, d) for c in countries for d in days)
    assert all(r.viewings == counts.get((r.country, r.day), 0) and r.forecast >= 0 for r in found)
    earlier = [counts.get((r.country, r.day - dt.timedelta(days=14)), 0) for r in found]
    error = sum(abs(r.forecast - r.viewings) for r in found)
    assert error <= sum(abs(e - r.viewings) for e, r in zip(earlier, found, strict=True))


def test_weekly_pattern_is_found_without_looking_ahead(spark):
    rng = random.Random(2)
    count = lambda i: 100 + 80 * (i % 7 == 5) + rng.randrange(5)
    rows = [("FR", FIRST + dt.timedelta(days=i), count(i)) for i in range(70)]
    start = FIRST + dt.timedelta(days=70)
    future = [("FR", start + dt.timedelta(days=i), 10_000) for i in range(14)]
    countries = spark.createDataFrame([("FR",), ("IT",)], "country string")
    made = [
        sorted(map(tuple, forecast_demand(spark.createDataFrame(r, SCHEMA), countries, FIRST, start).collect()))
        for r in (rows, rows + future)
    ]
    assert made[0] == made[1]
    for country, day, forecast in made[0]:
        expected = 0 if country == "IT" else 182 if (day - FIRST).days % 7 == 5 else 102
        assert abs(forecast - expected) < 3


def test_short_history(spark):
    countries = spark.createDataFrame([("FR",)], "country string")
    for rows in ([], [("FR", FIRST, 6)]):
        found = forecast_demand(spark.createDataFrame(rows, SCHEMA), countries, FIRST, FIRST + dt.timedelta(days=2)).collect()
        assert [r.forecast for r in found] == [3.0 if rows else 0.0] * 14
