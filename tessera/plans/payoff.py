"""How fast films pay off: the day on which each first earned a star rating for its cost per hour watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.costs import production_cost, stars
from tessera.plans.common import (
    NAMED_TITLES_CTE,
    TITLES_CTE,
    VIEWINGS_CTE,
    finite,
    is_film,
    named_titles,
    trim_sql,
    viewings,
    with_ctes,
)
from tessera.sources import tables


def film_payoff_dates(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """Per film and rating from 2 to 5 stars, the first day whose end saw at least that rating.

    Viewings are summed up per film and day first, so that the running total of even
    the most watched film has one row per day. A rating once reached stays, whatever
    corrections with negative seconds follow.
    """
    usable = viewings(viewing_fact, ["title_id", "seconds", "started_at"]).filter(
        F.col("title_id").isNotNull() & finite(F.col("seconds")) & (F.col("seconds") != 0)
    )
    daily = usable.groupBy("title_id", F.to_date("started_at").alias("day")).agg(F.sum("seconds").alias("seconds"))
    cost = production_cost(F.col("title_id"), F.col("minutes"))
    films = named_titles(title_dim).filter(is_film(F.col("content_type")) & (cost > 0))
    so_far = Window.partitionBy("title_id").orderBy("day")
    running = daily.join(films.select("title_id", cost.alias("cost")), "title_id").select(
        "title_id",
        "cost",
        "day",
        (F.sum("seconds").over(so_far) / 3600.0).alias("hours"),
        F.min("day").over(so_far).alias("first_day"),
    )
    earned = running.filter("hours > 0").withColumn("earned", stars(F.col("cost") / F.col("hours"))).filter("earned >= 2")
    per_star = earned.withColumn("stars", F.explode(F.sequence(F.lit(2), "earned")))
    reached = per_star.groupBy("title_id", "stars").agg(
        F.min("day").alias("reached_on"), F.min_by("hours", "day").alias("hours"), F.min("first_day").alias("first_day")
    )
    return reached.select("title_id", "stars", "reached_on", "hours", F.date_diff("reached_on", "first_day").alias("days"))


def run_film_payoff_dates(spark: SparkSession, root: str) -> DataFrame:
    return film_payoff_dates(tables.viewing_fact(spark, root), tables.title_dim(spark, root))


FILM_PAYOFF_DATES_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE) + f""", films as (
  select title_id, case
    when minutes is not null then minutes * case when title_id < 20 then 500000.0 when title_id < 50 then 750000.0 else 1000000.0 end
    when title_id < 20 then 25000000.0 when title_id < 50 then 50000000.0 when title_id < 100 then 75000000.0
    else 100000000.0 end as cost
  from named where lower({trim_sql('content_type')}) = 'film'),
daily as (
  select title_id, started_at::date as day, sum(seconds) as seconds from viewings
  where title_id is not null and isfinite(seconds) and seconds <> 0 group by all),
running as (
  select title_id, cost, day, sum(seconds) over w / 3600.0 as hours, min(day) over w as first_day
  from daily join films using (title_id) where cost > 0 window w as (partition by title_id order by day)),
bounds(stars, bound) as (values (2, 500000.0), (3, 100000.0), (4, 50000.0), (5, 10000.0))
select title_id, stars, min(day) as reached_on, arg_min(hours, day) as hours,
  cast(min(day) - min(first_day) as int) as days
from running, bounds where hours > 0 and cost / hours < bound group by title_id, stars"""
