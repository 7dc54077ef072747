"""Active members of any period, from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's members. Sketches of several days
combine into that of the period, in which a member counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import tables
from tessera.sources.sinks import saved_table

# Sketches of 2^14 registers: up to 16 KB a day, standard error 0.8 %.
REGISTER_BITS = 14


def daily_members(viewing_fact: DataFrame) -> DataFrame:
    """(day, members): a sketch of the members who started a viewing on each day."""
    active = viewing_fact.filter("member_id is not null and started_at is not null")
    return active.groupBy(F.to_date("started_at").alias("day")).agg(
        F.hll_sketch_agg("member_id", F.lit(REGISTER_BITS)).alias("members")
    )


def viewers_in_periods(summaries: DataFrame, lengths: Sequence[int] = (7, 28)) -> DataFrame:
    """Approximate number of members active in the periods of ``lengths`` days that end
    with each summarised day. Reads the summaries only."""
    lasting = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    each = summaries.select("day", "members", lasting)
    # A day counts in the periods that end with it or up to days - 1 later.
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day")
    periods = each.select("days", "members", ends).groupBy("last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).cast("double").alias("approx_members")
    )
    return periods.join(summaries.select(F.col("day").alias("last_day")), "last_day", "left_semi")


def run_viewers_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    return viewers_in_periods(saved_table(daily_members(tables.viewing_fact(spark, root)), "daily-members"))
