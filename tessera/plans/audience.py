"""How members watch over time: sittings, load peaks, retention and past plans.

All jobs take clean viewings, each viewing once, as ``load_viewings`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.common import FINITE_SQL, VIEWINGS_CTE, hours_of, viewings, with_ctes
from tessera.sources import tables

LONGEST_SECONDS = 86_400


def played_seconds(seconds: Column) -> Column:
    """Whole seconds that a viewing ran; 0 where the record can't be true (missing,
    not finite, negative or over a day)."""
    return F.when(seconds.between(0, LONGEST_SECONDS), F.floor(seconds)).otherwise(0).cast("int")


def _after(start: Column, seconds: Column) -> Column:
    return start + F.make_dt_interval(secs=seconds)


def member_viewing_sessions(clean: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Each member's viewings in sittings: one starts where nothing ran for longer than the pause."""
    known = clean.filter("member_id is not null").withColumn("played", played_seconds(F.col("seconds")))
    # A session window stays open until the pause after its latest end is over.
    window = F.session_window("started_at", F.make_interval(secs=F.col("played") + pause_seconds))
    return (
        known.withColumn("ended_at", _after(F.col("started_at"), F.col("played")))
        .groupBy("member_id", window)
        .agg(
            F.min("started_at").alias("session_start"),
            F.max("ended_at").alias("session_end"),
            F.count("*").alias("viewings"),
            F.size(F.collect_set("title_id")).cast("long").alias("titles"),
            F.count_if(F.col("completed") == 1).alias("completed"),
        )
        .drop("session_window")
    )


def peak_concurrent_viewings(clean: DataFrame) -> DataFrame:
    """Per day, the most viewings that ran at one moment, and the first such moment.

    Starts and ends are summed per moment, then per minute. Each minute begins with
    what the day's earlier minutes left running, so no task counts through a whole day.
    """
    start, midnight = F.col("started_at"), F.col("day").cast("timestamp_ntz")
    runs = clean.select("started_at", _after(start, played_seconds(F.col("seconds"))).alias("ended_at"))
    days = F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at")))
    parts = runs.withColumn("day", days).select(
        "day", F.greatest(start, midnight).alias("start"), F.col("ended_at").alias("end")
    ).filter("start < end")
    changes = parts.select(
        "day", F.inline(F.array(*[
            F.struct(F.col(at).alias("moment"), F.lit(change).alias("change")) for at, change in (("start", 1), ("end", -1))
        ])),
    ).filter(F.to_date("moment") == F.col("day"))
    moments = changes.groupBy("day", "moment").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("minute", F.date_trunc("minute", "moment").cast("timestamp_ntz"))

    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("net"))
    minutes = minutes.select("day", "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("day", "minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.join(minutes, ["day", "minute"]).withColumn(
        "running", F.col("before") + F.sum("change").over(within)
    )
    top = F.min(F.struct((-F.col("running")).alias("less"), "moment"))
    return running.groupBy("day").agg(top.alias("top")).select(
        "day", (-F.col("top.less")).alias("peak"), F.col("top.moment").alias("peak_at")
    )


def member_retention_by_cohort(clean: DataFrame) -> DataFrame:
    """Of the members who began in the same week, how many watched in each later week."""
    week = F.to_date(F.date_trunc("week", "started_at"))
    weeks = clean.filter("member_id is not null").select("member_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("member_id"))
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count("*").alias("active"))
    )
    # All members of a cohort are active in its first week.
    size = F.max("active").over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "weeks_later", size.alias("cohort_size"), "active", (F.col("active") / size).alias("retention")
    )


def hours_by_plan_at_viewing_time(clean: DataFrame, member_versions: DataFrame) -> DataFrame:
    """Hours per plan that the member had when the viewing started.

    A version holds until the member's next one. Viewings before the first version, or
    of unknown members, are left out. ``since_changed`` counts the viewings whose member
    has another plan now.
    """
    versions = member_versions.select("member_id", "updated_at", "plan").distinct()
    in_time = Window.partitionBy("member_id").orderBy("updated_at")
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    periods = versions.select(
        "member_id",
        "plan",
        F.col("updated_at").alias("since"),
        F.lead("updated_at").over(in_time).alias("until"),
        F.last("plan").over(whole).alias("plan_now"),
    )
    holds = (F.col("started_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("started_at") < F.col("until")))
    return clean.join(periods, "member_id").filter(holds).groupBy("plan").agg(
        F.count("*").alias("viewings"),
        F.count_distinct("member_id").alias("members"),
        hours_of(F.col("seconds")).alias("hours"),
        F.count_if(F.col("plan") != F.col("plan_now")).alias("since_changed"),
    )


def run_member_viewing_sessions(spark, root):
    columns = ["member_id", "title_id", "started_at", "seconds", "completed"]
    return member_viewing_sessions(viewings(tables.viewing_fact(spark, root), columns))


def run_peak_concurrent_viewings(spark, root):
    return peak_concurrent_viewings(viewings(tables.viewing_fact(spark, root), ["started_at", "seconds"]))


def run_member_retention_by_cohort(spark, root):
    return member_retention_by_cohort(viewings(tables.viewing_fact(spark, root), ["member_id", "started_at"]))


def run_hours_by_plan_at_viewing_time(spark, root):
    clean = viewings(tables.viewing_fact(spark, root), ["member_id", "started_at", "seconds"])
    return hours_by_plan_at_viewing_time(clean, tables.member_dim(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_RUNS_CTE = f"""runs as (
  select *, started_at + to_seconds(case when isfinite(seconds) and seconds between 0 and {LONGEST_SECONDS}
                                         then cast(floor(seconds) as int) else 0 end) as ended_at
  from viewings)"""

MEMBER_VIEWING_SESSIONS_SQL = with_ctes(VIEWINGS_CTE, _RUNS_CTE) + """, marked as (
  select *, case when started_at <= max(ended_at) over (
      partition by member_id order by started_at, viewing_id rows between unbounded preceding and 1 preceding
    ) + interval 30 minutes then 0 else 1 end as opens
  from runs where member_id is not null),
numbered as (
  select *, sum(opens) over (partition by member_id order by started_at, viewing_id
                             rows unbounded preceding) as session from marked)
select member_id, min(started_at) as session_start, max(ended_at) as session_end, count(*) as viewings,
       count(distinct title_id) as titles, count(*) filter (where completed = 1) as completed
from numbered group by member_id, session"""

PEAK_CONCURRENT_VIEWINGS_SQL = with_ctes(VIEWINGS_CTE, _RUNS_CTE) + """, parts as (
  select cast(started_at as date) as day, started_at as s, ended_at as e from runs where ended_at > started_at
  union all
  select cast(ended_at as date), cast(cast(ended_at as date) as timestamp), ended_at from runs
  where cast(ended_at as date) > cast(started_at as date) and ended_at > cast(cast(ended_at as date) as timestamp)),
changes as (
  select day, moment, sum(n) as n from (
    select day, s as moment, 1 as n from parts union all select day, e, -1 from parts) group by 1, 2),
running as (select day, moment, sum(n) over (partition by day order by moment) as running from changes)
select day, cast(running as bigint) as peak, moment as peak_at from running
qualify row_number() over (partition by day order by running desc, moment) = 1"""

MEMBER_RETENTION_BY_COHORT_SQL = with_ctes(VIEWINGS_CTE) + """, weeks as (
  select distinct member_id, cast(date_trunc('week', started_at) as date) as week
  from viewings where member_id is not null),
cohorts as (select member_id, min(week) as cohort_week from weeks group by 1),
sizes as (select cohort_week, count(*) as cohort_size from cohorts group by 1)
select cohort_week, cast((week - cohort_week) // 7 as int) as weeks_later, any_value(cohort_size) as cohort_size,
       count(*) as active, count(*) / any_value(cohort_size) as retention
from weeks join cohorts using (member_id) join sizes using (cohort_week) group by 1, 2"""

HOURS_BY_PLAN_AT_VIEWING_TIME_SQL = with_ctes(VIEWINGS_CTE) + f""", held as (
  select v.viewing_id, v.member_id, v.seconds, m.plan
  from viewings v asof join (select distinct member_id, updated_at, plan from member_dim) m
    on v.member_id = m.member_id and v.started_at >= m.updated_at),
latest as (select member_id, arg_max(plan, updated_at) as plan_now from member_dim group by 1)
select plan, count(*) as viewings, count(distinct member_id) as members, sum({FINITE_SQL}) / 3600.0 as hours,
       count(*) filter (where plan <> plan_now) as since_changed
from held join latest using (member_id) group by plan"""
