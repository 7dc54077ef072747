"""Checks of the viewing star schema for broken references and contradictions between its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import (
    FINITE_SQL,
    MEMBERS_CTE,
    TITLES_CTE,
    VIEWINGS_CTE,
    current_members,
    current_titles,
    finite,
    is_film,
    trim_sql,
    viewings,
    with_ctes,
)
from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table, write_table


def check_viewings(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame, location_dim: DataFrame
) -> DataFrame:
    """Per viewing, a column for each check: true if it fails, false if it passes, null if the check doesn't apply."""
    columns = ["title_id", "member_id", "location_id", "start_date_id", "start_hour_id", "seconds", "started_at"]
    v = viewings(viewing_fact, [*columns, "ingested_at"])
    runtime = F.when(is_film(F.col("content_type")) & (F.col("minutes") > 0), F.col("minutes") * 60)
    titles = current_titles(title_dim).select("title_id", F.col("title_id").alias("title"), runtime.alias("runtime"))
    members = current_members(member_dim).select("member_id", F.col("member_id").alias("member"), "joined_on")
    locations = location_dim.select("location_id", F.col("location_id").alias("location")).distinct()
    v = v.join(titles, "title_id", "left").join(members, "member_id", "left").join(locations, "location_id", "left")

    def check(name, applies, fails):
        return F.when(applies, F.coalesce(fails, F.lit(False))).alias(name)

    every = F.lit(True)
    written = lambda column, pattern: ~F.col(column).eqNullSafe(F.date_format("started_at", pattern))
    return v.select(
        "viewing_id",
        check("unknown_title", F.col("title_id").isNotNull(), F.col("title").isNull()),
        check("unknown_member", F.col("member_id").isNotNull(), F.col("member").isNull()),
        check("unknown_location", F.col("location_id").isNotNull(), F.col("location").isNull()),
        check("wrong_date", every, written("start_date_id", "yyyyMMdd")),
        check("wrong_hour", every, written("start_hour_id", "HH")),
        check("delivered_before_start", every, F.col("ingested_at") < F.col("started_at")),
        check("before_joining", F.col("member").isNotNull(), F.to_date("started_at") < F.col("joined_on")),
        check("longer_than_film", F.col("runtime").isNotNull() & finite(F.col("seconds")), F.col("seconds") > F.col("runtime")),
    )


def failed_checks(checked: DataFrame) -> DataFrame:
    """(viewing_id, check_name) for each check that a viewing fails."""
    names = F.array_compact(F.array(*[F.when(F.col(c), c) for c in checked.columns[1:]]))
    return checked.select("viewing_id", F.explode(names).alias("check_name"))


def audit_summary(checked: DataFrame) -> DataFrame:
    """Per check, the viewings that it applies to and those that fail it."""
    counts = checked.agg(*[
        F.struct(F.lit(c).alias("check_name"), F.count(c).alias("checked"), F.count_if(c).alias("failed")).alias(c)
        for c in checked.columns[1:]
    ])
    return counts.select(F.inline(F.array(*counts.columns)))


def run_audit_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Counts per check. The failing viewings are written to a new folder."""
    read = (tables.viewing_fact, tables.title_dim, tables.member_dim, tables.location_dim)
    checked = saved_table(check_viewings(*[r(spark, root) for r in read]), "checked-viewings")
    write_table(failed_checks(checked), new_work_dir(spark, "failed-checks"))
    return audit_summary(checked)


AUDIT_STAR_SCHEMA_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, MEMBERS_CTE) + f""", films as (
  select title_id, minutes from titles where lower({trim_sql('content_type')}) = 'film' and minutes > 0)
select 'unknown_title' as check_name, count(*) as checked,
  count_if(title_id not in (select title_id from titles where title_id is not null)) as failed
from viewings where title_id is not null
union all select 'unknown_member', count(*),
  count_if(member_id not in (select member_id from members where member_id is not null))
from viewings where member_id is not null
union all select 'unknown_location', count(*),
  count_if(location_id not in (select location_id from location_dim where location_id is not null))
from viewings where location_id is not null
union all select 'wrong_date', count(*), count_if(start_date_id is distinct from strftime(started_at, '%Y%m%d')) from viewings
union all select 'wrong_hour', count(*), count_if(start_hour_id is distinct from strftime(started_at, '%H')) from viewings
union all select 'delivered_before_start', count(*), count_if(ingested_at < started_at) from viewings
union all select 'before_joining', count(*), count_if(started_at::date < joined_on) from viewings join members using (member_id)
union all select 'longer_than_film', count(*), count_if(seconds > 60 * minutes)
from viewings join films using (title_id) where {FINITE_SQL} is not null"""
