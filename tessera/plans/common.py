"""Building blocks shared by the viewing jobs: one row per viewing, current
dimension rows, and the genre and country rules.

SQL fragments below state the same definitions for DuckDB; the per-job SQL
constants are assembled from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import missing_to_null, trim_control
from tessera.operators.versions import first_deliveries, latest_version


def finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    return F.when(finite(c), c)


def hours_of(seconds: Column) -> Column:
    """Sum of the finite seconds, in hours; null when none is finite."""
    return F.sum(finite_or_null(seconds)) / 3600.0


def viewings(viewing_fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each viewing once, with ``columns`` of its first delivery."""
    return first_deliveries(viewing_fact, ["viewing_id", *columns])


def current_titles(title_dim: DataFrame) -> DataFrame:
    return latest_version(title_dim, "title_id")


def current_members(member_dim: DataFrame) -> DataFrame:
    return latest_version(member_dim, "member_id")


def titles_with_genre(title_dim: DataFrame) -> DataFrame:
    """(title_id, genre) for current titles whose trimmed genre is present."""
    t = current_titles(title_dim).select("title_id", missing_to_null("genre").alias("genre"))
    return t.filter(F.col("genre").isNotNull())


def members_with_country(member_dim: DataFrame) -> DataFrame:
    """(member_id, country) for current members whose trimmed country is present."""
    m = current_members(member_dim).select("member_id", missing_to_null("country").alias("country"))
    return m.filter(F.col("country").isNotNull())


def named_titles(title_dim: DataFrame) -> DataFrame:
    """Current titles whose title is not blank, with the title trimmed."""
    t = current_titles(title_dim).withColumn("title", trim_control("title"))
    return t.filter(F.col("title").isNotNull() & (F.col("title") != ""))


def is_film(content_type: Column) -> Column:
    return F.lower(trim_control(content_type)) == "film"


def completion_counts(completed: Column) -> list[Column]:
    """``completed`` (flag equal to 1) and ``total`` counts for a group."""
    return [
        F.count_if(completed == 1).alias("completed"),
        F.count(F.lit(1)).alias("total"),
    ]


def rate(completed: str = "completed", total: str = "total") -> Column:
    return (F.col(completed) * 100.0 / F.col(total)).alias("rate")


# DuckDB fragments (CTEs) with the same definitions.
TRIM_SQL = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def trim_sql(x: str) -> str:
    return TRIM_SQL.format(x=x)


def missing_sql(x: str) -> str:
    t = trim_sql(x)
    return f"case when {t} <> '' and upper({t}) <> 'NULL' then {t} end"


VIEWINGS_CTE = """viewings as (
  select viewing_id,
         arg_min_null(member_id, ingested_at) as member_id,
         arg_min_null(title_id, ingested_at) as title_id,
         arg_min_null(device_id, ingested_at) as device_id,
         arg_min_null(location_id, ingested_at) as location_id,
         arg_min_null(start_date_id, ingested_at) as start_date_id,
         arg_min_null(start_hour_id, ingested_at) as start_hour_id,
         arg_min_null(seconds, ingested_at) as seconds,
         arg_min_null(completed, ingested_at) as completed,
         arg_min_null(viewing_cost, ingested_at) as viewing_cost,
         arg_min_null(started_at, ingested_at) as started_at,
         min(ingested_at) as ingested_at
  from viewing_fact group by viewing_id)"""

TITLES_CTE = """titles as (
  select * from title_dim
  qualify row_number() over (partition by title_id order by updated_at desc) = 1)"""

MEMBERS_CTE = """members as (
  select * from member_dim
  qualify row_number() over (partition by member_id order by updated_at desc) = 1)"""

GENRES_CTE = f"""genres as (
  select title_id, {missing_sql('genre')} as genre from titles
  where {missing_sql('genre')} is not null)"""

COUNTRIES_CTE = f"""countries as (
  select member_id, {missing_sql('country')} as country from members
  where {missing_sql('country')} is not null)"""

NAMED_TITLES_CTE = f"""named as (
  select title_id, {trim_sql('title')} as title, content_type, minutes from titles
  where {trim_sql('title')} <> '')"""

FINITE_SQL = "case when isfinite(seconds) then seconds end"


def with_ctes(*ctes: str) -> str:
    return "with " + ",\n".join(ctes) + "\n"
