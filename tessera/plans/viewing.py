"""Viewing star-schema jobs: clean fact and dimension tables, hours watched,
rankings, completion rates and activity profiles.

Where a result is per title, the fact table is aggregated per title before it
meets the title dimension, so the join sees one row per title. Where a result
is grouped by a dimension attribute (country, plan, genre), the fact joins the
dimension directly and the partial aggregate after the join combines rows
map-side, which saves a shuffle of the fact by member. Every aggregation is
partial first, which absorbs hot titles and members before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.costs import production_cost, stars
from tessera.functions.text import trim_control
from tessera.operators.ranking import keep_order, top_n, top_n_per_group
from tessera.plans.common import (
    COUNTRIES_CTE,
    FINITE_SQL,
    GENRES_CTE,
    MEMBERS_CTE,
    NAMED_TITLES_CTE,
    TITLES_CTE,
    VIEWINGS_CTE,
    completion_counts,
    current_members,
    current_titles,
    finite,
    finite_or_null,
    hours_of,
    is_film,
    members_with_country,
    missing_sql,
    named_titles,
    rate,
    titles_with_genre,
    trim_sql,
    viewings,
    with_ctes,
)
from tessera.schemas import VIEWING_FACT
from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table, write_lines, write_tsv

# ---------------------------------------------------------------------------
# Clean tables


def load_viewings(viewing_fact: DataFrame) -> DataFrame:
    """Each viewing once, all columns of its first delivery (earliest ingested_at)."""
    return viewings(viewing_fact, [c for c in VIEWING_FACT.fieldNames() if c != "viewing_id"])


def viewing_quarantine(viewing_fact: DataFrame) -> DataFrame:
    """Viewings no title-hours job can use, with the first failing reason."""
    v = viewings(viewing_fact, ["title_id", "seconds"])
    reason = (
        F.when(F.col("title_id").isNull(), "no_title")
        .when(~finite(F.col("seconds")), "no_seconds")
        .when(F.col("seconds") == 0, "zero_seconds")
    )
    return v.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def title_dim_current(title_dim: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per title id: the latest version, exactly as stored.

    With the table of an earlier run as ``current``, new versions are merged into it:
    titles are added or replaced by later versions, and the others stay.
    """
    return current_titles(current.unionByName(title_dim) if current else title_dim)


def member_dim_current(member_dim: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per member id: the latest profile version, exactly as stored, merged
    into the table of an earlier run if ``current`` has it."""
    return current_members(current.unionByName(member_dim) if current else member_dim)


def first_viewing_per_member_title(viewing_fact: DataFrame) -> DataFrame:
    """Per (member, title), the viewing with the smallest viewing id."""
    v = viewings(viewing_fact, ["member_id", "title_id", "completed", "seconds", "started_at"])
    v = v.filter(F.col("member_id").isNotNull() & F.col("title_id").isNotNull())
    kept = ["completed", "seconds", "started_at"]
    return v.groupBy("member_id", "title_id").agg(
        F.min("viewing_id").alias("viewing_id"),
        *[F.min_by(c, "viewing_id").alias(c) for c in kept],
    )


# ---------------------------------------------------------------------------
# Hours watched and rankings


def title_totals(viewing_fact: DataFrame, nonzero: bool = False) -> DataFrame:
    """Per title id: viewings and summed finite seconds (``total``)."""
    v = viewings(viewing_fact, ["title_id", "seconds"]).filter(
        F.col("title_id").isNotNull() & finite(F.col("seconds"))
    )
    if nonzero:
        v = v.filter(F.col("seconds") != 0)
    return v.groupBy("title_id").agg(F.sum("seconds").alias("total"))


def top_titles_by_hours(
    viewing_fact: DataFrame, title_dim: DataFrame, n: int = 100, keep: str = "best"
) -> DataFrame:
    """The n titles with most hours watched, ties by title id, ranked 1..n.

    ``keep="worst"`` keeps the n titles with the fewest hours instead, still
    ranked most-watched first.
    """
    totals = title_totals(viewing_fact).filter(F.col("total") > 0)
    titles = named_titles(title_dim).select("title_id", "title")
    joined = totals.join(titles, "title_id").withColumn("hours", F.col("total") / 3600.0)
    best = [F.col("hours").desc(), F.col("title_id")]
    worst = [F.col("hours"), F.col("title_id").desc()]
    ranked = top_n(joined, best, n, pick=keep_order(best, worst, keep))
    return ranked.select("rank", "title_id", "title", "hours")


def hours_per_title(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """Viewings and hours for every catalogued title that was viewed."""
    v = viewings(viewing_fact, ["title_id", "seconds"]).filter(F.col("title_id").isNotNull())
    per_title = v.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("viewings"), hours_of(F.col("seconds")).alias("hours")
    )
    titles = current_titles(title_dim).select("title_id", "title")
    return per_title.join(titles, "title_id").select("title_id", "title", "viewings", "hours")


def top_titles_per_genre(viewing_fact: DataFrame, title_dim: DataFrame, n: int = 10) -> DataFrame:
    """Per primary genre, the n titles with most hours, ranked 1..n."""
    totals = title_totals(viewing_fact).filter(F.col("total") > 0)
    titles = named_titles(title_dim).select("title_id", "title").join(
        titles_with_genre(title_dim), "title_id"
    )
    joined = totals.join(titles, "title_id").withColumn(
        "hours", F.col("total") / 3600.0
    )
    ranked = top_n_per_group(joined, ["genre"], [F.col("hours").desc(), F.col("title_id")], n)
    return ranked.select("genre", "rank", "title_id", "title", "hours")


def top_titles_per_country(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame, n: int = 10
) -> DataFrame:
    """Per member home country, the n titles with most hours, ranked 1..n."""
    v = viewings(viewing_fact, ["member_id", "title_id", "seconds"]).filter(
        F.col("title_id").isNotNull() & F.col("member_id").isNotNull() & finite(F.col("seconds"))
    )
    # Straight to (country, title): the partial aggregate after the member
    # join combines rows map-side, so no per-member shuffle is needed first.
    by_country = (
        v.join(members_with_country(member_dim), "member_id")
        .groupBy("country", "title_id")
        .agg(F.sum("seconds").alias("total"))
        .filter(F.col("total") > 0)
    )
    titles = named_titles(title_dim).select("title_id", "title")
    joined = by_country.join(titles, "title_id").withColumn("hours", F.col("total") / 3600.0)
    ranked = top_n_per_group(joined, ["country"], [F.col("hours").desc(), F.col("title_id")], n)
    return ranked.select("country", "rank", "title_id", "title", "hours")


# ---------------------------------------------------------------------------
# Production cost per hour watched


def film_cost_estimates(title_dim: DataFrame) -> DataFrame:
    """Estimated production cost of every current film."""
    films = current_titles(title_dim).filter(is_film(F.col("content_type")))
    return films.select(
        "title_id", "minutes", production_cost(F.col("title_id"), F.col("minutes")).alias("cost")
    )


def film_costs_per_hour(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """Every watched film with hours, cost, cost per hour and stars; no limit."""
    totals = title_totals(viewing_fact, nonzero=True).withColumn("hours", F.col("total") / 3600.0)
    totals = totals.filter(F.col("hours") > 0)
    films = named_titles(title_dim).filter(is_film(F.col("content_type")))
    films = films.select(
        "title_id", "title", production_cost(F.col("title_id"), F.col("minutes")).alias("cost")
    ).filter(F.col("cost") > 0)
    joined = totals.join(films, "title_id")
    per_hour = joined.withColumn("cost_per_hour", F.col("cost") / F.col("hours"))
    return per_hour.withColumn("stars", stars(F.col("cost_per_hour")))


def cost_per_hour_films(
    viewing_fact: DataFrame, title_dim: DataFrame, n: int = 100, keep: str = "best"
) -> DataFrame:
    """The n films with the lowest production cost per hour watched, ranked.

    ``keep="worst"`` keeps the n most expensive films per hour instead, still
    ranked cheapest first.
    """
    best = [F.col("cost_per_hour"), F.col("title_id")]
    worst = [F.col("cost_per_hour").desc(), F.col("title_id").desc()]
    ranked = top_n(
        film_costs_per_hour(viewing_fact, title_dim), best, n, pick=keep_order(best, worst, keep)
    )
    return ranked.select("rank", "title_id", "title", "hours", "cost", "cost_per_hour", "stars")


def cost_per_hour_summary(ranked: DataFrame) -> DataFrame:
    """One row over the ranked films: count, unweighted mean ratio, totals, best, worst."""
    return ranked.agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("cost_per_hour").alias("mean_cost_per_hour"),
        F.sum("cost").alias("total_cost"),
        F.sum("hours").alias("total_hours"),
        F.min_by("title", "rank").alias("best_title"),
        F.min_by("cost_per_hour", "rank").alias("best_cost_per_hour"),
        F.max_by("title", "rank").alias("worst_title"),
        F.max_by("cost_per_hour", "rank").alias("worst_cost_per_hour"),
    )


def films_left_out(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """One row: films of the catalogue, and how many can't be ranked by cost, by the first reason that holds."""
    films = current_titles(title_dim).filter(is_film(F.col("content_type")))
    seen = films.join(title_totals(viewing_fact, nonzero=True), "title_id", "left")
    unnamed = F.coalesce(trim_control("title"), F.lit("")) == ""
    unwatched = F.coalesce("total", F.lit(0.0)) <= 0
    free = production_cost(F.col("title_id"), F.col("minutes")) <= 0
    return seen.agg(
        F.count("*").alias("films"),
        F.count_if(unnamed).alias("unnamed"),
        F.count_if(~unnamed & unwatched).alias("unwatched"),
        F.count_if(~unnamed & ~unwatched & free).alias("free"),
    )


def films_by_star_band(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """Number of watched films per star band, before any top-n limit."""
    films = film_costs_per_hour(viewing_fact, title_dim)
    return films.groupBy(F.col("stars").cast("int").alias("stars")).agg(
        F.count(F.lit(1)).alias("films")
    )


# ---------------------------------------------------------------------------
# Completion rates


def _completion_viewings(viewing_fact: DataFrame, once_per_member: bool) -> DataFrame:
    """Viewings with a title and a member, as (member_id, title_id, completed, total)."""
    v = viewings(viewing_fact, ["member_id", "title_id", "completed"]).filter(
        F.col("member_id").isNotNull() & F.col("title_id").isNotNull()
    )
    pairs = v.groupBy("member_id", "title_id")
    if once_per_member:
        first = pairs.agg(F.min_by("completed", "viewing_id").alias("flag"))
        return first.select(
            "member_id",
            "title_id",
            F.when(F.col("flag") == 1, 1).otherwise(0).cast("long").alias("completed"),
            F.lit(1).cast("long").alias("total"),
        )
    return pairs.agg(*completion_counts(F.col("completed")))


def completion_groups(
    viewing_fact: DataFrame,
    title_dim: DataFrame,
    member_dim: DataFrame,
    once_per_member: bool = True,
) -> DataFrame:
    """(genre, country, completed, total) over every counted viewing.

    Viewings whose title has no genre or whose member has no country are kept
    under a null genre or country, so one small table answers both the rates
    (groups with both) and the coverage counts (all groups). The fact table
    is read and deduplicated once for both.
    """
    pairs = _completion_viewings(viewing_fact, once_per_member)
    genres = titles_with_genre(title_dim)
    countries = members_with_country(member_dim)
    matched = pairs.join(genres, "title_id", "left").join(countries, "member_id", "left")
    return matched.groupBy("genre", "country").agg(
        F.sum("completed").alias("completed"), F.sum("total").alias("total")
    )


def rates_of_groups(groups: DataFrame) -> DataFrame:
    """Completion rate of the groups that have both a genre and a country."""
    both = groups.filter(F.col("genre").isNotNull() & F.col("country").isNotNull())
    return both.select("genre", "country", "completed", "total", rate())


def coverage_of_groups(groups: DataFrame, title_dim: DataFrame, member_dim: DataFrame) -> DataFrame:
    """One row: titles with a genre, members with a country, viewings, matched, groups."""
    both = F.col("genre").isNotNull() & F.col("country").isNotNull()
    counted = groups.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("viewings"),
        F.coalesce(F.sum(F.when(both, F.col("total"))), F.lit(0)).alias("matched"),
        F.count_if(both).alias("groups"),
    )
    genres = titles_with_genre(title_dim).agg(F.count(F.lit(1)).alias("titles_with_genre"))
    countries = members_with_country(member_dim).agg(
        F.count(F.lit(1)).alias("members_with_country")
    )
    # Stack the one-row aggregates, then fold them into a single row.
    names = ["titles_with_genre", "members_with_country", "viewings", "matched", "groups"]
    stacked = genres.unionByName(countries, allowMissingColumns=True).unionByName(
        counted, allowMissingColumns=True
    )
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def completion_rate_by_genre_country(
    viewing_fact: DataFrame,
    title_dim: DataFrame,
    member_dim: DataFrame,
    once_per_member: bool = True,
) -> DataFrame:
    """Share of completed viewings per primary genre and member home country.

    With ``once_per_member`` only the first viewing (smallest viewing id) of
    each (member, title) pair counts; otherwise every viewing counts.
    """
    return rates_of_groups(completion_groups(viewing_fact, title_dim, member_dim, once_per_member))


def completion_rate_every_viewing(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame
) -> DataFrame:
    return completion_rate_by_genre_country(viewing_fact, title_dim, member_dim, False)


def completion_coverage_summary(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame
) -> DataFrame:
    """One row: titles with a genre, members with a country, viewings, matched, groups."""
    groups = completion_groups(viewing_fact, title_dim, member_dim, True)
    return coverage_of_groups(groups, title_dim, member_dim)


def completion_rate_by_device(viewing_fact: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["device_id", "completed"]).filter(F.col("device_id").isNotNull())
    g = v.groupBy("device_id").agg(*completion_counts(F.col("completed")))
    return g.select("device_id", "completed", "total", rate())


def completion_rate_by_plan_age_band(viewing_fact: DataFrame, member_dim: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["member_id", "completed"]).filter(F.col("member_id").isNotNull())
    members = current_members(member_dim).select("member_id", "plan", "age_band")
    g = v.join(members, "member_id").groupBy("plan", "age_band").agg(
        *completion_counts(F.col("completed"))
    )
    return g.select("plan", "age_band", "completed", "total", rate())


# ---------------------------------------------------------------------------
# Activity profiles


def hours_by_genre_country(
    viewing_fact: DataFrame, title_dim: DataFrame, member_dim: DataFrame
) -> DataFrame:
    """Viewings, distinct members and hours per primary genre and home country."""
    v = viewings(viewing_fact, ["member_id", "title_id", "seconds"]).filter(
        F.col("member_id").isNotNull() & F.col("title_id").isNotNull()
    )
    with_genre = v.join(titles_with_genre(title_dim), "title_id")
    per_member = with_genre.groupBy("member_id", "genre").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.sum(finite_or_null(F.col("seconds"))).alias("total"),
    )
    matched = per_member.join(members_with_country(member_dim), "member_id")
    g = matched.groupBy("genre", "country").agg(
        F.sum("viewings").alias("viewings"),
        F.count(F.lit(1)).alias("members"),
        (F.sum("total") / 3600.0).alias("hours"),
    )
    return g.select("genre", "country", "viewings", "members", "hours")


def viewing_cost_by_start_hour(viewing_fact: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["start_hour_id", "seconds", "viewing_cost"])
    g = v.groupBy(trim_control("start_hour_id").alias("start_hour_id")).agg(
        F.count(F.lit(1)).alias("viewings"),
        F.sum("viewing_cost").alias("total_cost"),
        hours_of(F.col("seconds")).alias("hours"),
    )
    cph = F.when((F.col("hours") > 0) & F.col("total_cost").isNotNull(), F.col("total_cost") / F.col("hours"))
    return g.withColumn("cost_per_hour", cph)


def daily_viewing_activity(viewing_fact: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["member_id", "seconds", "completed", "started_at"])
    return v.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("viewings"),
        F.count_distinct("member_id").alias("members"),
        hours_of(F.col("seconds")).alias("hours"),
        F.count_if(F.col("completed") == 1).alias("completed"),
    )


def member_viewing_summary(viewing_fact: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["member_id", "title_id", "seconds", "completed", "started_at"])
    v = v.filter(F.col("member_id").isNotNull())
    return v.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.count_distinct("title_id").alias("titles"),
        hours_of(F.col("seconds")).alias("hours"),
        F.count_if(F.col("completed") == 1).alias("completed"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def hours_by_location_country(viewing_fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["location_id", "seconds", "viewing_cost"]).filter(
        F.col("location_id").isNotNull()
    )
    per_location = v.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.sum(finite_or_null(F.col("seconds"))).alias("total"),
        F.sum("viewing_cost").alias("cost"),
    )
    locations = location_dim.select("location_id", "country", "population")
    population = locations.groupBy("country").agg(F.sum("population").alias("people"))
    by_country = (
        per_location.join(locations, "location_id")
        .groupBy("country")
        .agg(
            F.sum("viewings").alias("viewings"),
            (F.sum("total") / 3600.0).alias("hours"),
            F.sum("cost").alias("total_cost"),
        )
        .join(population, "country")
    )
    return by_country.select(
        "country",
        "viewings",
        "hours",
        "total_cost",
        (F.col("hours") * 1_000_000.0 / F.col("people")).alias("hours_per_million_people"),
    )


def repeat_viewers_per_title(viewing_fact: DataFrame) -> DataFrame:
    v = viewings(viewing_fact, ["member_id", "title_id"]).filter(
        F.col("member_id").isNotNull() & F.col("title_id").isNotNull()
    )
    pairs = v.groupBy("title_id", "member_id").agg(F.count(F.lit(1)).alias("n"))
    g = pairs.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("n") >= 2).alias("repeat_members")
    )
    return g.withColumn("repeat_share", F.col("repeat_members") / F.col("members"))


LAG_BANDS = (("under_1h", 3600), ("1h_to_1d", 86_400), ("1d_to_3d", 259_200))


def ingestion_lag_profile(viewing_fact: DataFrame) -> DataFrame:
    """Viewings per band of delay between start and first delivery."""
    per_viewing = viewing_fact.groupBy("viewing_id").agg(
        F.min_by("started_at", "ingested_at").alias("started_at"),
        F.min("ingested_at").alias("first_ingested"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("first_ingested"))
    band = F.when(F.col("lag_us") < LAG_BANDS[0][1] * 1_000_000, LAG_BANDS[0][0])
    for name, bound in LAG_BANDS[1:]:
        band = band.when(F.col("lag_us") < bound * 1_000_000, name)
    band = band.otherwise("over_3d")
    lagged = per_viewing.withColumn("lag_us", lag_us).withColumn("band", band)
    return lagged.groupBy("band").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"),
        F.expr("max(lag_us) div 1000000").alias("max_lag_seconds"),
    )


def catalog_by_content_type(title_dim: DataFrame) -> DataFrame:
    from tessera.functions.text import missing_to_null

    t = current_titles(title_dim)
    return t.groupBy(F.lower(trim_control("content_type")).alias("content_type")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(missing_to_null("genre").isNull()).alias("missing_genre"),
        F.count_if(F.col("minutes").isNull()).alias("missing_minutes"),
        F.count_if(F.col("minutes") == 0).alias("zero_minutes"),
    )


# ---------------------------------------------------------------------------
# Runners: (spark, root) where root holds the tables.


def _vf(spark: SparkSession, root: str) -> DataFrame:
    return tables.viewing_fact(spark, root)


def _ranked_lines(ranked: DataFrame, name: str, summarise=None) -> DataFrame:
    saved = saved_table(ranked, name)
    path = new_work_dir(saved.sparkSession, f"{name}-lines")
    write_tsv(saved, path, ["rank"], [c for c in saved.columns if c != "rank"], order=[F.col("rank")])
    if summarise:
        _write_summary(summarise(saved), path)
    return saved


def _write_summary(summary: DataFrame, path: str) -> None:
    """A one-row summary as name TAB value lines, in the folder ``summary`` of a result folder."""
    lines = [F.concat_ws("\t", F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in summary.columns]
    write_lines(summary.select(F.explode(F.array(*lines)).alias("line")), f"{path}/summary")


def _merged(merge, versions: DataFrame, current: str | None) -> DataFrame:
    """The versions merged into the table of an earlier run, if there is one."""
    return merge(versions, current=versions.sparkSession.read.schema(versions.schema).parquet(current) if current else None)


def run_load_viewings(spark, root):
    """The clean fact table, written to a new folder."""
    return saved_table(load_viewings(_vf(spark, root)), "viewings")


def run_viewing_quarantine(spark, root):
    """The quarantine, written as a table to a new folder."""
    return saved_table(viewing_quarantine(_vf(spark, root)), "viewing-quarantine")


def run_title_dim_current(spark, root, current=None):
    """The current catalogue, written as a table to a new folder.

    ``current`` is the folder of an earlier run's table, into which new versions are merged.
    """
    return saved_table(_merged(title_dim_current, tables.title_dim(spark, root), current), "titles")


def run_member_dim_current(spark, root, current=None):
    """The current member table, written to a new folder; ``current`` is as for titles."""
    return saved_table(_merged(member_dim_current, tables.member_dim(spark, root), current), "members")


def run_first_viewing_per_member_title(spark, root):
    return first_viewing_per_member_title(_vf(spark, root))


def run_top_titles_by_hours(spark, root):
    """The ranking, also written as tab-separated lines to a new folder."""
    return _ranked_lines(top_titles_by_hours(_vf(spark, root), tables.title_dim(spark, root)), "top-titles")


def run_least_watched_titles(spark, root):
    return top_titles_by_hours(_vf(spark, root), tables.title_dim(spark, root), keep="worst")


def run_priciest_films_per_hour(spark, root):
    return cost_per_hour_films(_vf(spark, root), tables.title_dim(spark, root), keep="worst")


def run_hours_per_title(spark, root):
    return hours_per_title(_vf(spark, root), tables.title_dim(spark, root))


def run_top_titles_per_genre(spark, root):
    return top_titles_per_genre(_vf(spark, root), tables.title_dim(spark, root))


def run_top_titles_per_country(spark, root):
    return top_titles_per_country(
        _vf(spark, root), tables.title_dim(spark, root), tables.member_dim(spark, root)
    )


def run_film_cost_estimates(spark, root):
    return film_cost_estimates(tables.title_dim(spark, root))


def run_cost_per_hour_films(spark, root):
    """The ranking, also written as tab-separated lines to a new folder, with its summary."""
    ranked = cost_per_hour_films(_vf(spark, root), tables.title_dim(spark, root))
    return _ranked_lines(ranked, "cost-per-hour", cost_per_hour_summary)


def run_cost_per_hour_summary(spark, root):
    return cost_per_hour_summary(run_cost_per_hour_films(spark, root))


def run_films_by_star_band(spark, root):
    return films_by_star_band(_vf(spark, root), tables.title_dim(spark, root))


def run_completion_rate_by_genre_country(spark, root):
    """The rates, also written as tab-separated lines to a new folder, highest rate first, with their coverage."""
    dims = tables.title_dim(spark, root), tables.member_dim(spark, root)
    groups = saved_table(completion_groups(_vf(spark, root), *dims), "completion-groups")
    saved = saved_table(rates_of_groups(groups), "completion-rates")
    order = [F.desc("rate"), F.col("genre"), F.col("country")]
    keys = ["genre", "country"]
    path = new_work_dir(spark, "completion-rate-lines")
    write_tsv(saved, path, keys, [c for c in saved.columns if c not in keys], key_sep="#", order=order)
    _write_summary(coverage_of_groups(groups, *dims), path)
    return saved


def run_completion_rate_every_viewing(spark, root):
    return completion_rate_every_viewing(
        _vf(spark, root), tables.title_dim(spark, root), tables.member_dim(spark, root)
    )


def run_completion_coverage_summary(spark, root):
    return completion_coverage_summary(
        _vf(spark, root), tables.title_dim(spark, root), tables.member_dim(spark, root)
    )


def run_completion_rate_by_device(spark, root):
    return completion_rate_by_device(_vf(spark, root))


def run_completion_rate_by_plan_age_band(spark, root):
    return completion_rate_by_plan_age_band(_vf(spark, root), tables.member_dim(spark, root))


def run_hours_by_genre_country(spark, root):
    return hours_by_genre_country(
        _vf(spark, root), tables.title_dim(spark, root), tables.member_dim(spark, root)
    )


def run_viewing_cost_by_start_hour(spark, root):
    return viewing_cost_by_start_hour(_vf(spark, root))


def run_daily_viewing_activity(spark, root):
    return daily_viewing_activity(_vf(spark, root))


def run_member_viewing_summary(spark, root):
    return member_viewing_summary(_vf(spark, root))


def run_hours_by_location_country(spark, root):
    return hours_by_location_country(_vf(spark, root), tables.location_dim(spark, root))


def run_repeat_viewers_per_title(spark, root):
    return repeat_viewers_per_title(_vf(spark, root))


def run_ingestion_lag_profile(spark, root):
    return ingestion_lag_profile(_vf(spark, root))


def run_catalog_by_content_type(spark, root):
    return catalog_by_content_type(tables.title_dim(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over tables registered by name.

LOAD_VIEWINGS_SQL = with_ctes(VIEWINGS_CTE) + "select * from viewings"

VIEWING_QUARANTINE_SQL = with_ctes(VIEWINGS_CTE) + """
select viewing_id, title_id, seconds, reason from (
  select viewing_id, title_id, seconds,
         case when title_id is null then 'no_title'
              when seconds is null or not isfinite(seconds) then 'no_seconds'
              when seconds = 0 then 'zero_seconds' end as reason
  from viewings) where reason is not null"""

TITLE_DIM_CURRENT_SQL = with_ctes(TITLES_CTE) + "select * from titles"

MEMBER_DIM_CURRENT_SQL = with_ctes(MEMBERS_CTE) + "select * from members"

FIRST_VIEWING_PER_MEMBER_TITLE_SQL = with_ctes(VIEWINGS_CTE) + """
select member_id, title_id, min(viewing_id) as viewing_id,
       arg_min_null(completed, viewing_id) as completed, arg_min_null(seconds, viewing_id) as seconds,
       arg_min_null(started_at, viewing_id) as started_at
from viewings where member_id is not null and title_id is not null
group by member_id, title_id"""

_TOTALS = f"""totals as (
  select title_id, sum(seconds) as total from viewings
  where title_id is not null and isfinite(seconds) group by title_id)"""

TOP_TITLES_BY_HOURS_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE, _TOTALS) + """
select cast(row_number() over (order by total desc, title_id) as int) as rank,
       title_id, title, total / 3600.0 as hours
from totals join named using (title_id) where total > 0
order by total desc, title_id limit 100"""

LEAST_WATCHED_TITLES_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE, _TOTALS) + """
select cast(row_number() over (order by total desc, title_id) as int) as rank,
       title_id, title, hours from (
  select title_id, title, total, total / 3600.0 as hours
  from totals join named using (title_id) where total > 0
  order by total, title_id desc limit 100)"""

HOURS_PER_TITLE_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE) + f"""
select title_id, t.title, count(*) as viewings, sum({FINITE_SQL}) / 3600.0 as hours
from viewings v join titles t using (title_id) group by title_id, t.title"""

TOP_TITLES_PER_GENRE_SQL = with_ctes(
    VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE, GENRES_CTE, _TOTALS
) + """
select genre, rank, title_id, title, hours from (
  select genre, cast(row_number() over (partition by genre order by total desc, title_id) as int) as rank,
         title_id, title, total / 3600.0 as hours
  from totals join named using (title_id) join genres using (title_id) where total > 0)
where rank <= 10"""

TOP_TITLES_PER_COUNTRY_SQL = with_ctes(
    VIEWINGS_CTE, TITLES_CTE, MEMBERS_CTE, NAMED_TITLES_CTE, COUNTRIES_CTE
) + """
, per as (
  select country, title_id, sum(seconds) as total
  from viewings join countries using (member_id)
  where title_id is not null and isfinite(seconds) group by country, title_id)
select country, rank, title_id, title, hours from (
  select country, cast(row_number() over (partition by country order by total desc, title_id) as int) as rank,
         title_id, title, total / 3600.0 as hours
  from per join named using (title_id) where total > 0)
where rank <= 10"""

_FILM_COST_SQL = """case when minutes is not null then minutes::double *
      case when title_id < 20 then 500000 when title_id < 50 then 750000 else 1000000 end
    else case when title_id < 20 then 25000000 when title_id < 50 then 50000000
              when title_id < 100 then 75000000 else 100000000 end end"""

FILM_COST_ESTIMATES_SQL = with_ctes(TITLES_CTE) + f"""
select title_id, minutes, cast({_FILM_COST_SQL} as double) as cost from titles
where lower({trim_sql('content_type')}) = 'film'"""

_FILM_RATIOS = f"""ratios as (
  select title_id, title, hours, cost, cost / hours as cost_per_hour from (
    select title_id, title, sum(seconds) / 3600.0 as hours,
           cast({_FILM_COST_SQL} as double) as cost
    from viewings join named using (title_id)
    where isfinite(seconds) and seconds <> 0 and lower({trim_sql('content_type')}) = 'film'
    group by title_id, title, minutes)
  where hours > 0 and cost > 0)"""

_STARS_SQL = """case when cost_per_hour < 10000 then 5 when cost_per_hour < 50000 then 4
  when cost_per_hour < 100000 then 3 when cost_per_hour < 500000 then 2 else 1 end"""

COST_PER_HOUR_FILMS_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE, _FILM_RATIOS) + f"""
select cast(row_number() over (order by cost_per_hour, title_id) as int) as rank,
       title_id, title, hours, cost, cost_per_hour, {_STARS_SQL} as stars
from ratios order by cost_per_hour, title_id limit 100"""

PRICIEST_FILMS_PER_HOUR_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE, _FILM_RATIOS) + f"""
select cast(row_number() over (order by cost_per_hour, title_id) as int) as rank,
       title_id, title, hours, cost, cost_per_hour, stars from (
  select title_id, title, hours, cost, cost_per_hour, {_STARS_SQL} as stars
  from ratios order by cost_per_hour desc, title_id desc limit 100)"""

COST_PER_HOUR_SUMMARY_SQL = f"""
with ranked as ({COST_PER_HOUR_FILMS_SQL})
select count(*) as films, avg(cost_per_hour) as mean_cost_per_hour, sum(cost) as total_cost,
       sum(hours) as total_hours, arg_min_null(title, rank) as best_title,
       arg_min_null(cost_per_hour, rank) as best_cost_per_hour, arg_max_null(title, rank) as worst_title,
       arg_max_null(cost_per_hour, rank) as worst_cost_per_hour
from ranked"""

FILMS_BY_STAR_BAND_SQL = with_ctes(VIEWINGS_CTE, TITLES_CTE, NAMED_TITLES_CTE, _FILM_RATIOS) + f"""
select cast({_STARS_SQL} as int) as stars, count(*) as films from ratios group by 1"""

_FIRST_PAIRS = """pairs as (
  select member_id, title_id, arg_min_null(completed, viewing_id) as completed
  from viewings where member_id is not null and title_id is not null
  group by member_id, title_id)"""

COMPLETION_RATE_BY_GENRE_COUNTRY_SQL = with_ctes(
    VIEWINGS_CTE, TITLES_CTE, MEMBERS_CTE, GENRES_CTE, COUNTRIES_CTE, _FIRST_PAIRS
) + """
select genre, country, count(*) filter (where completed = 1) as completed, count(*) as total,
       count(*) filter (where completed = 1) * 100.0 / count(*) as rate
from pairs join genres using (title_id) join countries using (member_id)
group by genre, country"""

COMPLETION_RATE_EVERY_VIEWING_SQL = with_ctes(
    VIEWINGS_CTE, TITLES_CTE, MEMBERS_CTE, GENRES_CTE, COUNTRIES_CTE
) + """
select genre, country, count(*) filter (where completed = 1) as completed, count(*) as total,
       count(*) filter (where completed = 1) * 100.0 / count(*) as rate
from viewings join genres using (title_id) join countries using (member_id)
group by genre, country"""

COMPLETION_COVERAGE_SUMMARY_SQL = with_ctes(
    VIEWINGS_CTE, TITLES_CTE, MEMBERS_CTE, GENRES_CTE, COUNTRIES_CTE, _FIRST_PAIRS
) + """
select (select count(*) from genres) as titles_with_genre,
       (select count(*) from countries) as members_with_country,
       (select count(*) from pairs) as viewings,
       (select count(*) from pairs join genres using (title_id) join countries using (member_id)) as matched,
       (select count(*) from (select distinct genre, country from pairs join genres using (title_id)
                              join countries using (member_id))) as groups"""

COMPLETION_RATE_BY_DEVICE_SQL = with_ctes(VIEWINGS_CTE) + """
select device_id, count(*) filter (where completed = 1) as completed, count(*) as total,
       count(*) filter (where completed = 1) * 100.0 / count(*) as rate
from viewings where device_id is not null group by device_id"""

COMPLETION_RATE_BY_PLAN_AGE_BAND_SQL = with_ctes(VIEWINGS_CTE, MEMBERS_CTE) + """
select plan, age_band, count(*) filter (where completed = 1) as completed, count(*) as total,
       count(*) filter (where completed = 1) * 100.0 / count(*) as rate
from viewings join members using (member_id) group by plan, age_band"""

HOURS_BY_GENRE_COUNTRY_SQL = with_ctes(
    VIEWINGS_CTE, TITLES_CTE, MEMBERS_CTE, GENRES_CTE, COUNTRIES_CTE
) + f"""
select genre, country, count(*) as viewings, count(distinct member_id) as members,
       sum({FINITE_SQL}) / 3600.0 as hours
from viewings join genres using (title_id) join countries using (member_id)
group by genre, country"""

VIEWING_COST_BY_START_HOUR_SQL = with_ctes(VIEWINGS_CTE) + f"""
select start_hour_id, viewings, total_cost, hours,
       case when hours > 0 and total_cost is not null then total_cost / hours end as cost_per_hour
from (select {trim_sql('start_hour_id')} as start_hour_id, count(*) as viewings,
             sum(viewing_cost) as total_cost, sum({FINITE_SQL}) / 3600.0 as hours
      from viewings group by 1)"""

DAILY_VIEWING_ACTIVITY_SQL = with_ctes(VIEWINGS_CTE) + f"""
select cast(started_at as date) as day, count(*) as viewings, count(distinct member_id) as members,
       sum({FINITE_SQL}) / 3600.0 as hours, count(*) filter (where completed = 1) as completed
from viewings group by 1"""

MEMBER_VIEWING_SUMMARY_SQL = with_ctes(VIEWINGS_CTE) + f"""
select member_id, count(*) as viewings, count(distinct title_id) as titles,
       sum({FINITE_SQL}) / 3600.0 as hours, count(*) filter (where completed = 1) as completed,
       min(started_at) as first_start, max(started_at) as last_start
from viewings where member_id is not null group by member_id"""

HOURS_BY_LOCATION_COUNTRY_SQL = with_ctes(VIEWINGS_CTE) + f"""
, people as (select country, sum(population) as p from location_dim group by country)
select l.country, count(*) as viewings, sum({FINITE_SQL}) / 3600.0 as hours,
       sum(viewing_cost) as total_cost,
       sum({FINITE_SQL}) / 3600.0 * 1000000.0 / any_value(p.p) as hours_per_million_people
from viewings v join location_dim l using (location_id) join people p on p.country = l.country
group by l.country"""

REPEAT_VIEWERS_PER_TITLE_SQL = with_ctes(VIEWINGS_CTE) + """
select title_id, count(*) as members, count(*) filter (where n >= 2) as repeat_members,
       count(*) filter (where n >= 2) / count(*) as repeat_share
from (select title_id, member_id, count(*) as n from viewings
      where title_id is not null and member_id is not null group by 1, 2)
group by title_id"""

INGESTION_LAG_PROFILE_SQL = """
with per as (
  select viewing_id, arg_min_null(started_at, ingested_at) as started_at,
         min(ingested_at) as first_ingested, count(*) as deliveries
  from viewing_fact group by viewing_id),
lagged as (
  select *, epoch_us(first_ingested) - epoch_us(started_at) as lag_us from per)
select case when lag_us < 3600000000 then 'under_1h' when lag_us < 86400000000 then '1h_to_1d'
            when lag_us < 259200000000 then '1d_to_3d' else 'over_3d' end as band,
       count(*) as viewings, count(*) filter (where deliveries > 1) as redelivered,
       cast(trunc(max(lag_us) / 1000000) as bigint) as max_lag_seconds
from lagged group by 1"""

CATALOG_BY_CONTENT_TYPE_SQL = with_ctes(TITLES_CTE) + f"""
select lower({trim_sql('content_type')}) as content_type, count(*) as titles,
       count(*) filter (where {missing_sql('genre')} is null) as missing_genre,
       count(*) filter (where minutes is null) as missing_minutes,
       count(*) filter (where minutes = 0) as zero_minutes
from titles group by 1"""
