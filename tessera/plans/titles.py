"""What viewing says about titles: shared audiences, and completion rates that small titles can be compared by."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.common import viewings
from tessera.sources import tables
from tessera.sources.sinks import saved_table


def titles_with_shared_audience(viewing_fact: DataFrame, part: int = 5) -> DataFrame:
    """Pairs of titles that share at least one ``part``-th of their joint audience.

    Pairs are found without comparing all titles, or all titles of a member. Order a
    title's members by how many titles they watch. Two audiences that share enough also
    share one of their first members, where "first" leaves out a fifth of each: those who
    watch the most, and who would make by far the most pairs. Only audiences of similar
    size are compared. Members who meet there are counted at once. What else a pair shares
    is among the members that one of the titles left out, so most pairs can be dropped
    by their first members alone, and only what was left out is compared for the others.
    """
    audience = viewing_fact.select("title_id", "member_id").dropna().distinct()
    watched = audience.groupBy("member_id").agg(F.count("*").alias("watched"))
    sizes = audience.groupBy("title_id").agg(F.count("*").alias("members"))
    audience = saved_table(audience.join(watched, "member_id").join(sizes, "title_id"), "audiences")

    # Up to which number of titles watched a title's first members reach: from counts, so no audience is sorted.
    by_watched = audience.groupBy("title_id", "members", "watched").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("title_id").orderBy("watched"))
    enough = so_far >= F.col("members") - F.ceil(F.col("members") / part) + 1
    titles = by_watched.withColumns({"so_far": so_far, "enough": enough}).filter("enough").groupBy("title_id", "members").agg(
        F.min("watched").alias("reach"), (F.col("members") - F.min("so_far")).alias("left_out")
    )
    titles = saved_table(titles, "title-audiences")
    split = audience.select("title_id", "member_id", "watched").join(titles, "title_id")
    first, others = split.filter("watched <= reach"), split.filter("watched > reach")

    named = lambda df, side: df.withColumnsRenamed({c: f"{c.removesuffix('_id')}_{side}" for c in titles.columns})
    smaller = F.struct("members_a", "title_a") < F.struct("members_b", "title_b")
    similar = smaller & (part * F.col("members_a") >= F.col("members_b"))
    # Whoever both share without meeting here was left out by the title that reaches less far.
    nearer = F.col("reach_a") <= F.col("reach_b")
    most_others = F.when(nearer, F.col("left_out_a")).otherwise(F.col("left_out_b"))
    # (part + 1) * shared >= members_a + members_b says the same as part * shared >= joint audience.
    lacking = F.col("members_a") + F.col("members_b") - (part + 1) * most_others
    met = named(first.drop("watched"), "a").join(named(first.drop("watched"), "b"), "member_id").filter(similar)
    counts = met.groupBy("title_a", "title_b", lacking.alias("lacking")).agg(F.count("*").alias("shared"))
    pairs = counts.filter((part + 1) * F.col("shared") >= F.col("lacking")).drop("lacking")
    pairs = saved_table(pairs.join(named(titles, "a"), "title_a").join(named(titles, "b"), "title_b"), "title-pairs")

    keys = ["title_a", "title_b", "members_a", "members_b"]
    near, far = F.when(nearer, F.col("title_a")).otherwise(F.col("title_b")), F.when(nearer, F.col("title_b")).otherwise(F.col("title_a"))
    also = (
        pairs.select(*keys, near.alias("near"), far.alias("far"))
        .join(others.select(F.col("title_id").alias("near"), "member_id"), "near")
        .join(audience.select(F.col("title_id").alias("far"), "member_id"), ["far", "member_id"])
    )
    shared = pairs.select(*keys, "shared").unionAll(also.select(*keys, F.lit(1).cast("long"))).groupBy(*keys).agg(F.sum("shared").alias("shared"))
    joint = F.col("members_a") + F.col("members_b") - F.col("shared")
    found = shared.filter(part * F.col("shared") >= joint).withColumn("similarity", F.col("shared") / joint)
    in_order = F.col("title_a") < F.col("title_b")
    swapped = {a: F.when(in_order, F.col(a)).otherwise(F.col(b)) for a, b in zip(keys, ["title_b", "title_a", "members_b", "members_a"], strict=True)}
    return found.select(*[c.alias(name) for name, c in swapped.items()], "shared", "similarity")


def completion_rate_smoothed(viewing_fact: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Completion rates per title, drawn towards the overall rate the more the fewer viewings
    a title has, and the errors of smoothed and raw rates on held-out viewings.

    How far is learned from all titles: where their rates differ by no more than chance would
    have it, titles tell little and the overall rate counts for much. ``trial_rate`` is the
    same estimate from viewings whose id doesn't end in 0; the others judge it.
    """
    v = viewings(viewing_fact, ["title_id", "completed"]).filter("title_id is not null")
    held, done = F.col("viewing_id") % 10 == 0, F.coalesce(F.col("completed") == 1, F.lit(False))
    per_title = saved_table(
        v.groupBy("title_id").agg(
            F.count_if(done).alias("completed"),
            F.count("*").alias("total"),
            F.count_if(done & ~held).alias("trial_completed"),
            F.count_if(~held).alias("trial_total"),
        ),
        "title-completions",
    )
    smoothed = _smoothed(per_title, "completed", "total")
    trial = _smoothed(per_title.filter("trial_total > 0"), "trial_completed", "trial_total")
    rates = per_title.withColumns({"smoothed_rate": smoothed, "trial_rate": F.when(F.col("trial_total") > 0, trial)})
    out, out_done = F.col("total") - F.col("trial_total"), F.col("completed") - F.col("trial_completed")
    error = lambda rate: F.sum(out_done * (100 - rate) ** 2 + (out - out_done) * rate**2)
    raw = 100 * F.col("trial_completed") / F.col("trial_total")
    errors = rates.filter("trial_total > 0").agg(error(F.col("trial_rate")).alias("smoothed"), error(raw).alias("raw")).first()
    return rates.select("title_id", "completed", "total", "smoothed_rate", "trial_rate"), errors.asDict()


def _smoothed(titles: DataFrame, completed: str, total: str) -> Column:
    """Percentage of ``completed`` in ``total``, steadied by as many viewings at the overall rate as
    the spread of titles' rates calls for (the moments of a beta-binomial distribution)."""
    n, c = F.col(total).cast("double"), F.col(completed).cast("double")
    count, all_n, all_c, squares, spread = titles.agg(
        F.count("*"), F.sum(n), F.sum(c), F.sum(n * n), F.sum(c * c / n)
    ).first()
    if not all_n:
        return F.lit(None).cast("double")
    overall = all_c / all_n
    chance = overall * (1 - overall)
    beyond = spread - all_n * overall**2 - (count - 1) * chance
    between = beyond / (all_n - squares / all_n) if all_n * all_n > squares else 0.0
    if between <= 0:
        return F.lit(100 * overall)
    extra = chance / between
    raw, rate = 100 * c / n, 100 * (c + extra * overall) / (n + extra)
    return F.greatest(F.least(rate, F.greatest(raw, F.lit(100 * overall))), F.least(raw, F.lit(100 * overall)))


# ---------------------------------------------------------------------------
# Runners


def run_titles_with_shared_audience(spark: SparkSession, root: str) -> DataFrame:
    return titles_with_shared_audience(tables.viewing_fact(spark, root))


def run_completion_rate_smoothed(spark: SparkSession, root: str) -> DataFrame:
    rates, errors = completion_rate_smoothed(tables.viewing_fact(spark, root))
    logging.getLogger(__name__).info("squared errors on held-out viewings: %s", errors)
    return rates


# ---------------------------------------------------------------------------
# The same results in DuckDB

TITLES_WITH_SHARED_AUDIENCE_SQL = """with audience as (
  select distinct title_id, member_id from viewing_fact where title_id is not null and member_id is not null),
sizes as (select title_id, count(*) as members from audience group by 1),
pairs as (select a.title_id as title_a, b.title_id as title_b, count(*) as shared
  from audience a join audience b on a.member_id = b.member_id and a.title_id < b.title_id group by 1, 2)
select title_a, title_b, a.members as members_a, b.members as members_b, shared,
  shared / (a.members + b.members - shared) as similarity
from pairs join sizes a on a.title_id = title_a join sizes b on b.title_id = title_b
where 5 * shared >= a.members + b.members - shared"""
