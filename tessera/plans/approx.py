"""Approximate aggregates with stated error bounds, for data too large for
exact distinct counts or quantiles.

* Distinct members use sketches of 2^14 registers: exact for small sets, then a
  relative standard error of 0.8%, so that 5% is six standard errors away.
* Quantiles use Spark's mergeable quantile summary (``percentile_approx``) at
  accuracy 1000, a rank error of at most 0.1%; returned values are actual
  input values.

Both sketches are partial aggregates merged after the shuffle, so a hot title
or genre is summarised map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.common import finite, titles_with_genre, viewings
from tessera.sources import tables

SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.99)


def _distinct_members() -> Column:
    sketch = F.hll_sketch_agg("member_id", F.lit(SKETCH_BITS))
    return F.hll_sketch_estimate(sketch).cast("double").alias("approx_members")


def approx_distinct_viewers_per_title(viewing_fact: DataFrame) -> DataFrame:
    """Per title, an estimate of the distinct members who viewed it."""
    v = viewing_fact.filter(F.col("title_id").isNotNull() & F.col("member_id").isNotNull())
    return v.groupBy("title_id").agg(_distinct_members())


def approx_daily_distinct_members(viewing_fact: DataFrame) -> DataFrame:
    """Per start day: exact distinct viewings and an estimate of distinct members."""
    v = viewings(viewing_fact, ["member_id", "started_at"]).filter(F.col("member_id").isNotNull())
    return v.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("viewings"), _distinct_members()
    )


def approx_seconds_quantiles_by_genre(viewing_fact: DataFrame, title_dim: DataFrame) -> DataFrame:
    """Per primary genre: viewings and approximate 50th, 90th, 99th percentile of seconds."""
    v = viewings(viewing_fact, ["title_id", "seconds"]).filter(finite(F.col("seconds")))
    with_genre = v.join(titles_with_genre(title_dim), "title_id")
    q = F.percentile_approx("seconds", list(QUANTILES), QUANTILE_ACCURACY)
    g = with_genre.groupBy("genre").agg(F.count(F.lit(1)).alias("viewings"), q.alias("q"))
    return g.select(
        "genre",
        "viewings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def run_approx_distinct_viewers_per_title(spark, root):
    return approx_distinct_viewers_per_title(tables.viewing_fact(spark, root))


def run_approx_daily_distinct_members(spark, root):
    return approx_daily_distinct_members(tables.viewing_fact(spark, root))


def run_approx_seconds_quantiles_by_genre(spark, root):
    return approx_seconds_quantiles_by_genre(
        tables.viewing_fact(spark, root), tables.title_dim(spark, root)
    )
