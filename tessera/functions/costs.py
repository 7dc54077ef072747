"""Production-cost tiers and the cost-per-hour star rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cost per minute of running time, by title id tier: ids below 20, below 50, others.
COST_PER_MINUTE = (500_000.0, 750_000.0, 1_000_000.0)
# Flat cost when the running time is unknown: ids below 20, 50, 100, others.
COST_WITHOUT_MINUTES = (25_000_000.0, 50_000_000.0, 75_000_000.0, 100_000_000.0)
# Upper bounds (exclusive) of cost per hour for 5, 4, 3 and 2 stars; above is 1 star.
STAR_BOUNDS = (10_000.0, 50_000.0, 100_000.0, 500_000.0)
FULL_STAR = "★"
EMPTY_STAR = "☆"


def production_cost(title_id: Column, minutes: Column) -> Column:
    """Estimated production cost in dollars, as a double.

    With minutes known: minutes times the per-minute rate of the id tier. With
    minutes unknown: a flat amount per id tier.
    """
    m = minutes.cast("double")
    per_minute = (
        F.when(title_id < 20, F.lit(COST_PER_MINUTE[0]))
        .when(title_id < 50, F.lit(COST_PER_MINUTE[1]))
        .otherwise(F.lit(COST_PER_MINUTE[2]))
    )
    flat = (
        F.when(title_id < 20, F.lit(COST_WITHOUT_MINUTES[0]))
        .when(title_id < 50, F.lit(COST_WITHOUT_MINUTES[1]))
        .when(title_id < 100, F.lit(COST_WITHOUT_MINUTES[2]))
        .otherwise(F.lit(COST_WITHOUT_MINUTES[3]))
    )
    return F.when(minutes.isNotNull(), m * per_minute).otherwise(flat)


def stars(cost_per_hour: Column) -> Column:
    """Return on investment as 1 to 5 stars; cheaper hours earn more stars."""
    b = STAR_BOUNDS
    return (
        F.when(cost_per_hour < b[0], F.lit(5))
        .when(cost_per_hour < b[1], F.lit(4))
        .when(cost_per_hour < b[2], F.lit(3))
        .when(cost_per_hour < b[3], F.lit(2))
        .otherwise(F.lit(1))
    )


def star_glyphs(star_count: Column) -> Column:
    """Five glyphs: ``star_count`` full stars followed by empty ones."""
    return F.concat(
        F.repeat(F.lit(FULL_STAR), star_count), F.repeat(F.lit(EMPTY_STAR), 5 - star_count)
    )
