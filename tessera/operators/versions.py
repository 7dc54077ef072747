"""One row per key: the latest version of a dimension row, or the first
delivery of a fact record.

Both are hash aggregations with partial aggregation before the shuffle, so a
key holding a large share of the rows is reduced map-side instead of landing
whole in one task (as a window sort would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str = "updated_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key``, all columns as stored.

    Rows tied on (key, version) must be copies; ``max`` over a struct led by the
    version picks the same row whatever the input order, so merging again or
    in another order gives the same table.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [version, *others]]).select(
        *df.columns
    )


def first_deliveries(
    viewings: DataFrame, columns: Sequence[str], key: str = "viewing_id", order: str = "ingested_at"
) -> DataFrame:
    """One row per ``key`` carrying ``columns`` of its earliest delivery.

    Deliveries tied on (key, order) are copies, so taking each column at the
    minimum ``order`` reads them all from the same delivery.
    """
    wanted = [c for c in columns if c != key]
    aggs = [F.min_by(c, order).alias(c) for c in wanted if c != order]
    if order in wanted:
        aggs.append(F.min(order).alias(order))
    return viewings.groupBy(key).agg(*aggs).select(key, *wanted)
