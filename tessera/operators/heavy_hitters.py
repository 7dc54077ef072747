"""Approximate heavy hitters with a bounded count error.

Each partition keeps a Misra-Gries summary of at most ``capacity`` counters:
counts are added batch by batch and, whenever the summary grows past a few
times its capacity, every counter is lowered by the (capacity+1)-th largest
count and the non-positive ones are dropped. Each lowering removes at least
(capacity+1) times its amount from the summary, so a counter undercounts its
item by at most n / (capacity + 1) for a partition of n items. Summaries are
merged by summing per item (a shuffle of at most ``capacity`` rows per
partition), which keeps the bound at N / (capacity + 1) for the whole input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries(items: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """(item, count) lower-bound estimates; each is within N/(capacity+1) of the truth."""

    # Defined here so the task closure carries its own code to the executors.
    def prune(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        lowered = counts - cut
        return lowered[lowered > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch[column].value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * capacity:
                counts = prune(counts)
        counts = prune(counts)
        yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.values})

    summaries = items.select(column).mapInPandas(summarise, schema="item string, count long")
    return summaries.groupBy("item").agg(F.sum("count").alias("count"))
