"""Top-n, top-n per group and positional numbering of a total order.

Ranks are assigned with a window only after the limit, over at most n rows.
Numbering a whole sorted table avoids a window without partitions (which runs
in one task): the sort is range-partitioned, checkpointed so every consumer
sees the same partitions, and each row's position is its index within its
partition plus the row count of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_n(
    df: DataFrame,
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    pick: Sequence[Column] | None = None,
) -> DataFrame:
    """The first ``n`` rows of ``order`` (which must be total), numbered 1..n.

    With ``pick`` the n rows are the first of that order instead (for
    example the reverse of ``order``, to keep the worst n) and are still
    numbered in ``order``.
    """
    limited = df.orderBy(*(pick or order)).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def keep_order(best: Sequence[Column], worst: Sequence[Column], keep: str) -> Sequence[Column] | None:
    """The ``pick`` order for ``top_n``: None for keep="best", ``worst`` for "worst"."""
    if keep not in ("best", "worst"):
        raise ValueError(f"keep must be 'best' or 'worst', got {keep!r}")
    return None if keep == "best" else worst


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of ``order`` within each group, numbered 1..n.

    Spark plans a per-partition group limit ahead of the shuffle, so a large
    group is cut to n rows before it moves.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """All rows of ``df`` in ``order`` (which must be total), numbered from 1."""
    checkpoint_root(df.sparkSession)  # fail early without a shared checkpoint folder
    ordered = df.orderBy(*order).checkpoint(eager=True)
    row_id = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_row_id", row_id).withColumn(
        "_part", F.shiftright(F.col("_row_id"), _ROW_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + index + 1
    )
    return numbered.drop("_row_id", "_part", "_offset")
