"""Result-folder writers.

Every writer creates a new folder and fails if it exists (``errorifexists``),
so a finished run is never overwritten. Text lines are unquoted and unescaped;
rows are written in the requested order, which a range-partitioned sort keeps
across the folder's files in file-name order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def tsv_line(keys: Sequence[str], values: Sequence[str], key_sep: str = "|") -> Column:
    """``key1|key2 TAB value1 TAB value2`` with numbers in their plain text form."""
    key = F.concat_ws(key_sep, *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    vals = [F.coalesce(F.col(v).cast("string"), F.lit("")) for v in values]
    return F.concat_ws("\t", key, *vals)


def write_lines(
    df: DataFrame, path: str, line: str = "line", order: Sequence[Column] | None = None
) -> str:
    """Write one text line per row into the new folder ``path``."""
    out = df.orderBy(*order) if order else df
    out.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_tsv(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
    key_sep: str = "|",
    order: Sequence[Column] | None = None,
) -> str:
    """Write key TAB value lines into the new folder ``path``, ordered by ``order``
    (default: the key columns, ascending byte order)."""
    order = list(order) if order else [F.col(k) for k in keys]
    lines = df.select(*[F.col(c) for c in dict.fromkeys([*keys, *values])], tsv_line(keys, values, key_sep).alias("line"))
    return write_lines(lines, path, order=order)


def write_single_file(df: DataFrame, path: str, position: str = "position", line: str = "line") -> str:
    """Write a small report (lines numbered by ``position``) as one text file."""
    ordered = df.repartition(1).sortWithinPartitions(position)
    ordered.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a typed table to a new work folder and read back."""
    path = write_table(df, new_work_dir(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
