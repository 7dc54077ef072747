"""Plain delimited text: line reading, header removal, naive field splitting
and routing of mixed files by field count or file name.

These are for raw files whose fields never contain the separator. Files with
quoted fields go through the quote-aware retail parser instead; the naive
split shifts every later column when a field holds a separator, which is
exactly why rows of an unexpected width must be set aside, not guessed at.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import WHITESPACE_CLASS, is_blank, missing_to_null, trim_control


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: (file, line).

    ``file`` is the file's name without its folder, taken from the scan's
    metadata, so jobs can tell files apart without listing them.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")
    )


def drop_headers(
    lines: DataFrame,
    prefixes: Sequence[str] = (),
    contains: Sequence[str] = (),
    col: str = "line",
) -> DataFrame:
    """Lines that are not blank, do not start with one of ``prefixes`` (after
    leading whitespace) and contain none of ``contains``, wherever they occur."""
    text = F.col(col)
    body = F.regexp_replace(text, f"^{WHITESPACE_CLASS}+", "")
    header = F.lit(False)
    for prefix in prefixes:
        header = header | body.startswith(prefix)
    for part in contains:
        header = header | text.contains(part)
    return lines.filter(text.isNotNull() & ~is_blank(text) & ~header)


def split_fields(text: Column, sep: str = ",") -> Column:
    """Fields of ``text`` split on every ``sep``, quotes ignored.

    Trailing empty fields are dropped, so ``a,b,,`` gives two fields; empty
    fields in the middle are kept.
    """
    quoted = re.escape(sep)
    body = F.regexp_replace(text, f"(?:{quoted})+$", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, quoted, -1))


def route_by_arity(
    lines: DataFrame,
    layouts: Mapping[int, Sequence[str]],
    col: str = "line",
    sep: str = ",",
) -> tuple[dict[int, DataFrame], DataFrame]:
    """Split mixed lines into one table per field count, and the lines that fit none.

    ``layouts`` maps a field count to the column names of that table; each
    table gets its columns by position, trimmed of control characters and
    spaces. Lines of any other width come back unchanged, with their number of
    ``fields``. Tables of the same width are told apart by their files: see
    ``route_by_file``.
    """
    split = lines.withColumn("_fields", split_fields(F.col(col), sep))
    kept = [c for c in lines.columns if c != col]
    tables = {}
    for width, names in layouts.items():
        if len(names) != width:
            raise ValueError(f"layout for {width} fields names {len(names)} columns")
        rows = split.filter(F.size("_fields") == width)
        tables[width] = rows.select(
            *kept, *[trim_control(F.get(F.col("_fields"), i)).alias(n) for i, n in enumerate(names)]
        )
    rest = split.withColumn("fields", F.size("_fields")).filter(~F.col("fields").isin(*layouts))
    return tables, rest.drop("_fields")


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Rows of exactly ``len(columns)`` fields from the files under ``path``, as
    trimmed text columns (with ``file``), and the lines of another width. Blank
    lines are neither."""
    lines = read_lines(spark, path).filter(~is_blank(F.col("line")))
    tables, rest = route_by_arity(lines, {len(columns): list(columns)}, sep=sep)
    return tables[len(columns)], rest


def route_by_file(
    spark: SparkSession,
    path: str,
    layouts: Mapping[str, StructType],
    header: str,
    sep: str = ",",
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed tables from one folder of mixed text files, and the lines of a wrong width.

    A line belongs to the table of ``layouts`` whose name starts the name of its file,
    or of the file's folder if a table has many files. Lines that start with
    ``header`` and blank ones are dropped. A line has one field more than separators,
    quotes or not. If that isn't its table's width, a field held a separator or is
    missing and no column can be trusted: the line is a reject, as (table_name, fields,
    line), never a row. So is a line of a file of no table, with a null name.

    Fields are trimmed, and null where they are empty, the word NULL in any case, or
    not of their column's type. Repeated lines stay.
    """
    names = "|".join(re.escape(n) for n in sorted(layouts, key=len, reverse=True))
    table = F.regexp_extract(F.col("_metadata.file_path"), f"/({names})[^/]*(?:/[^/]*)?$", 1)
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = lines.select(
        F.nullif(table, F.lit("")).alias("table_name"),
        (F.regexp_count("value", F.lit(re.escape(sep))) + 1).alias("fields"),
        F.col("value").alias("line"),
    ).filter(~is_blank("line") & ~F.col("line").startswith(header))
    tables, fits = {}, F.lit(False)
    for name, schema in layouts.items():
        own = (F.col("table_name") == name) & (F.col("fields") == len(schema))
        split = lines.filter(own).select(F.split("line", re.escape(sep), -1).alias("f"))
        tables[name] = split.select(
            *[missing_to_null(F.get("f", F.lit(i))).try_cast(c.dataType).alias(c.name) for i, c in enumerate(schema)]
        )
        fits = fits | own
    return tables, lines.filter(~F.coalesce(fits, F.lit(False)))
