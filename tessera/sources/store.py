"""Raw retail export lines to typed sales records, with a quarantine.

A line is split into CSV fields by one regular expression: a field is either
double-quoted (commas allowed inside, a doubled quote standing for one quote,
optional spaces around the quotes) or holds no comma and no quote. A line that
is not a sequence of such fields, or does not give exactly 21, is rejected as
``field_count``; so are unbalanced quotes. Fields are unquoted and trimmed of
characters up to U+0020, which also removes a trailing CR.

Everything is a per-row projection until the final de-duplication of verbatim
repeated records, one hash-partitioned aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS, is_blank, trim_control

FIELD_COUNT = 21
# One CSV field: quoted (with "" for a quote) or free of commas and quotes. The
# possessive repeats never backtrack, so a line of any length takes a constant stack.
FIELD_PATTERN = '[\\x00-\\x20]*+"(?:[^"]|"")*+"[\\x00-\\x20]*+|[^,"]*+'
LINE_PATTERN = f"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+$"
EXTRACT_PATTERN = f"({FIELD_PATTERN}),"
INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
HEADER_PREFIX = "Row ID"

# Output columns and their positions in the 21-field record.
COLUMNS = {
    "row_id": 0,
    "order_id": 1,
    "order_date": 2,
    "customer_id": 5,
    "customer_name": 6,
    "state": 10,
    "postal_code": 11,
    "product_id": 13,
    "category": 14,
    "sales": 17,
    "quantity": 18,
    "profit": 20,
}
MONEY = "decimal(18,4)"


def _fields(line: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(EXTRACT_PATTERN), 1)

    def unquote(f: Column) -> Column:
        t = trim_control(f)
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(F.substr(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return trim_control(F.when(quoted, inner).otherwise(t))

    return F.transform(raw, unquote)


def _decimal_ok(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN) & c.try_cast(MONEY).isNotNull()


def _reason(fields: Column, line: Column) -> Column:
    """First failing check of a non-blank, non-header line, or null when good."""

    def field(i: int) -> Column:
        return F.get(fields, i)

    quantity = field(COLUMNS["quantity"]).try_cast("double")
    quantity_ok = (
        field(COLUMNS["quantity"]).rlike(DECIMAL_PATTERN)
        & quantity.isNotNull()
        & ~F.isnan(quantity)
        & (F.abs(quantity) != F.lit(float("inf")))
    )
    return (
        F.when(~line.rlike(LINE_PATTERN) | (F.size(fields) != FIELD_COUNT), "field_count")
        .when(~field(0).rlike(INTEGER_PATTERN) | field(0).try_cast("bigint").isNull(), "bad_row_id")
        .when(~_decimal_ok(field(COLUMNS["sales"])), "bad_sales")
        .when(~quantity_ok, "bad_quantity")
        .when(~_decimal_ok(field(COLUMNS["profit"])), "bad_profit")
    )


def classify_store_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` (blank, header, reject, good), a reject
    ``reason`` and the unquoted trimmed ``fields``.

    Fields and reason are computed together by one higher-order call, so a
    filter on ``kind`` pushed towards the scan splits each line only once.
    """
    line = F.col("line")
    blank = is_blank(line)
    header = F.regexp_replace(line, f"^{WHITESPACE_CLASS}+", "").startswith(HEADER_PREFIX)
    parsed = F.transform(
        F.array(_fields(line)),
        lambda f: F.struct(f.alias("fields"), _reason(f, line).alias("reason")),
    )[0]
    kind = (
        F.when(blank, "blank")
        .when(header, "header")
        .when(F.col("_parsed.reason").isNotNull(), "reject")
        .otherwise("good")
    )
    classified = lines.withColumn("_parsed", parsed).withColumn("kind", kind)
    return classified.select(
        *lines.columns,
        F.col("_parsed.fields").alias("fields"),
        F.when(F.col("kind") == "reject", F.col("_parsed.reason")).alias("reason"),
        "kind",
    )


def typed_columns(fields: Column) -> dict[str, Column]:
    """The typed output columns of a good record's fields, by name."""
    cols = {}
    for name, i in COLUMNS.items():
        value = F.get(fields, i)
        if name == "row_id":
            value = value.try_cast("bigint")
        elif name in ("sales", "profit"):
            value = value.try_cast(MONEY)
        elif name == "quantity":
            value = value.try_cast("double")
        cols[name] = value
    return cols


def typed_records(good: DataFrame) -> DataFrame:
    cols = typed_columns(F.col("fields"))
    return good.select("file", "line_no", *[c.alias(n) for n, c in cols.items()])


def good_records(classified: DataFrame) -> DataFrame:
    """Good lines as typed records, verbatim repeats included."""
    return typed_records(classified.filter(F.col("kind") == "good"))


def load_store_rows(lines: DataFrame) -> DataFrame:
    """Typed sales records; records identical in all 21 fields count once,
    keeping the smallest (file, line_no)."""
    good = classify_store_lines(lines).filter(F.col("kind") == "good")
    first = good.groupBy("fields").agg(F.min(F.struct("file", "line_no")).alias("first"))
    kept = first.select(F.col("first.file").alias("file"), F.col("first.line_no").alias("line_no"), "fields")
    return typed_records(kept)


def store_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor headers and fail the good-line test."""
    rejects = classify_store_lines(lines).filter(F.col("kind") == "reject")
    return rejects.select("file", "line_no", "line", "reason")
