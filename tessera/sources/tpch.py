"""Raw pipe-delimited TPC-H customer and order lines to typed tables.

A file's table is chosen by its name prefix (``customers`` or ``orders``). A
good line, after trailing whitespace is removed, ends with ``|``; the text
before that last ``|`` splits into exactly the table's number of fields (an
empty last field still counts), and the key, number and date fields parse.
Lines identical after trailing-whitespace removal count once. Other non-blank
lines are quarantined with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import rtrim_whitespace, trim_control

TABLE_PREFIXES = {"customers": "customers", "orders": "orders"}
FIELD_COUNTS = {"customers": 8, "orders": 9}
INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

CUSTOMER_FIELDS = ["custkey", "name", "address", "nationkey", "phone", "acctbal", "mktsegment", "comment"]
ORDER_FIELDS = [
    "orderkey",
    "custkey",
    "orderstatus",
    "totalprice",
    "orderdate",
    "orderpriority",
    "clerk",
    "shippriority",
    "comment",
]


def _integer(c: Column, dtype: str) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def _decimal(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(12,2)"))


def _date(c: Column) -> Column:
    return F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def _typed_fields(table: str, parts: Column) -> dict[str, Column]:
    names = CUSTOMER_FIELDS if table == "customers" else ORDER_FIELDS
    raw = {name: trim_control(F.get(parts, i)) for i, name in enumerate(names)}
    if table == "customers":
        raw["custkey"] = _integer(raw["custkey"], "bigint")
        raw["nationkey"] = _integer(raw["nationkey"], "int")
        raw["acctbal"] = _decimal(raw["acctbal"])
    else:
        raw["orderkey"] = _integer(raw["orderkey"], "bigint")
        raw["custkey"] = _integer(raw["custkey"], "bigint")
        raw["totalprice"] = _decimal(raw["totalprice"])
        raw["orderdate"] = _date(raw["orderdate"])
        raw["shippriority"] = _integer(raw["shippriority"], "int")
    return raw


REQUIRED = {
    "customers": ["custkey", "nationkey", "acctbal"],
    "orders": ["orderkey", "custkey", "totalprice", "orderdate"],
}


def _parts(stripped: Column) -> Column:
    """Fields of a line ending with ``|`` (the text before it, split on ``|``)."""
    body = F.substr(stripped, F.lit(1), F.length(stripped) - 1)
    return F.when(stripped.endswith("|"), F.split(body, "\\|", -1))


def _reason(table: Column, stripped: Column, parts: Column) -> Column:
    """First failing check of a non-blank line, or null when good."""
    bad_value = F.lit(False)
    for name in ("customers", "orders"):
        typed = _typed_fields(name, parts)
        missing = F.lit(False)
        for field in REQUIRED[name]:
            missing = missing | typed[field].isNull()
        bad_value = F.when(table == name, missing).otherwise(bad_value)
    expected = F.when(table == "customers", FIELD_COUNTS["customers"]).otherwise(
        FIELD_COUNTS["orders"]
    )
    return (
        F.when(table.isNull(), "unknown_file")
        .when(~stripped.endswith("|"), "no_terminator")
        .when(F.size(parts) != expected, "field_count")
        .when(bad_value, "bad_value")
    )


def classify_tpch_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``table``, ``stripped`` text, ``parts`` and a reject
    ``reason`` (null for good lines); ``blank`` marks ignorable lines.

    The stripped text, its fields and the reason are computed by nested
    higher-order calls over one-element arrays, so a filter on the reason
    pushed towards the scan still strips and splits each line only once.
    """
    file = F.col("file")
    table = F.when(file.startswith(TABLE_PREFIXES["customers"]), "customers").when(
        file.startswith(TABLE_PREFIXES["orders"]), "orders"
    )

    def per_line(stripped: Column) -> Column:
        return F.transform(
            F.array(_parts(stripped)),
            lambda parts: F.struct(
                stripped.alias("stripped"),
                parts.alias("parts"),
                F.when(stripped != "", _reason(table, stripped, parts)).alias("reason"),
            ),
        )[0]

    parsed = F.transform(F.array(rtrim_whitespace(F.col("line"))), per_line)[0]
    return lines.withColumn("_parsed", parsed).select(
        *lines.columns,
        table.alias("table"),
        F.col("_parsed.stripped").alias("stripped"),
        (F.col("_parsed.stripped") == "").alias("blank"),
        F.col("_parsed.parts").alias("parts"),
        F.col("_parsed.reason").alias("reason"),
    )


def _parse(lines: DataFrame, table: str) -> DataFrame:
    classified = classify_tpch_lines(lines.filter(F.col("file").startswith(TABLE_PREFIXES[table])))
    good = classified.filter(~F.col("blank") & F.col("reason").isNull())
    # De-duplicate on the text alone (a hash aggregation), then split again.
    distinct_lines = good.select("stripped").distinct()
    typed = _typed_fields(table, _parts(F.col("stripped")))
    names = CUSTOMER_FIELDS if table == "customers" else ORDER_FIELDS
    return distinct_lines.select(*[typed[n].alias(n) for n in names])


def parse_customers(lines: DataFrame) -> DataFrame:
    """Typed customers from the lines of files named ``customers*``."""
    return _parse(lines, "customers")


def parse_orders(lines: DataFrame) -> DataFrame:
    """Typed orders from the lines of files named ``orders*``; empty comments are kept."""
    return _parse(lines, "orders")


def tpch_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not good, with the first failing reason."""
    classified = classify_tpch_lines(lines).filter(~F.col("blank") & F.col("reason").isNotNull())
    return classified.select("file", "line_no", "line", "reason")
