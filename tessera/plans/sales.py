"""Retail sales jobs over the typed records parsed from raw export lines.

Money is summed as decimal, exactly, and converted to double only at the end,
so totals do not depend on the order rows are added in. Grouping keys are the
trimmed text as written in the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formatting import double_text
from tessera.operators.ranking import top_n, with_position
from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table, write_lines, write_tsv
from tessera.sources.store import (
    DECIMAL_PATTERN,
    classify_store_lines,
    load_store_rows,
    store_rejects,
    typed_columns,
)


def _money(col: str):
    return F.sum(col).cast("double")


def profit_by_key(sales: DataFrame, key: str = "customer_name") -> DataFrame:
    """Total profit per value of ``key`` (customer name as coded, or customer id)."""
    return sales.groupBy(key).agg(_money("profit").alias("profit"))


def sales_by_date_and(sales: DataFrame, place: str = "state") -> DataFrame:
    """Total sales per (order date as written, ``place``): state, postal code or category."""
    return sales.groupBy("order_date", place).agg(_money("sales").alias("sales"))


def grouped_sales_lines(grouped: DataFrame, place: str = "state") -> DataFrame:
    """Each (date, place) total as the line ``date|place TAB sales``.

    A missing place renders as empty text, so the tab always follows the
    pipe; the total prints as a double (``261.96``).
    """
    key = F.concat(
        F.coalesce(F.col("order_date"), F.lit("")), F.lit("|"), F.coalesce(F.col(place), F.lit(""))
    )
    line = F.concat(key, F.lit("\t"), double_text(F.col("sales")))
    return grouped.select("order_date", place, line.alias("line"))


def order_stats(sales: DataFrame) -> DataFrame:
    """Per order: distinct products and total quantity over all its records."""
    return sales.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("quantity").alias("total_quantity"),
    )


def order_stats_lines(stats: DataFrame) -> DataFrame:
    """Each order as the labelled line ``id TAB Produits distincts: n, Quantité totale: q``."""
    line = F.concat(
        F.col("order_id"),
        F.lit("\tProduits distincts: "),
        F.col("distinct_products").cast("string"),
        F.lit(", Quantité totale: "),
        double_text(F.col("total_quantity")),
    )
    return stats.select("order_id", line.alias("line"))


MONTH_DATE = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"


def order_month(order_date) -> F.Column:
    """``yyyy-MM`` of an ``M/d/yy`` date (year 2000 + yy); null when it does not parse."""
    parsed = F.try_to_timestamp(order_date, F.lit("M/d/yy"))
    return F.when(order_date.rlike(MONTH_DATE) & parsed.isNotNull(), F.date_format(parsed, "yyyy-MM"))


def sales_by_month_category(sales: DataFrame) -> DataFrame:
    """Monthly sales, profit, distinct orders and records per category."""
    dated = sales.withColumn("month", order_month(F.col("order_date"))).filter(
        F.col("month").isNotNull()
    )
    return dated.groupBy("month", "category").agg(
        _money("sales").alias("sales"),
        _money("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("records"),
    )


def customer_rfm_segments(sales: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of each customer's last order, number of orders and total sales.

    A score tells in which fifth of all customers this one stands, by how many are
    strictly worse, so equal customers score the same. Undated records are left out.
    """
    day = F.when(F.col("order_date").rlike(MONTH_DATE), F.to_date(F.try_to_timestamp("order_date", F.lit("M/d/yy"))))
    customers = saved_table(
        sales.withColumn("day", day)
        .filter("day is not null")
        .groupBy("customer_id")
        .agg(F.max("day").alias("last"), F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("exact")),
        "customer-measures",
    )
    totals = customers.agg(F.max("last").alias("last"), F.count("*").alias("n")).first()
    scored = customers
    for measure, name in (("last", "recency_score"), ("orders", "orders_score"), ("exact", "sales_score")):
        placed = with_position(customers.select("customer_id", measure), [F.col(measure), F.col("customer_id")])
        worse = placed.groupBy(measure).agg((F.min("position") - 1).alias("worse"))
        score = (1 + F.floor(5 * F.col("worse") / totals["n"])).cast("int")
        scored = scored.join(worse.select(measure, score.alias(name)), measure)
    return scored.select(
        "customer_id",
        F.date_diff(F.lit(totals["last"]), "last").alias("recency_days"),
        "orders",
        F.col("exact").cast("double").alias("sales"),
        "recency_score",
        "orders_score",
        "sales_score",
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much oftener than by chance (lift)."""
    baskets = saved_table(sales.select("order_id", "product_id").distinct(), "baskets")
    n = baskets.agg(F.count_distinct("order_id")).first()[0]
    single = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(second, "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"product_{side}", f"n_{side}"), f"product_{side}")
    lift = F.col("orders") * F.lit(float(n)) / (F.col("n_a") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def top_customers_by_profit(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n customer ids with the highest total profit, ties by id, positions 1..n."""
    exact = sales.groupBy("customer_id").agg(F.sum("profit").alias("exact"))
    ranked = top_n(exact, [F.col("exact").desc(), F.col("customer_id")], n, "position")
    return ranked.select("position", "customer_id", F.col("exact").cast("double").alias("profit"))


def sales_reconciliation(lines: DataFrame) -> DataFrame:
    """One row accounting for every raw line: blank, header, rejected, repeated, kept.

    Lines are parsed once and grouped by kind, good records also by their
    fields, so one shuffle yields both the line counts and the distinct
    records that every sales aggregate is built from.
    """
    classified = classify_store_lines(lines)
    good = F.col("kind") == "good"
    groups = classified.groupBy("kind", F.when(good, F.col("fields")).alias("fields")).agg(
        F.count(F.lit(1)).alias("n")
    )
    typed = typed_columns(F.col("fields"))

    def lines_of(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    one = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        lines_of("blank").alias("blank_lines"),
        lines_of("header").alias("header_lines"),
        lines_of("reject").alias("rejected"),
        lines_of("good").alias("good"),
        F.count_if(good).alias("kept"),
        F.count_distinct(F.when(good, typed["order_id"])).alias("orders"),
        F.sum(F.when(good, typed["sales"])).cast("double").alias("total_sales"),
        F.sum(F.when(good, typed["profit"])).cast("double").alias("total_profit"),
    )
    return one.select(
        "lines",
        "blank_lines",
        "header_lines",
        "rejected",
        (F.col("good") - F.col("kept")).alias("repeated"),
        "kept",
        "orders",
        "total_sales",
        "total_profit",
    )


# ---------------------------------------------------------------------------
# Runners


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return load_store_rows(tables.store_lines(spark, root))


def _written(grouped: DataFrame, place: str) -> DataFrame:
    """Grouped sales, also written as date|place TAB sales lines to a new folder."""
    saved = saved_table(grouped, f"sales-by-{place}")
    lines = grouped_sales_lines(saved, place)
    key = F.substring_index("line", "\t", 1)
    write_lines(lines, new_work_dir(saved.sparkSession, f"sales-by-{place}-lines"), order=[key])
    return saved


def run_load_store_rows(spark, root):
    """The clean records, written as a table to a new folder."""
    return saved_table(_sales(spark, root), "sales")


def run_store_rejects(spark, root):
    return store_rejects(tables.store_lines(spark, root))


def run_profit_by_customer(spark, root):
    """Profits, also written as customer TAB profit lines to a new folder."""
    saved = saved_table(profit_by_key(_sales(spark, root), "customer_name"), "profit")
    write_tsv(saved, new_work_dir(spark, "profit-lines"), ["customer_name"], ["profit"])
    return saved


def run_profit_by_customer_id(spark, root):
    return profit_by_key(_sales(spark, root), "customer_id")


def run_sales_by_date_state(spark, root):
    return _written(sales_by_date_and(_sales(spark, root), "state"), "state")


def run_sales_by_date_state_lines(spark, root):
    return grouped_sales_lines(sales_by_date_and(_sales(spark, root), "state"), "state")


def run_sales_by_date_postal_code(spark, root):
    return sales_by_date_and(_sales(spark, root), "postal_code")


def run_sales_by_date_category(spark, root):
    return _written(sales_by_date_and(_sales(spark, root), "category"), "category")


def run_order_stats(spark, root):
    return order_stats(_sales(spark, root))


def run_order_stats_lines(spark, root):
    """The labelled lines, also written to a new folder in order of their ids."""
    saved = saved_table(order_stats_lines(order_stats(_sales(spark, root))), "order-stats")
    write_lines(saved, new_work_dir(spark, "order-stats-lines"), order=[F.col("order_id")])
    return saved


def run_sales_by_month_category(spark, root):
    return sales_by_month_category(_sales(spark, root))


def run_customer_rfm_segments(spark, root):
    return customer_rfm_segments(_sales(spark, root))


def run_products_bought_together(spark, root):
    return products_bought_together(_sales(spark, root))


def run_top_customers_by_profit(spark, root):
    return top_customers_by_profit(_sales(spark, root))


def run_sales_reconciliation(spark, root):
    return sales_reconciliation(tables.store_lines(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

# The field pattern of the parser without possessive repeats, which DuckDB lacks.
_RE_FIELD = '[\\x00-\\x20]*"(?:[^"]|"")*"[\\x00-\\x20]*|[^,"]*'
_RE_EXTRACT = f"({_RE_FIELD}),"
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_T = _TRIM.format(x="f")
_UNQUOTE = (
    f"case when {_T} like '\"%\"' and length({_T}) >= 2 "
    f"then {_TRIM.format(x=f'replace({_T}[2:length({_T}) - 1], chr(34) || chr(34), chr(34))')} "
    f"else {_T} end"
)
_DEC = DECIMAL_PATTERN.strip("^$")

_CLASSIFIED = f"""classified as (
  select file, line_no, line, fields,
    case when blank then 'blank' when header then 'header' when reason is not null then 'reject'
         else 'good' end as kind, reason
  from (
    select *,
      case when blank or header then null
           when not wellformed or len(fields) <> 21 then 'field_count'
           when not regexp_full_match(fields[1], '[+-]?[0-9]+')
                or try_cast(fields[1] as bigint) is null then 'bad_row_id'
           when not (regexp_full_match(fields[18], '{_DEC}')
                     and try_cast(fields[18] as decimal(18,4)) is not null) then 'bad_sales'
           when not (regexp_full_match(fields[19], '{_DEC}')
                     and coalesce(isfinite(try_cast(fields[19] as double)), false)) then 'bad_quantity'
           when not (regexp_full_match(fields[21], '{_DEC}')
                     and try_cast(fields[21] as decimal(18,4)) is not null) then 'bad_profit'
      end as reason
    from (
      select file, line_no, line,
        regexp_full_match(line, '[ \\t\\n\\v\\f\\r]*') as blank,
        starts_with(regexp_replace(line, '^[ \\t\\n\\v\\f\\r]+', ''), 'Row ID') as header,
        regexp_full_match(line, '(?:{_RE_FIELD})(?:,(?:{_RE_FIELD}))*') as wellformed,
        list_transform(regexp_extract_all(line || ',', '{_RE_EXTRACT}', 1), lambda f: {_UNQUOTE}) as fields
      from store_lines)))"""

_KEPT = """kept as (
  select file, line_no,
    cast(fields[1] as bigint) as row_id, fields[2] as order_id, fields[3] as order_date,
    fields[6] as customer_id, fields[7] as customer_name, fields[11] as state,
    fields[12] as postal_code, fields[14] as product_id, fields[15] as category,
    cast(fields[18] as decimal(18,4)) as sales, cast(fields[19] as double) as quantity,
    cast(fields[21] as decimal(18,4)) as profit
  from classified where kind = 'good'
  qualify row_number() over (partition by fields order by file, line_no) = 1)"""

_SALES = f"with {_CLASSIFIED},\n{_KEPT}\n"

LOAD_STORE_ROWS_SQL = _SALES + "select * from kept"

STORE_REJECTS_SQL = f"with {_CLASSIFIED}\nselect file, line_no, line, reason from classified where kind = 'reject'"

PROFIT_BY_CUSTOMER_SQL = _SALES + "select customer_name, cast(sum(profit) as double) as profit from kept group by 1"

PROFIT_BY_CUSTOMER_ID_SQL = _SALES + "select customer_id, cast(sum(profit) as double) as profit from kept group by 1"

SALES_BY_DATE_STATE_SQL = _SALES + (
    "select order_date, state, cast(sum(sales) as double) as sales from kept group by 1, 2"
)

SALES_BY_DATE_STATE_LINES_SQL = _SALES + """select order_date, state,
  coalesce(order_date, '') || '|' || coalesce(state, '') || chr(9)
  || cast(cast(sum(sales) as double) as varchar) as line
from kept group by 1, 2"""

SALES_BY_DATE_POSTAL_CODE_SQL = _SALES + (
    "select order_date, postal_code, cast(sum(sales) as double) as sales from kept group by 1, 2"
)

SALES_BY_DATE_CATEGORY_SQL = _SALES + (
    "select order_date, category, cast(sum(sales) as double) as sales from kept group by 1, 2"
)

ORDER_STATS_SQL = _SALES + """select order_id, count(distinct product_id) as distinct_products,
  sum(quantity) as total_quantity from kept group by 1"""

ORDER_STATS_LINES_SQL = _SALES + """select order_id,
  order_id || chr(9) || 'Produits distincts: ' || cast(count(distinct product_id) as varchar)
  || ', Quantité totale: ' || cast(sum(quantity) as varchar) as line
from kept group by 1"""

SALES_BY_MONTH_CATEGORY_SQL = _SALES + """select month, category,
  cast(sum(sales) as double) as sales, cast(sum(profit) as double) as profit,
  count(distinct order_id) as orders, count(*) as records
from (
  select *, case when regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                      and try_strptime(order_date, '%m/%d/%y') is not null
    then cast(2000 + cast(split_part(order_date, '/', 3) as int) as varchar) || '-'
         || lpad(split_part(order_date, '/', 1), 2, '0')
    end as month
  from kept)
where month is not null group by 1, 2"""

CUSTOMER_RFM_SEGMENTS_SQL = _SALES + """, dated as (
  select *, cast(try_strptime(order_date, '%m/%d/%y') as date) as day from kept
  where regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')),
customers as (
  select customer_id, date_diff('day', max(day), (select max(day) from dated)) as recency_days,
         count(distinct order_id) as orders, sum(sales) as exact
  from dated where day is not null group by 1)
select customer_id, cast(recency_days as int) as recency_days, orders, cast(exact as double) as sales,
       cast(1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over () as int) as recency_score,
       cast(1 + 5 * (rank() over (order by orders) - 1) // count(*) over () as int) as orders_score,
       cast(1 + 5 * (rank() over (order by exact) - 1) // count(*) over () as int) as sales_score
from customers"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _SALES + """, baskets as (select distinct order_id, product_id from kept),
single as (select product_id, count(*) as n from baskets group by 1)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders,
       count(*) * (select count(distinct order_id) from baskets) / (any_value(x.n) * any_value(y.n)) as lift
from baskets a join baskets b on a.order_id = b.order_id and a.product_id < b.product_id
join single x on x.product_id = a.product_id join single y on y.product_id = b.product_id
group by 1, 2"""

TOP_CUSTOMERS_BY_PROFIT_SQL = _SALES + """select
  cast(row_number() over (order by sum(profit) desc, customer_id) as int) as position,
  customer_id, cast(sum(profit) as double) as profit
from kept group by customer_id order by sum(profit) desc, customer_id limit 10"""

SALES_RECONCILIATION_SQL = _SALES + """select
  (select count(*) from classified) as lines,
  (select count(*) from classified where kind = 'blank') as blank_lines,
  (select count(*) from classified where kind = 'header') as header_lines,
  (select count(*) from classified where kind = 'reject') as rejected,
  (select count(*) from classified where kind = 'good') - (select count(*) from kept) as repeated,
  (select count(*) from kept) as kept,
  (select count(distinct order_id) from kept) as orders,
  (select cast(sum(sales) as double) from kept) as total_sales,
  (select cast(sum(profit) as double) from kept) as total_profit"""
