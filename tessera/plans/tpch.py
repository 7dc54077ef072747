"""Customer and order jobs over the parsed TPC-H lines.

Orders are aggregated per customer key before meeting the customer table, so
a customer holding a large share of all orders is combined map-side and the
join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table, write_tsv
from tessera.sources.tpch import parse_customers, parse_orders, tpch_rejects


def customer_order_pairs(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (customer, order) pair sharing a customer key: (custkey, name, comment)."""
    c = customers.select("custkey", "name")
    o = orders.select("custkey", "comment")
    return c.join(o, "custkey", "inner")


def customer_order_comments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer name with each of its order comments; the key is not output."""
    return customer_order_pairs(customers, orders).select("name", "comment")


def write_customer_order_comments(customers: DataFrame, orders: DataFrame, path: str) -> str:
    """Write name TAB comment lines into a new folder, ordered by customer key as text."""
    pairs = customer_order_pairs(customers, orders)
    return write_tsv(
        pairs, path, ["name"], ["comment"], order=[F.col("custkey").cast("string"), F.col("name"), F.col("comment")]
    )


def orders_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, exact total value and first and last order date per customer with orders."""
    per_key = orders.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totalprice").alias("total_price"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
    )
    joined = customers.select("custkey", "name").join(per_key, "custkey")
    return joined.select("custkey", "name", "orders", "total_price", "first_order", "last_order")


def orders_without_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose customer key matches no customer."""
    missing = orders.join(customers.select("custkey"), "custkey", "left_anti")
    return missing.select("orderkey", "custkey", "orderdate", "totalprice")


# ---------------------------------------------------------------------------
# Runners


def _both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = tables.tpch_lines(spark, root)
    return parse_customers(lines), parse_orders(lines)


def run_parse_tpch_customers(spark, root):
    return parse_customers(tables.tpch_lines(spark, root))


def run_parse_tpch_orders(spark, root):
    return parse_orders(tables.tpch_lines(spark, root))


def run_tpch_rejects(spark, root):
    return tpch_rejects(tables.tpch_lines(spark, root))


def run_customer_order_comments(spark, root):
    """The pairs, also written as name TAB comment lines to a new folder."""
    saved = saved_table(customer_order_pairs(*_both(spark, root)), "customer-order-pairs")
    order = [F.col("custkey").cast("string"), F.col("name"), F.col("comment")]
    write_tsv(saved, new_work_dir(spark, "customer-order-lines"), ["name"], ["comment"], order=order)
    return saved.select("name", "comment")


def run_export_customer_order_comments_tsv(spark, root):
    customers, orders = _both(spark, root)
    path = write_customer_order_comments(customers, orders, new_work_dir(spark, "customer-orders"))
    return spark.read.text(path).withColumnRenamed("value", "line")


def run_orders_per_customer(spark, root):
    return orders_per_customer(*_both(spark, root))


def run_orders_without_customer(spark, root):
    return orders_without_customer(*_both(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _f(i: int) -> str:
    return _TRIM.format(x=f"parts[{i}]")


_INT = "[+-]?[0-9]+"
_DEC = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

_CLASSIFIED = f"""stripped as (
  select file, line_no, line, regexp_replace(line, '[ \\t\\n\\v\\f\\r]+$', '') as s,
    case when starts_with(file, 'customers') then 'customers'
         when starts_with(file, 'orders') then 'orders' end as tbl
  from tpch_lines),
split as (
  select *, case when ends_with(s, '|') then string_split(s[1:length(s) - 1], '|') end as parts
  from stripped where s <> ''),
classified as (
  select *, case
    when tbl is null then 'unknown_file'
    when not ends_with(s, '|') then 'no_terminator'
    when len(parts) <> case when tbl = 'customers' then 8 else 9 end then 'field_count'
    when tbl = 'customers' and not (
      regexp_full_match({_f(1)}, '{_INT}') and try_cast({_f(1)} as bigint) is not null
      and regexp_full_match({_f(4)}, '{_INT}') and try_cast({_f(4)} as int) is not null
      and regexp_full_match({_f(6)}, '{_DEC}') and try_cast({_f(6)} as decimal(12,2)) is not null)
      then 'bad_value'
    when tbl = 'orders' and not (
      regexp_full_match({_f(1)}, '{_INT}') and try_cast({_f(1)} as bigint) is not null
      and regexp_full_match({_f(2)}, '{_INT}') and try_cast({_f(2)} as bigint) is not null
      and regexp_full_match({_f(4)}, '{_DEC}') and try_cast({_f(4)} as decimal(12,2)) is not null
      and regexp_full_match({_f(5)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      and try_cast({_f(5)} as date) is not null)
      then 'bad_value'
  end as reason
  from split)"""

_CUSTOMERS = f"""customers as (
  select distinct on (s) cast({_f(1)} as bigint) as custkey, {_f(2)} as name, {_f(3)} as address,
    cast({_f(4)} as int) as nationkey, {_f(5)} as phone, cast({_f(6)} as decimal(12,2)) as acctbal,
    {_f(7)} as mktsegment, {_f(8)} as comment
  from classified where tbl = 'customers' and reason is null)"""

_ORDERS = f"""orders as (
  select distinct on (s) cast({_f(1)} as bigint) as orderkey, cast({_f(2)} as bigint) as custkey,
    {_f(3)} as orderstatus, cast({_f(4)} as decimal(12,2)) as totalprice,
    cast({_f(5)} as date) as orderdate, {_f(6)} as orderpriority, {_f(7)} as clerk,
    try_cast({_f(8)} as int) as shippriority, {_f(9)} as comment
  from classified where tbl = 'orders' and reason is null)"""

_ALL = f"with {_CLASSIFIED},\n{_CUSTOMERS},\n{_ORDERS}\n"

PARSE_TPCH_CUSTOMERS_SQL = _ALL + "select * from customers"

PARSE_TPCH_ORDERS_SQL = _ALL + "select * from orders"

TPCH_REJECTS_SQL = f"with {_CLASSIFIED}\nselect file, line_no, line, reason from classified where reason is not null"

CUSTOMER_ORDER_COMMENTS_SQL = _ALL + "select c.name, o.comment from customers c join orders o using (custkey)"

EXPORT_CUSTOMER_ORDER_COMMENTS_TSV_SQL = _ALL + """select coalesce(c.name, '') || chr(9) || coalesce(o.comment, '') as line
from customers c join orders o using (custkey)"""

ORDERS_PER_CUSTOMER_SQL = _ALL + """select c.custkey, c.name, o.orders, o.total_price, o.first_order, o.last_order
from customers c join (
  select custkey, count(*) as orders, cast(sum(totalprice) as decimal(22,2)) as total_price,
         min(orderdate) as first_order, max(orderdate) as last_order
  from orders group by custkey) o using (custkey)"""

ORDERS_WITHOUT_CUSTOMER_SQL = _ALL + """select orderkey, custkey, orderdate, totalprice from orders o
where not exists (select 1 from customers c where c.custkey = o.custkey)"""
