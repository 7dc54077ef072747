"""Physical plans of the main jobs: scans read only the needed columns with
filters pushed down, aggregations combine map-side before the shuffle, and
no plan pairs every row with every other or leaves the JVM per row."""

import contextlib
import io
import re

import pytest

from tessera.plans import sales, text, tpch, viewing
from tessera.sources import tables
from tessera.sources.tpch import parse_customers, parse_orders
from tests.conftest import data_root


def viewing_job(job, *dims):
    read = {"title": tables.title_dim, "member": tables.member_dim}
    return lambda spark, root: job(tables.viewing_fact(spark, root), *[read[d](spark, root) for d in dims])


# Jobs that write their result are planned before they write it.
JOBS = {
    "word_count_filtered": lambda spark, root: text.word_count(tables.text_lines(spark, root)),
    "top_k_words": text.run_top_k_words,
    "profit_by_customer": sales.run_profit_by_customer_id,
    "order_stats": sales.run_order_stats,
    "customer_order_comments": lambda spark, root: tpch.customer_order_comments(
        parse_customers(tables.tpch_lines(spark, root)), parse_orders(tables.tpch_lines(spark, root))
    ),
    "top_titles_by_hours": viewing_job(viewing.top_titles_by_hours, "title"),
    "cost_per_hour_films": viewing_job(viewing.cost_per_hour_films, "title"),
    "completion_rate_by_genre_country": viewing_job(viewing.completion_rate_by_genre_country, "title", "member"),
    "completion_coverage_summary": viewing.run_completion_coverage_summary,
    "hours_by_genre_country": viewing.run_hours_by_genre_country,
    "top_titles_per_country": viewing.run_top_titles_per_country,
    "daily_viewing_activity": viewing.run_daily_viewing_activity,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark):
    root = data_root("sf0.001")
    return {name: plan_of(job(spark, root)) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pairwise_join_or_row_at_a_time_python(plans, name):
    for op in FORBIDDEN:
        assert op not in plans[name], op


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_shuffle_of_an_aggregate_is_combined_first(plans, name):
    tree = plans[name].split("\n\n")[0]
    lines = tree.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line or re.search(r"\bExchange \(\d+\)", line):
            below = lines[i + 1] if i + 1 < len(lines) else ""
            above = lines[i - 1] if i > 0 else ""
            if "Aggregate" in above:
                assert "Aggregate" in below, (name, above, line, below)


def test_viewing_scans_read_only_needed_columns(plans):
    schemas = re.findall(r"Location: .*viewing_fact.*\n(?:.*\n)*?ReadSchema: (struct<[^\n]*>)", plans["top_titles_by_hours"])
    assert schemas, plans["top_titles_by_hours"]
    for schema in schemas:
        assert "device_id" not in schema and "viewing_cost" not in schema and "member_id" not in schema


def test_file_prefix_filter_reaches_the_tpch_scan(plans):
    assert "StringStartsWith(file,customers)" in plans["customer_order_comments"]
    assert "StringStartsWith(file,orders)" in plans["customer_order_comments"]


def test_completion_rates_shuffle_the_fact_only_to_deduplicate_and_group(plans):
    # Viewing dedup, (member, title) dedup and the final (genre, country)
    # aggregate, plus one version merge per dimension: five exchanges.
    tree = plans["completion_rate_by_genre_country"].split("\n\n")[0]
    assert len(re.findall(r"\bExchange \(\d+\)", tree)) <= 5
