"""Laws that tie the jobs' results together on the real small tables."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import approx, sales, text, tpch, viewing
from tessera.plans.common import finite
from tessera.sources import tables
from tessera.sources.store import classify_store_lines
from tests.conftest import data_root

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root", ROOTS)
def test_sales_totals_agree_and_lines_are_accounted_for(spark, root):
    path = data_root(root)
    state = sales.run_sales_by_date_state(spark, path).agg(F.sum("sales")).first()[0]
    category = sales.run_sales_by_date_category(spark, path).agg(F.sum("sales")).first()[0]
    assert state == pytest.approx(category)
    recon = sales.run_sales_reconciliation(spark, path).first()
    assert recon.kept + recon.repeated + recon.rejected + recon.header_lines + recon.blank_lines == recon.lines
    assert recon.total_sales == pytest.approx(state)
    by_id = sales.run_profit_by_customer_id(spark, path).agg(F.sum("profit")).first()[0]
    by_name = sales.run_profit_by_customer(spark, path).agg(F.sum("profit")).first()[0]
    assert by_id == pytest.approx(by_name)


@pytest.mark.parametrize("root", ROOTS)
def test_tpch_lines_are_accounted_for(spark, root):
    path = data_root(root)
    lines = tables.tpch_lines(spark, path)
    from tessera.sources.tpch import classify_tpch_lines

    c = classify_tpch_lines(lines)
    good = c.filter(~F.col("blank") & F.col("reason").isNull()).count()
    blank = c.filter(F.col("blank")).count()
    rejected = tpch.run_tpch_rejects(spark, path).count()
    assert good + rejected + blank == lines.count()
    orders = tpch.run_parse_tpch_orders(spark, path)
    customers = tpch.run_parse_tpch_customers(spark, path)
    with_customer = orders.join(customers.select("custkey").distinct(), "custkey", "left_semi").count()
    assert tpch.orders_without_customer(customers, orders).count() + with_customer == orders.count()


@pytest.mark.parametrize("root", ROOTS)
def test_text_laws(spark, root):
    path = data_root(root)
    lines = tables.text_lines(spark, path)
    stats = text.corpus_vocabulary_stats(lines).first()
    raw = text.word_count_raw(lines)
    assert raw.agg(F.sum("count")).first()[0] == stats.tokens
    assert stats.distinct_tokens <= stats.tokens and stats.cleaned_words <= stats.tokens
    ranked = [tuple(r) for r in text.word_counts_by_frequency(lines).orderBy("position").collect()]
    top = [tuple(r) for r in text.top_k_words(lines, 10).orderBy("position").collect()]
    assert top == ranked[: len(top)]
    assert all(a[2] >= b[2] for a, b in zip(ranked, ranked[1:]))
    strict = {r.word for r in text.word_count(lines, min_count=20).collect()}
    loose = {r.word for r in text.word_count(lines, min_count=10).collect()}
    assert strict <= loose
    per_file = text.word_count_per_file(lines).groupBy("word").agg(F.sum("count").alias("c"))
    total = text.word_count(lines, min_count=1)
    assert per_file.join(total, "word").filter(F.col("c") != F.col("count")).count() == 0


@pytest.mark.parametrize("root", ROOTS)
def test_viewing_laws(spark, root):
    path = data_root(root)
    vf = tables.viewing_fact(spark, path)
    distinct_ids = vf.select("viewing_id").distinct().count()
    assert viewing.run_load_viewings(spark, path).count() == distinct_ids
    quarantined = viewing.run_viewing_quarantine(spark, path).count()
    seconds = F.col("seconds")
    usable = viewing.load_viewings(vf).filter(F.col("title_id").isNotNull() & finite(seconds) & (seconds != 0))
    assert quarantined + usable.count() == distinct_ids
    rates = viewing.run_completion_rate_by_genre_country(spark, path)
    assert rates.filter((F.col("completed") > F.col("total")) | (F.col("rate") > 100)).count() == 0
    every = viewing.run_completion_rate_every_viewing(spark, path)
    joined = rates.join(every, ["genre", "country"]).filter(rates.total > every.total)
    assert joined.count() == 0
    cov = viewing.run_completion_coverage_summary(spark, path).first()
    assert cov.matched <= cov.viewings
    assert cov.matched == (rates.agg(F.sum("total")).first()[0] or 0)
    stars = viewing.run_films_by_star_band(spark, path).agg(F.sum("films")).first()[0] or 0
    assert stars == viewing.film_costs_per_hour(vf, tables.title_dim(spark, path)).count()
    hours = viewing.run_hours_per_title(spark, path)
    top = viewing.run_top_titles_by_hours(spark, path)
    named = hours.filter((F.col("hours") > 0) & (F.trim("title") != ""))
    best = named.orderBy(F.col("hours").desc(), "title_id").limit(100).select("title_id").collect()
    assert [r.title_id for r in best] == [r.title_id for r in top.orderBy("rank").collect()]


@pytest.mark.parametrize("root", ["sf0.01"])
def test_approximate_results_within_their_bounds(spark, root):
    path = data_root(root)
    vf = tables.viewing_fact(spark, path)
    exact = vf.filter(F.col("title_id").isNotNull() & F.col("member_id").isNotNull()).groupBy("title_id").agg(
        F.count_distinct("member_id").alias("exact")
    )
    est = approx.run_approx_distinct_viewers_per_title(spark, path)
    both = exact.join(est, "title_id", "full")
    assert both.filter(
        F.col("exact").isNull() | F.col("approx_members").isNull()
        | (F.abs(F.col("approx_members") - F.col("exact")) > 0.05 * F.col("exact"))
    ).count() == 0
    daily = approx.run_approx_daily_distinct_members(spark, path)
    exact_daily = vf.filter(F.col("member_id").isNotNull()).groupBy(F.to_date("started_at").alias("day")).agg(
        F.count_distinct("member_id").alias("exact")
    )
    assert daily.join(exact_daily, "day").filter(
        F.abs(F.col("approx_members") - F.col("exact")) > 0.05 * F.col("exact")
    ).count() == 0


def test_quantiles_are_values_within_rank_error(spark):
    path = data_root("sf0.01")
    vf = tables.viewing_fact(spark, path)
    from tessera.plans.common import finite, titles_with_genre, viewings

    v = viewings(vf, ["title_id", "seconds"]).filter(finite(F.col("seconds")))
    values = v.join(titles_with_genre(tables.title_dim(spark, path)), "title_id")
    per_genre = {}
    for r in values.select("genre", "seconds").collect():
        per_genre.setdefault(r.genre, []).append(r.seconds)
    for r in approx.run_approx_seconds_quantiles_by_genre(spark, path).collect():
        xs = sorted(per_genre[r.genre])
        assert r.viewings == len(xs)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in xs
            lo = sum(1 for x in xs if x < value) / len(xs)
            hi = sum(1 for x in xs if x <= value) / len(xs)
            assert lo - 0.01 <= q <= hi + 0.01


def test_heavy_hitters_meet_their_bounds(spark):
    path = data_root("sf0.01")
    lines = tables.text_lines(spark, path)
    exact = {r.word: r["count"] for r in text.word_count(lines, min_count=1).collect()}
    n = sum(exact.values())
    got = {r.word: r.approx_count for r in text.approx_top_words(lines).collect()}
    assert len(got) <= 1000
    for word, c in exact.items():
        if c > 0.005 * n:
            assert word in got
    for word, c in got.items():
        assert exact[word] >= 0.001 * n
        assert abs(c - exact[word]) <= 0.001 * n


def test_classification_of_every_store_line(spark):
    path = data_root("odd")
    c = classify_store_lines(tables.store_lines(spark, path))
    kinds = {r.kind for r in c.select("kind").distinct().collect()}
    assert kinds <= {"blank", "header", "reject", "good"}
    assert c.count() == tables.store_lines(spark, path).count()
