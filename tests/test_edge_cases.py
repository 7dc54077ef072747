"""Hand-written inputs for each rule and threshold of the jobs."""

import warnings

import pytest
from pyspark.sql import functions as F

from tessera.functions.costs import production_cost, star_glyphs, stars
from tessera.functions.formatting import double_text, fixed, money, percent_half_even, truncate_label
from tessera.functions.text import clean_word, missing_to_null, tokens, trim_control
from tessera.plans import sales, text, tpch, viewing
from tessera.sources.store import load_store_rows, store_rejects
from tessera.sources.tpch import parse_customers, parse_orders, tpch_rejects
from tests import builders as B


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def column_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


# --- text -----------------------------------------------------------------


def test_tokens_split_on_ascii_whitespace_runs(spark):
    df = one_col(spark, ["  a b ", "", "   ", "x\ty\x0bz\r\nw"])
    got = [sorted(r[0]) for r in df.select(tokens("v")).collect()]
    assert got == [["a", "b"], [], [], ["w", "x", "y", "z"]]


def test_clean_word_deletes_non_ascii_letters_then_lowercases(spark):
    df = one_col(spark, ["L'Assemblée", "été", "four", "fives", "«Loi»,"])
    assert column_values(df, clean_word("v")) == ["lassemble", "t", "four", "fives", "loi"]


def test_filtered_count_keeps_length_and_count_thresholds(spark):
    lines = ["fives " * 10, "nines " * 9, "four " * 20, "L'Assemblée " * 10]
    counts = {r.word: r["count"] for r in text.word_count(B.text_lines(spark, lines)).collect()}
    assert counts == {"fives": 10, "lassemble": 10}


def test_top_k_ties_by_token_and_k_below_one(spark):
    lines = B.text_lines(spark, ["a a b b c c c"])
    top2 = text.top_k_words(lines, 2).orderBy("position").collect()
    assert [(r.position, r.token, r["count"]) for r in top2] == [(1, "c", 3), (2, "a", 2)]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        top0 = text.top_k_words(lines, 0).collect()
    assert [r.token for r in top0] == ["c"] and caught
    with pytest.raises(TypeError):
        text.top_k_words(lines, 2.5)


def test_descending_sort_uses_byte_order(spark):
    df = spark.createDataFrame([(w,) for w in ["25", "149603", "Z", "a", "îles"]], "w string")
    ordered = [r.w for r in text.sort_descending(df, "w").orderBy("position").collect()]
    assert ordered == ["îles", "a", "Z", "25", "149603"]


def test_raw_counts_keep_case_and_punctuation(spark):
    lines = B.text_lines(spark, ["Loi loi, Loi", "\tloi,"])
    counts = {r.token: r["count"] for r in text.word_count_raw(lines).collect()}
    assert counts == {"Loi": 2, "loi,": 2}


def test_vocabulary_stats_counts_blank_lines_and_cleaned_words(spark):
    lines = B.text_lines(spark, ["Loi loi, 123", "", "  \t", "été"])
    row = text.corpus_vocabulary_stats(lines).first().asDict()
    assert row == {
        "lines": 4, "blank_lines": 2, "tokens": 4, "distinct_tokens": 4,
        "cleaned_words": 3, "distinct_cleaned": 2,
    }


def test_cleaned_word_variants(spark):
    lines = B.text_lines(spark, ["Loi loi, LOI loi Loi 42"])
    rows = {r.word: (r.spellings, r.occurrences) for r in text.cleaned_word_variants(lines).collect()}
    assert rows == {"loi": (4, 5)}


# --- retail lines -----------------------------------------------------------


def test_store_parse_quoting_repeats_and_rejects(spark):
    lines = [
        "Row ID,Order ID,Order Date",
        B.store_record(1, product_name='"Lamp, Blue"'),
        B.store_record(2, product_name='"Desk 24"" Wide"'),
        B.store_record(2, product_name='"Desk 24"" Wide"'),
        ",".join(B.store_record(3).split(",")[:17]),
        B.store_record(4, quantity="two"),
        B.store_record(5, sales="N/A"),
        B.store_record(6, profit="") ,
        B.store_record(7, product_name='"Unclosed, quote'),
        B.store_record(8) + "\r",
        "   ",
        "  Row ID,again",
        B.store_record(9) + ",,",
        B.store_record("x9"),
        B.store_record(10, quantity="NaN"),
    ]
    df = B.store_lines(spark, lines)
    good = {r.row_id: r for r in load_store_rows(df).collect()}
    assert sorted(good) == [1, 2, 8]
    assert good[2].line_no == 3
    reasons = {r.line_no: r.reason for r in store_rejects(df).collect()}
    assert reasons == {
        5: "field_count", 6: "bad_quantity", 7: "bad_sales", 8: "bad_profit",
        9: "field_count", 13: "field_count", 14: "bad_row_id", 15: "bad_quantity",
    }
    recon = sales.sales_reconciliation(df).first()
    assert (recon.lines, recon.blank_lines, recon.header_lines, recon.rejected, recon.repeated, recon.kept) == (
        15, 1, 2, 8, 1, 3
    )
    assert recon.kept + recon.repeated + recon.rejected + recon.header_lines + recon.blank_lines == recon.lines


def test_order_stats_counts_distinct_products_and_all_quantity(spark):
    lines = [
        B.store_record(1, product="p1", quantity="2"),
        B.store_record(2, product="p1", quantity="3"),
        B.store_record(3, product="p2", quantity="1"),
    ]
    stats = sales.order_stats(load_store_rows(B.store_lines(spark, lines))).first()
    assert (stats.distinct_products, stats.total_quantity) == (2, 6.0)
    line = sales.order_stats_lines(sales.order_stats(load_store_rows(B.store_lines(spark, lines)))).first()
    assert line.line == "US-1\tProduits distincts: 2, Quantité totale: 6.0"


def test_sales_keys_and_exact_money(spark):
    lines = [
        B.store_record(1, name="Ana", customer_id="C-1", profit="0.1"),
        B.store_record(2, name="Ana", customer_id="C-2", profit="0.2"),
        B.store_record(3, name="Bo", customer_id="C-3", profit="-1.5", date="13/40/26"),
    ]
    rows = load_store_rows(B.store_lines(spark, lines))
    by_name = {r.customer_name: r.profit for r in sales.profit_by_key(rows).collect()}
    assert by_name == {"Ana": 0.3, "Bo": -1.5}
    months = {(r.month, r.records) for r in sales.sales_by_month_category(rows).collect()}
    assert months == {("2026-01", 2)}
    top = sales.top_customers_by_profit(rows, 2).orderBy("position").collect()
    assert [(r.position, r.customer_id) for r in top] == [(1, "C-2"), (2, "C-1")]


# --- TPC-H lines -------------------------------------------------------------


def test_tpch_parse_routes_by_file_and_keeps_empty_comments(spark):
    rows = [
        ("customers_1.tbl", 1, "1|Customer#1|Rue 1, Paris|5|11-111|10.50|RETAIL|hello|"),
        ("customers_1.tbl", 2, "1|Customer#1|Rue 1, Paris|5|11-111|10.50|RETAIL|hello|  "),
        ("customers_1.tbl", 3, "2|Customer#2|Rue 2|x|22-222|1.00|RETAIL|c|"),
        ("customers_1.tbl", 4, "3|Customer#3|Rue 3|5|33-333"),
        ("orders_1.tbl", 1, "10|1|O|100.00|2026-01-02|1-URGENT|Clerk#1|0||"),
        ("orders_1.tbl", 2, "11|1|O|50.00|2026-01-03|1-URGENT|Clerk#1|0|c|"),
        ("orders_1.tbl", 3, "12|1|O|50.00|2026-01-03|1-URGENT|Clerk#1|0|"),
        ("orders_1.tbl", 4, "13|9|O|5.00|2026-02-30|1-URGENT|Clerk#1|0|c|"),
        ("orders_1.tbl", 5, "14|9|O|5.00|2026-02-03|1-URGENT|Clerk#1|0|c|"),
        ("orders_1.tbl", 6, "   "),
        ("notes.txt", 1, "a|b|"),
    ]
    lines = B.tpch_lines(spark, rows)
    customers = parse_customers(lines)
    orders = parse_orders(lines)
    assert customers.count() == 1
    assert sorted(r.comment for r in orders.collect()) == ["", "c", "c"]
    reasons = {(r.file, r.line_no): r.reason for r in tpch_rejects(lines).collect()}
    assert reasons == {
        ("customers_1.tbl", 3): "bad_value",
        ("customers_1.tbl", 4): "no_terminator",
        ("orders_1.tbl", 3): "field_count",
        ("orders_1.tbl", 4): "bad_value",
        ("notes.txt", 1): "unknown_file",
    }
    pairs = tpch.customer_order_comments(customers, orders).collect()
    assert sorted(r.comment for r in pairs) == ["", "c"]
    per = tpch.orders_per_customer(customers, orders).first()
    assert (per.custkey, per.orders, float(per.total_price)) == (1, 2, 150.0)
    missing = tpch.orders_without_customer(customers, orders).collect()
    assert [r.orderkey for r in missing] == [14]


def test_join_is_many_to_many(spark):
    c = spark.createDataFrame([(1, "a"), (1, "b"), (2, "lonely")], "custkey long, name string")
    o = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z"), (3, "orphan")], "custkey long, comment string")
    assert tpch.customer_order_comments(c, o).count() == 6


# --- viewing -----------------------------------------------------------------


def test_repeated_title_versions_do_not_double_hours(spark):
    import datetime as dt

    v = B.viewings(spark, [{"title_id": 7, "seconds": 7200.0}])
    t = B.titles(spark, [
        {"title_id": 7, "title": "Old, name #1", "updated_at": dt.datetime(2025, 1, 1)},
        {"title_id": 7, "title": "New, name #2", "updated_at": dt.datetime(2025, 6, 1)},
    ])
    rows = viewing.top_titles_by_hours(v, t).collect()
    assert [(r.rank, r.title_id, r.title, r.hours) for r in rows] == [(1, 7, "New, name #2", 2.0)]


def test_top_n_keeps_the_best(spark):
    v = B.viewings(spark, [{"viewing_id": i, "title_id": i, "seconds": 3600.0 * i} for i in range(1, 102)])
    t = B.titles(spark, [{"title_id": i} for i in range(1, 102)])
    rows = viewing.top_titles_by_hours(v, t).orderBy("rank").collect()
    assert len(rows) == 100 and rows[0].hours == 101.0 and rows[-1].hours == 2.0


def test_deliveries_count_once_with_first_values(spark):
    import datetime as dt

    v = B.viewings(spark, [
        {"viewing_id": 1, "seconds": 100.0, "ingested_at": B.T0 + dt.timedelta(days=2)},
        {"viewing_id": 1, "seconds": 50.0, "ingested_at": B.T0 + dt.timedelta(hours=1)},
        {"viewing_id": 1, "seconds": 50.0, "ingested_at": B.T0 + dt.timedelta(hours=1)},
        {"viewing_id": 2, "seconds": None},
        {"viewing_id": 3, "seconds": 0.0},
        {"viewing_id": 4, "title_id": None},
    ])
    clean = {r.viewing_id: r for r in viewing.load_viewings(v).collect()}
    assert clean[1].seconds == 50.0 and clean[1].ingested_at == B.T0 + dt.timedelta(hours=1)
    reasons = {r.viewing_id: r.reason for r in viewing.viewing_quarantine(v).collect()}
    assert reasons == {2: "no_seconds", 3: "zero_seconds", 4: "no_title"}
    lag = {r.band: (r.viewings, r.redelivered) for r in viewing.ingestion_lag_profile(v).collect()}
    assert lag["1h_to_1d"] == (1, 1)


@pytest.mark.parametrize(
    "title_id,minutes,cost",
    [(19, 100, 50e6), (20, 100, 75e6), (49, 100, 75e6), (50, 100, 100e6),
     (19, None, 25e6), (20, None, 50e6), (50, None, 75e6), (99, None, 75e6), (100, None, 100e6),
     (5, 0, 0.0), (5, -2, -1e6)],
)
def test_production_cost_tiers(spark, title_id, minutes, cost):
    df = spark.createDataFrame([(title_id, minutes)], "t long, m int")
    assert df.select(production_cost(F.col("t"), F.col("m"))).first()[0] == cost


def test_star_bands_and_glyphs(spark):
    df = one_col(spark, [9_999.0, 10_000.0, 50_000.0, 100_000.0, 500_000.0], "double")
    got = [(r[0], r[1]) for r in df.select(stars(F.col("v")).alias("s")).select("s", star_glyphs(F.col("s"))).collect()]
    assert got == [(5, "★★★★★"), (4, "★★★★☆"), (3, "★★★☆☆"), (2, "★★☆☆☆"), (1, "★☆☆☆☆")]


def test_money_units_are_chosen_before_rounding(spark):
    df = one_col(spark, [999.0, 1_000.0, 999_999.0, 1e6, 1e9], "double")
    assert column_values(df, money(F.col("v"))) == ["$999", "$1K", "$1000K", "$1.0M", "$1.00B"]
    assert column_values(df, money(F.col("v"), ","))[3] == "$1,0M"


def test_labels_and_numbers(spark):
    df = one_col(spark, ["x" * 40, "y" * 41])
    assert column_values(df, truncate_label(F.col("v"))) == ["x" * 40, "y" * 37 + "..."]
    nums = one_col(spark, [6.25, 0.125, 3.0, 12.5], "double")
    assert column_values(nums, percent_half_even(F.col("v"))) == ["6.2", "0.1", "3.0", "12.5"]
    assert column_values(nums, fixed(F.col("v"), 2, ",")) == ["6,25", "0,13", "3,00", "12,50"]
    assert column_values(nums, double_text(F.col("v"))) == ["6.25", "0.125", "3.0", "12.5"]


def test_missing_values_and_trimming(spark):
    df = one_col(spark, [None, "", "  ", "NULL", "null", " Drame\t", "DRAME"])
    assert column_values(df, missing_to_null("v")) == [None, None, None, None, None, "Drame", "DRAME"]
    assert column_values(one_col(spark, ["\r x \x01"]), trim_control("v")) == ["x"]


def test_cost_summary_mean_is_unweighted(spark):
    ranked = spark.createDataFrame(
        [(1, 1, "A", 4.0, 100.0, 25.0, 5), (2, 2, "B", 1.0, 100.0, 100.0, 5)],
        "rank int, title_id long, title string, hours double, cost double, cost_per_hour double, stars int",
    )
    row = viewing.cost_per_hour_summary(ranked).first()
    assert row.mean_cost_per_hour == 62.5 and row.best_title == "A" and row.worst_title == "B"
    empty = viewing.cost_per_hour_summary(ranked.limit(0)).first()
    assert empty.films == 0 and empty.best_title is None


def test_cost_ranking_excludes_zero_minutes_unwatched_and_documentaries(spark):
    v = B.viewings(spark, [{"viewing_id": 1, "title_id": 1}, {"viewing_id": 2, "title_id": 3}])
    t = B.titles(spark, [
        {"title_id": 1, "minutes": 0},
        {"title_id": 2},
        {"title_id": 3, "content_type": "Documentaire"},
    ])
    assert viewing.cost_per_hour_films(v, t).count() == 0


def test_completion_first_viewing_per_member_and_title(spark):
    v = B.viewings(spark, [
        {"viewing_id": 1, "completed": 0},
        {"viewing_id": 2, "completed": 1},
        {"viewing_id": 3, "title_id": 2, "completed": 1},
        {"viewing_id": 4, "title_id": 99, "completed": 1},
    ])
    t = B.titles(spark, [{"title_id": 1}, {"title_id": 2, "genre": "null"}])
    m = B.members(spark, [{"member_id": 1, "country": " France "}])
    once = viewing.completion_rate_by_genre_country(v, t, m).collect()
    assert [(r.genre, r.country, r.completed, r.total) for r in once] == [("Drame", "France", 0, 1)]
    every = viewing.completion_rate_every_viewing(v, t, m).first()
    assert (every.completed, every.total, every.rate) == (1, 2, 50.0)
    cov = viewing.completion_coverage_summary(v, t, m).first().asDict()
    assert cov == {"titles_with_genre": 1, "members_with_country": 1, "viewings": 3, "matched": 1, "groups": 1}
