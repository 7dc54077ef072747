"""Result folders read back exactly; writers refuse to overwrite; jobs do not
depend on how their input is partitioned."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.plans import sales, text, tpch, viewing
from tessera.sources import store, tables
from tessera.sources.sinks import write_single_file, write_table, write_tsv
from tessera.sources.tpch import parse_customers, parse_orders
from tests.conftest import data_root
from tests.test_plans import plan_of

ROOT = "sf0.001"


def _read_lines_in_file_order(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_tsv_round_trip_keeps_rows_and_order(spark, tmp_path):
    lines = tables.text_lines(spark, data_root(ROOT))
    counts = text.word_count(lines)
    folder = write_tsv(counts.repartition(5), str(tmp_path / "counts"), ["word"], ["count"])
    written = _read_lines_in_file_order(folder)
    expected = sorted((r.word, r["count"]) for r in counts.collect())
    assert written == [f"{w}\t{c}" for w, c in expected]


def test_export_refuses_to_overwrite_a_run(spark, tmp_path):
    lines = tables.text_lines(spark, data_root(ROOT))
    path, back = text.export_word_counts_tsv(lines, str(tmp_path), run_id=7)
    assert path.endswith("/wordCount-7")
    assert back.count() == text.word_count(lines).count()
    with pytest.raises(AnalysisException):
        text.export_word_counts_tsv(lines, str(tmp_path), run_id=7)


def test_customer_order_lines_are_ordered_by_key_as_text(spark, tmp_path):
    raw = tables.tpch_lines(spark, data_root(ROOT))
    customers, orders = parse_customers(raw), parse_orders(raw)
    folder = tpch.write_customer_order_comments(customers, orders, str(tmp_path / "join"))
    written = _read_lines_in_file_order(folder)
    pairs = tpch.customer_order_pairs(customers, orders).collect()
    expected = [
        f"{p.name or ''}\t{p.comment or ''}"
        for p in sorted(pairs, key=lambda p: (str(p.custkey), p.name or "", p.comment or ""))
    ]
    assert written == expected


def test_single_file_report_keeps_position_order(spark, tmp_path):
    rows = [(i, f"line {i}") for i in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "position int, line string").repartition(4)
    folder = write_single_file(df, str(tmp_path / "report"))
    assert len(glob.glob(os.path.join(folder, "part-*"))) == 1
    assert _read_lines_in_file_order(folder) == [f"line {i}" for i in range(1, 51)]


def test_typed_table_round_trip(spark, tmp_path):
    rows = store.load_store_rows(tables.store_lines(spark, data_root(ROOT)))
    path = write_table(rows, str(tmp_path / "sales"))
    back = spark.read.parquet(path)
    assert back.schema == rows.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_store_jobs_ignore_input_partitioning(spark):
    lines = tables.store_lines(spark, data_root("odd"))
    spread = lines.repartition(7)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(store.load_store_rows(lines)) == rows(store.load_store_rows(spread))
    profit = sales.profit_by_key(store.load_store_rows(lines))
    assert rows(profit) == rows(sales.profit_by_key(store.load_store_rows(spread)))


def _rounded(row):
    # Double sums may differ in the last bits with the summation order.
    return tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)


def test_viewing_jobs_ignore_input_partitioning(spark):
    root = data_root("odd")
    vf, td = tables.viewing_fact(spark, root), tables.title_dim(spark, root)
    for job in (viewing.top_titles_by_hours, viewing.cost_per_hour_films, viewing.load_viewings):
        args = (vf,) if job is viewing.load_viewings else (vf, td)
        spread = (vf.repartition(9),) if job is viewing.load_viewings else (vf.repartition(9), td.repartition(3))
        a = sorted(map(_rounded, job(*args).collect()), key=str)
        b = sorted(map(_rounded, job(*spread).collect()), key=str)
        assert a == b


def test_top_k_is_a_bounded_sort(spark):
    plan = plan_of(text.top_k_words(tables.text_lines(spark, data_root(ROOT))))
    assert "TakeOrderedAndProject" in plan
    prefix = [tuple(r)[1:] for r in text.top_k_words(tables.text_lines(spark, data_root(ROOT)), 25).orderBy("position").collect()]
    full = text.word_counts_by_frequency(tables.text_lines(spark, data_root(ROOT))).orderBy("position").limit(25)
    assert prefix == [tuple(r)[1:] for r in full.collect()]
