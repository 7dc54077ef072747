"""Very long lines, interrupted streaming batches and many small groups."""

import os

from pyspark.sql import functions as F

from tessera.plans.approx import approx_distinct_viewers_per_title
from tessera.sources.store import load_store_rows, store_rejects
from tessera.streaming.sinks import BatchTable
from tests import builders as B


def test_retail_lines_of_any_length(spark):
    quoted = B.store_record(1, product_name='"' + "a, " * 40_000 + '"')
    lines = B.store_lines(spark, [quoted, "," * 50_000, B.store_record(2)])
    assert sorted(int(r.row_id) for r in load_store_rows(lines).collect()) == [1, 2]
    assert [r.reason for r in store_rejects(lines).collect()] == ["field_count"]


def test_replay_after_an_interrupted_batch(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"), "id long")
    table.write(spark.range(5), 0)
    # What a crash leaves behind: part of the rows and no success file.
    spark.range(3).write.parquet(f"{table.path}/batch_id=1/attempt=a0")
    os.remove(f"{table.path}/batch_id=1/attempt=a0/_SUCCESS")
    for _ in range(2):
        table.write(spark.range(5, 9), 1)
    assert sorted((r.batch_id, r.id) for r in table.read(spark).collect()) == [(int(i > 4), i) for i in range(9)]


def test_distinct_viewers_of_many_small_titles(spark):
    rows = spark.range(3000).select(F.col("id").alias("title_id"), F.explode(F.sequence(F.lit(0), 4 + F.col("id") % 26)).alias("n"))
    views = rows.select("title_id", (F.xxhash64("title_id", "n")).alias("member_id"))
    found = approx_distinct_viewers_per_title(views).collect()
    assert len(found) == 3000
    assert all(abs(r.approx_members - (5 + r.title_id % 26)) <= 0.05 * (5 + r.title_id % 26) for r in found)
