"""Hours watched per start day and title, kept current batch by batch.

The stored table lives in one folder and only ever gains files. Each refresh
writes the days that its deliveries change, in full, under a number of its own:
``viewings`` (the first delivery of each viewing), ``hours`` and, last, ``days``,
the list of those days. A day's current content is that of the greatest number
that lists it, so other days stay untouched, an interrupted refresh is never
read, and readers see a refresh as a whole or not at all.

Late deliveries land in their own past days. To count a viewing once, a refresh
looks its ids up among those stored: it reads two narrow columns of the stored
viewings, but rewrites changed days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.versions import first_deliveries
from tessera.plans.common import hours_of
from tessera.sources.sinks import saved_table

_PARTS = {
    "viewings": "viewing_id long, title_id long, seconds double, ingested_at timestamp_ntz, refresh int, day date",
    "hours": "title_id long, viewings long, hours double, refresh int, day date",
    "days": "day date, refresh int",
}


def refresh_daily_hours(deliveries: DataFrame, store: str) -> None:
    """Fold delivered viewing records into the table stored in the folder ``store``.

    A viewing counts once, with the values of its earliest delivery, in whichever
    batch that comes; so batches may overlap, repeat or come in any order.
    """
    spark = deliveries.sparkSession
    stored = _current(spark, store, "viewings")
    batch = first_deliveries(deliveries, ["viewing_id", "title_id", "seconds", "started_at", "ingested_at"])
    batch = batch.withColumn("day", F.to_date("started_at")).drop("started_at")
    known = stored.select("viewing_id", F.col("ingested_at").alias("known_at"), F.col("day").alias("known_day"))
    changed = batch.join(known, "viewing_id", "left").filter("known_at is null or ingested_at < known_at")
    changed = saved_table(changed, "changed-viewings")
    if changed.isEmpty():
        return

    number = max(_numbers(spark, f"{store}/*/refresh=*"), default=0) + 1
    days = changed.select(F.explode(F.array("day", "known_day")).alias("day")).filter("day is not null").distinct()
    others = stored.join(F.broadcast(days), "day").join(changed, "viewing_id", "left_anti")  # days are few
    columns = ["viewing_id", "title_id", "seconds", "ingested_at", "day"]
    viewings = others.select(columns).unionAll(changed.select(columns))
    viewings.hint("rebalance", "day").write.partitionBy("day").parquet(f"{store}/viewings/refresh={number}")
    viewings = _read(spark, store, "viewings", [number])
    hours = viewings.filter("title_id is not null").groupBy("day", "title_id").agg(
        F.count("*").alias("viewings"), hours_of(F.col("seconds")).alias("hours")
    )
    hours.hint("rebalance", "day").write.partitionBy("day").parquet(f"{store}/hours/refresh={number}")
    days.write.parquet(f"{store}/days/refresh={number}")


def read_daily_hours(spark: SparkSession, store: str) -> DataFrame:
    """(day, title_id, viewings, hours) as of the last complete refresh."""
    return _current(spark, store, "hours").select("day", "title_id", "viewings", "hours")


def _current(spark: SparkSession, store: str, part: str) -> DataFrame:
    """The current rows of all days. Spark reads only the folders that hold them."""
    complete = _numbers(spark, f"{store}/days/refresh=*/_SUCCESS")
    if not complete:
        return spark.createDataFrame([], _PARTS[part])
    latest = _read(spark, store, "days", complete).groupBy("day").agg(F.max("refresh").alias("refresh"))
    return _read(spark, store, part, complete).join(F.broadcast(latest), ["day", "refresh"])


def _read(spark: SparkSession, store: str, part: str, numbers: list[int]) -> DataFrame:
    paths = [f"{store}/{part}/refresh={n}" for n in numbers]
    return spark.read.schema(_PARTS[part]).option("basePath", f"{store}/{part}").parquet(*paths)


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The refresh numbers in the paths that match ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().toString().rpartition("refresh=")[2].partition("/")[0]) for f in found)
