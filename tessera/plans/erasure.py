"""Right to erasure: members who cancelled disappear from the stored tables, their viewings lose the link to them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import MEMBERS_CTE, VIEWINGS_CTE, current_members, with_ctes
from tessera.plans.viewing import load_viewings
from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import remove_own_folder, write_table

FORMER = "Résilié"
# What could lead from a viewing back to the member.
LINKS = ("member_id", "device_id", "location_id")


def erase_former_members(viewings: DataFrame, members: DataFrame, viewings_to: str, members_to: str) -> dict[str, int]:
    """Write both tables to new folders without the members whose current status says that they cancelled.

    Of such a member no row is left, older versions included. Their viewings stay, so
    that totals per title don't change, but lose all that could identify the member.
    Both results are complete tables; whoever owns the folders they came from then
    deletes those. Returns the numbers of viewings changed and member rows removed.
    """
    former = current_members(members.select("member_id", "status", "updated_at")).filter(F.col("status") == FORMER)
    former = former.select("member_id", F.col("member_id").alias("former"))
    changed, removed = Observation("viewings"), Observation("members")

    linked = viewings.join(former, "member_id", "left").observe(changed, F.count("former").alias("n"))
    erased = {c: F.when(F.col("former").isNull(), F.col(c)) for c in LINKS}
    write_table(linked.select([erased.get(c, F.col(c)).alias(c) for c in viewings.columns]), viewings_to)
    known = members.join(former, "member_id", "left").observe(removed, F.count("former").alias("n"))
    write_table(known.filter("former is null").select(members.columns), members_to)
    return {"viewings changed": changed.get["n"], "member rows removed": removed.get["n"]}


def run_erase_former_members(spark: SparkSession, root: str) -> DataFrame:
    """Store both tables, erase former members from them and return the stored viewings."""
    stored = {name: new_work_dir(spark, name) for name in ("viewings", "members")}
    write_table(load_viewings(tables.viewing_fact(spark, root)), stored["viewings"])
    write_table(tables.member_dim(spark, root), stored["members"])
    erased = {name: new_work_dir(spark, f"{name}-erased") for name in stored}
    report = erase_former_members(*[spark.read.parquet(path) for path in stored.values()], *erased.values())
    for path in stored.values():
        remove_own_folder(spark, path)
    logging.getLogger(__name__).info("erasure: %s", report)
    return spark.read.parquet(erased["viewings"])


ERASE_FORMER_MEMBERS_SQL = with_ctes(VIEWINGS_CTE, MEMBERS_CTE) + f""", former as (
  select member_id as former from members where status = '{FORMER}' and member_id is not null)
select viewing_id, case when former is null then member_id end as member_id, title_id,
  case when former is null then device_id end as device_id, case when former is null then location_id end as location_id,
  start_date_id, start_hour_id, seconds, completed, viewing_cost, started_at, ingested_at
from viewings left join former on member_id = former"""
