"""The viewing star schema from a folder of comma-separated text exports.

Members, locations and viewings all have ten fields a line, so a line's table
follows from its file, not from its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.schemas import TABLES
from tessera.sources.delimited import route_by_file
from tessera.sources.sinks import saved_table

# Exports leave out when a row was changed, delivered or started.
_NOT_EXPORTED = ("updated_at", "started_at", "ingested_at")
STAR_TEXT = {
    name: StructType([c for c in TABLES[name] if c.name not in _NOT_EXPORTED])
    for name in ("title_dim", "member_dim", "location_dim", "viewing_fact")
}


def load_star_text(spark: SparkSession, path: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Typed tables by name, and the rejected lines, both written to new work folders.

    Every line that is no header is a row of its table or a reject.
    """
    found, rejects = route_by_file(spark, path, STAR_TEXT, header="id_")
    tables = {name: saved_table(rows, f"star-{name}") for name, rows in found.items()}
    record_id = F.split("line", ",", 2)[0].try_cast("long").alias("record_id")
    return tables, saved_table(rejects.select("table_name", record_id, "fields", "line"), "star-rejects")
