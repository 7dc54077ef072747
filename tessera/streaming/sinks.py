"""An exactly-once table for ``foreachBatch`` output.

Structured Streaming replays a micro-batch after a failure with the same input
and state, so its output is identical; the sink must only make sure a replay
never doubles it. Each attempt writes its rows into a folder of its own
(``batch_id=N/attempt=aXXXX``), which Spark completes with a success file.
Readers take one complete attempt of each batch. An interrupted attempt stays
unread, whatever part of it was written, and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """Rows of ``schema`` appended per micro-batch, read back as one table with ``batch_id``."""

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Write a micro-batch's rows; return the new folder that holds them."""
        path = f"{self.path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows of every completed batch (before batch ``before``), with their ``batch_id``; none before the first."""
        batches = {n: path for n, path in self._complete(spark).items() if before is None or n < before}
        if not batches:
            return spark.createDataFrame([], f"{self.schema}, batch_id int")
        return spark.read.option("basePath", self.path).parquet(*batches.values()).drop("attempt")

    def read_latest(self, spark: SparkSession, before: int) -> DataFrame:
        """The rows of the last completed batch before batch ``before``; none if there is no such batch."""
        earlier = {n: path for n, path in self._complete(spark).items() if n < before}
        if not earlier:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(earlier[max(earlier)])

    def _complete(self, spark: SparkSession) -> dict[int, str]:
        """The folder of one complete attempt of each batch."""
        root = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id=*/attempt=*/_SUCCESS")
        found = root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(root) or []
        complete = sorted((status.getPath().getParent().toString() for status in found), reverse=True)
        # The attempts of a batch hold the same rows; the first by name is read.
        return {int(path.rpartition("/batch_id=")[2].partition("/")[0]): path for path in complete}
