"""Publishing finished snapshots as their commit marks stream in.

A snapshot is finished once a writer leaves a mark for it without a data
date. Each micro-batch of marks (``foreachBatch``) finds the snapshots it
finishes that no earlier batch did, and for every data date those snapshots
hold it replaces the current table's partition with the rows of the
greatest finished snapshot holding that date. That is the state publishing
the snapshots one by one in ascending order would leave, reached with one
write; an older snapshot finished late therefore never rolls back a date a
newer one already holds.

The batch records its newly finished snapshots under its batch id after the
publish. A batch that Spark re-runs after a failure reads only earlier
batches' records, computes the same partitions again and overwrites them
with the same rows, so nothing is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtide.operators.snapshots import CURRENT_COLUMNS, partition_list, publish_latest
from adtide.schema import declared_schema

PUBLISHED_SCHEMA = StructType([StructField("snapshot", StringType()), StructField("batch_id", LongType())])


class SnapshotPublisher:
    """``foreachBatch`` handler over commit marks that publishes finished snapshots."""

    def __init__(self, insights: DataFrame, current_path: str, published_path: str) -> None:
        self.insights = insights
        self.current_path = current_path
        self.published_path = published_path

    def prepare(self, spark: SparkSession) -> None:
        """Create the empty record of published snapshots and the empty current table."""
        spark.createDataFrame([], PUBLISHED_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(
            self.published_path
        )
        spark.createDataFrame([], declared_schema(("dt",))).write.mode("ignore").partitionBy("dt").parquet(
            self.current_path
        )

    def published(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(self.published_path)

    def current(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(declared_schema(("dt",))).parquet(self.current_path).select(*CURRENT_COLUMNS)

    def __call__(self, marks: DataFrame, batch_id: int) -> None:
        spark = marks.sparkSession
        earlier = self.published(spark).where(F.col("batch_id") < batch_id).select("snapshot")
        finishing = marks.where(F.col("dt").isNull()).select("snapshot").distinct()
        new = finishing.join(earlier, "snapshot", "left_anti").persist()
        if new.isEmpty():
            new.unpersist()
            return
        # Both sides are sets of snapshot days or data dates: one row per day
        # of the delivery history, small enough to broadcast at any table size.
        finished = earlier.union(new).distinct()
        held = partition_list(self.insights.join(F.broadcast(finished), "snapshot", "left_semi")).persist()
        touched = held.join(F.broadcast(new), "snapshot", "left_semi").select("dt").distinct()
        publish_latest(self.insights, self.current_path, held=held.join(F.broadcast(touched), "dt", "left_semi"))
        held.unpersist()
        new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.published_path)
        new.unpersist()
