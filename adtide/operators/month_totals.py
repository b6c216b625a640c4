"""Monthly campaign totals that follow the snapshots of the report.

Every snapshot restates a few data dates whole. Its rows are summed once, by
date and campaign. Those sums are small and kept for all snapshots. Following a
snapshot then means to add up, from the sums alone, the months that have a date
in it; the folders of all other months stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators.snapshots import int_text, newest_holding, rows_of, write_partitions

COUNTERS = ["impressions", "clicks", "total_actions"]
TOTALS_SCHEMA = "campaign_id string, impressions bigint, clicks bigint, total_actions bigint, spend double, newest_snapshot string, month string"


def delivered_sums(insights: DataFrame) -> DataFrame:
    """Sums of each snapshot by data date and campaign; rows equal in every column count once."""
    counters = [F.sum(F.coalesce(int_text(F.col(name)), F.lit(0))).alias(name) for name in COUNTERS]
    spend = F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")
    sums = insights.distinct().groupBy("snapshot", "dt", "campaign_id").agg(*counters, spend)
    return sums.withColumn("month", F.substring("dt", 1, 7))


class MonthTotals:
    """Stored totals per month and campaign, in one folder per month.

    ``sums`` has the sums of all delivered snapshots, as ``delivered_sums`` gives them.
    """

    def __init__(self, sums: DataFrame, path: str) -> None:
        self.sums = sums
        self.path = path

    def follow(self, snapshot: str, months: list[str]) -> None:
        """Bring the totals of ``months`` to what they are once ``snapshot`` is published.

        Each month is replaced whole, so a campaign that left it leaves no
        total behind, and a repeated call changes nothing.
        """
        known = self.sums.where(F.col("month").isin(months) & (F.col("snapshot") <= snapshot))
        current = rows_of(known, newest_holding(known))
        totals = current.groupBy("month", "campaign_id").agg(
            *(F.sum(name).alias(name) for name in [*COUNTERS, "spend"]), F.max("snapshot").alias("newest_snapshot")
        )
        write_partitions(totals, self.path, ["month"])

    def follow_all(self) -> None:
        """Follow every snapshot in text order; the list of snapshots with their months is one entry per delivery."""
        months = self.sums.groupBy("snapshot").agg(F.collect_set("month").alias("months"))
        for row in months.orderBy("snapshot").collect():
            self.follow(row.snapshot, row.months)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOTALS_SCHEMA).parquet(self.path).select("month", "campaign_id", *COUNTERS, "spend", "newest_snapshot")
