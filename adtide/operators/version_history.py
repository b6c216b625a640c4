"""All deliveries of a report as one history of row versions.

Most rows of a restated date come again unchanged, so a history with validity
intervals is much smaller than the snapshots, and the current table of any day
can be restored from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.operators.snapshots import CURRENT_COLUMNS, partition_list


def report_version_history(raw: DataFrame) -> DataFrame:
    """One row per data date, content and unbroken run of snapshots that hold it in the same number of copies.

    A run is unbroken if the date's snapshots between its ends all hold the
    content. ``valid_from`` is its first snapshot, ``valid_to`` the date's next
    one after it, null where there is none.
    """
    in_order = Window.partitionBy("dt").orderBy("snapshot")
    deliveries = partition_list(raw).select(
        "dt", "snapshot", F.row_number().over(in_order).alias("number"), F.lead("snapshot").over(in_order).alias("next")
    )
    held = raw.groupBy(*CURRENT_COLUMNS, "snapshot").agg(F.count("*").alias("copies")).join(deliveries, ["dt", "snapshot"])
    # A content has one entry per delivery of its date, so these lists are short however many rows there are.
    seen = F.array_sort(F.collect_list(F.struct("number", "copies", "snapshot", "next")))
    contents = held.groupBy(*CURRENT_COLUMNS).agg(seen.alias("seen"))

    def goes_on(before: Column, after: Column) -> Column:
        return F.coalesce((before["number"] + 1 == after["number"]) & (before["copies"] == after["copies"]), F.lit(False))

    firsts = F.filter("seen", lambda entry, at: (at == 0) | ~goes_on(F.get("seen", at - 1), entry))
    lasts = F.filter("seen", lambda entry, at: ~goes_on(entry, F.get("seen", at + 1)))
    runs = contents.select(*CURRENT_COLUMNS, F.explode(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("run"))
    return runs.select(
        *CURRENT_COLUMNS, F.col("run.first.copies").alias("copies"), F.col("run.first.snapshot").alias("valid_from"), F.col("run.last.next").alias("valid_to")
    )


def restored(history: DataFrame, day: str) -> DataFrame:
    """The current table as it was after publishing every snapshot up to ``day``."""
    valid = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return valid.select(*CURRENT_COLUMNS, copies.alias("copy")).drop("copy")
