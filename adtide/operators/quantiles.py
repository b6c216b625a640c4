"""Exact and approximate quantiles per group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float, bin_width: float) -> DataFrame:
    """Exact lower q-quantile of ``value`` per group: the smallest value with at
    least a fraction q of the group at or below it.

    Values are first counted in fixed-width bins; a running sum over the
    (small) per-group bin table finds the bin that holds rank ceil(q * n);
    only that bin's values are ranked. Returns keys and column ``q``.
    """
    v = df.where(F.col(value).isNotNull()).select(*keys, value).withColumn(
        "_bin", F.floor(F.col(value) / F.lit(bin_width))
    )
    bins = v.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_bin")
    whole = Window.partitionBy(*keys)
    bins = bins.select(
        *keys, "_bin", "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    ).withColumn("_k", F.ceil(F.col("_n") * F.lit(q)).cast("long"))
    bins = bins.withColumn("_k", F.greatest(F.col("_k"), F.lit(1)))
    target = bins.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))).select(
        *keys, "_bin", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")
    )
    inside = v.join(target, keys + ["_bin"])
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(value))
    ranked = inside.select(*keys, value, "_r", rank.alias("_rn"))
    return ranked.where(F.col("_rn") == F.col("_r")).select(*keys, F.col(value).alias("q"))
