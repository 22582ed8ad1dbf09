"""Ranks within large groups without sorting a whole group in one task.

A window over a group puts the whole group in one task.  For a rank by a
value with a known coarse range (runs, averages), the rows are split into
integer bins of the value: one small aggregate counts rows per bin, a
window over the bin counts (a few hundred rows per group) gives the number
of rows in higher bins, and the exact rank is finished inside each bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_binned(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bin_value: Column,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Adds rank_col = 1 + rows of the same group strictly ahead of this one.

    "Ahead" means a higher value when `descending`, a lower one otherwise.
    `bin_value` must order the same way as `value` (a floor of a number, a
    prefix of a string), so rows in a bin ahead are always ahead.  Rows with
    a NULL value get a NULL rank.  Group keys must not be NULL.
    """
    keys = list(keys)
    tagged = df.withColumn("_v", value).withColumn("_bin", bin_value)
    counts = (
        tagged.filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_bin")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    bin_order = F.col("_bin").desc() if descending else F.col("_bin").asc()
    ahead = Window.partitionBy(*keys).orderBy(bin_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_above", F.coalesce(F.sum("_n").over(ahead), F.lit(0))).drop("_n")
    value_order = F.col("_v").desc() if descending else F.col("_v").asc()
    inner = Window.partitionBy(*keys, "_bin").orderBy(value_order)
    ranked = tagged.withColumn("_local", F.when(F.col("_v").isNotNull(), F.rank().over(inner)))
    # One offset row per group and bin: bounded by the bins, not the data.
    return (
        ranked.join(F.broadcast(offsets), [*keys, "_bin"], "left")
        .withColumn(rank_col, (F.col("_above") + F.col("_local")).cast("int"))
        .drop("_v", "_bin", "_local", "_above")
    )


def rank_desc_binned(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bin_width: float = 1.0,
    rank_col: str = "rank",
) -> DataFrame:
    """Adds rank_col = 1 + rows of the same group with a strictly higher value.

    Rows with a NULL value get a NULL rank.  `bin_width` sets how coarse
    the bins are; groups hold at most (value range / bin_width) bin counts.
    """
    return rank_binned(df, keys, value, F.floor(value / F.lit(bin_width)), True, rank_col)
