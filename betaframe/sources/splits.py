"""Stock splits in agreed price histories, found from the prices alone.

A split multiplies the number of shares, so the price drops by the same factor
overnight and stays there. Prices before it must be divided by the factor, or
the split passes for a crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded

# Shares after a split for one before it; their reciprocals are reverse splits.
SPLIT_FACTORS = (2.0, 3.0, 4.0, 5.0, 10.0)


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def split_adjusted_prices(
    prices: DataFrame, benchmarks: DataFrame, factors: tuple[float, ...] = SPLIT_FACTORS, tolerance: float = 0.1
) -> DataFrame:
    """``prices`` with the split factor of each date and earlier prices adjusted for all later splits.

    A date is a split if two ratios lie within ``tolerance`` of the same
    factor: the previous price over this date's, and the median of the three
    prices before over that of the three from this date on. A spike of one
    day fails the second, a slow fall the first. Dates without three prices on
    both sides, and market indices, never split. A series' newest price never
    changes. One window partition holds one series' dates.

    Returns ``series, obs_date, price, split_factor, adjusted_price``.
    """
    order = Window.partitionBy("series").orderBy("obs_date")
    p = F.col("price")
    before = [F.lag(p, n).over(order) for n in (1, 2, 3)]
    onward = [p, F.lead(p, 1).over(order), F.lead(p, 2).over(order)]
    complete = before[2].isNotNull() & onward[2].isNotNull()
    indices = benchmarks.select("series", F.lit(True).alias("is_index")).distinct()
    steps = prices.select("series", "obs_date", "price").join(broadcast_bounded(indices, benchmarks.count()), "series", "left")
    steps = steps.select(
        "series",
        "obs_date",
        "price",
        F.when(complete & F.col("is_index").isNull(), before[0] / p).alias("step"),
        (_median_of_three(*before) / _median_of_three(*onward)).alias("level"),
    )
    factor = F.lit(1.0)
    for f in (*factors, *(1 / f for f in factors)):
        near = [F.abs(F.col(ratio) / f - 1) <= tolerance for ratio in ("step", "level")]
        factor = F.when(near[0] & near[1], F.lit(f)).otherwise(factor)
    later = Window.partitionBy("series").orderBy(F.desc("obs_date")).rowsBetween(Window.unboundedPreceding, -1)
    return steps.withColumn("split_factor", factor).select(
        "series",
        "obs_date",
        "price",
        "split_factor",
        (p / F.coalesce(F.product("split_factor").over(later), F.lit(1.0))).alias("adjusted_price"),
    )
