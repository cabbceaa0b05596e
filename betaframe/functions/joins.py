"""Join and shuffle helpers that decide from a known row count.

Spark's planner estimates a relation's size from its files, and AQE only
switches to a broadcast after both sides of a join have been shuffled. A
per-study relation that meets a table of quote cells should instead be
broadcast from the start, so that the large side is never shuffled, but only
when its size is known to be small: the caller states an upper bound on its
row count, usually the row count of the dimension tables it derives from,
and the relation is broadcast only when that bound is within ``max_rows``.
Beyond it the plan keeps a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast by default: per-study relations have rows of a
# few dozen bytes, so this keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

# Rows a task can put in order in little memory: price rows take about 100 bytes there.
ROWS_PER_TASK = 250_000


def table_rows(*tables: DataFrame) -> int:
    """Total row count of some scanned tables (answered from Parquet footers)."""
    return sum(t.count() for t in tables)


def broadcast_bounded(df: DataFrame, bound_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when at most ``bound_rows`` rows, a bound within ``max_rows``."""
    return F.broadcast(df) if bound_rows <= max_rows else df


def deal_out(df: DataFrame, rows: int | None, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, of about ``rows`` rows, shuffled by ``keys``.

    The session sets one number of shuffle partitions for tables of any size.
    Where that would leave more than ``rows_per_task`` rows to a task, which
    then sorts them on disk, there are more partitions instead.
    """
    tasks = -(-(rows or 0) // rows_per_task)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)
