"""Arrays in which a value is found by its day or week, without a search.

A join on a date needs both sides shuffled by that date. Held as one array per
series or study, the values of all dates travel together, and rows that already
lie together by study find them by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(date)


def week_number(date: Column | str) -> Column:
    """Weeks, Monday to Sunday, since that of 1970-01-01."""
    return F.floor((F.unix_date(date) + F.lit(3)) / F.lit(7)).cast("int")


def collect_slots(number: Column, value: Column | str) -> Column:
    """Aggregate of a group's distinct numbers and their values, for :func:`slots`."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(number.alias("at"), value.alias("value"))))


def slots(entries: Column, kind: str) -> Column:
    """Values of :func:`collect_slots`, each at its number's distance from the first; NULL in between."""

    def with_gap(entry: Column, i: Column) -> Column:
        gap = F.coalesce(F.get(entries, i + 1)["at"] - entry["at"] - 1, F.lit(0))
        return F.concat(F.array(entry["value"]), F.array_repeat(F.lit(None).cast(kind), gap))

    return F.struct(entries[0]["at"].alias("first"), F.flatten(F.transform(entries, with_gap)).alias("values"))


def slot(held: Column, number: Column) -> Column:
    """The value that :func:`slots` holds for ``number``, or NULL."""
    return F.get(held["values"], number - held["first"])
