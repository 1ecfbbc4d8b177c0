"""Small column builders shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_key(*parts) -> Column:
    """Joins parts with commas, dates as yyyy-MM-dd; null if any part is null.

    ``concat`` is used on purpose rather than ``concat_ws``, which would skip
    nulls and give keys such as "A,,C".
    """
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(","))
        pieces.append(as_column(p).cast("string"))
    return F.concat(*pieces)


def ratio(hits, total) -> Column:
    """Fractional division of two counts; null when the total is zero."""
    return F.try_divide(as_column(hits).cast("double"), as_column(total).cast("double"))


def total_delay(*delays) -> Column:
    """Sum of leg delays; null if any leg's delay is null."""
    total = as_column(delays[0])
    for d in delays[1:]:
        total = total + as_column(d)
    return total


def shift_date(date, days: int) -> Column:
    """The date ``days`` calendar days earlier (a negative count moves later)."""
    return F.date_sub(as_column(date), days)


def delay_flag(delay, metric: str = "not_early") -> Column:
    """1 when a delay counts as a hit for the metric, else 0; null stays null.

    ``not_early`` counts a delay of zero or more, ``on_time`` a delay of zero or
    less. Zero is in both, so the two shares of one group need not add up to 1.
    """
    d = as_column(delay)
    if metric == "not_early":
        hit = d >= 0
    elif metric == "on_time":
        hit = d <= 0
    else:
        raise ValueError(f"unknown metric {metric!r}; use 'not_early' or 'on_time'")
    return hit.cast("int")


def month_number(date) -> Column:
    """year * 100 + month of a date, as an int (2020-02-14 gives 202002)."""
    d = as_column(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def row_to_item(df, columns=None) -> Column:
    """A row as a map from field name to text, for export to a key-value store."""
    names = columns or df.columns
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("string")]
    return F.create_map(*pairs)
