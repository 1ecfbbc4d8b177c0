"""Scalar column expressions: parsing raw text, keys, flags and ratios."""

from tarmac.functions.columns import (
    as_column,
    delay_flag,
    month_number,
    ratio,
    row_to_item,
    shift_date,
    total_delay,
    trip_key,
)
from tarmac.functions.parsing import (
    is_one,
    parse_date,
    parse_number,
    parse_whole,
    valid_airport,
    valid_carrier,
    whole_number,
)

__all__ = [
    "as_column",
    "delay_flag",
    "is_one",
    "month_number",
    "parse_date",
    "parse_number",
    "parse_whole",
    "ratio",
    "row_to_item",
    "shift_date",
    "total_delay",
    "trip_key",
    "valid_airport",
    "valid_carrier",
    "whole_number",
]
