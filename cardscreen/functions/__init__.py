"""Column expressions: parsing, name building, time arithmetic, change tests."""

from cardscreen.functions.columns import (
    any_differs,
    file_day,
    flag,
    full_name,
    load_time,
    minus_one_second,
    open_end,
    parse_amount,
    parse_timestamp,
    seconds_between,
    valid_at,
    within,
)

__all__ = [
    "any_differs", "file_day", "flag", "full_name", "load_time", "minus_one_second",
    "open_end", "parse_amount", "parse_timestamp", "seconds_between", "valid_at", "within",
]
