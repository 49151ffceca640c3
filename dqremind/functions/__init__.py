"""Column expressions shared by the operators."""

from dqremind.functions.columns import (
    clamp_days,
    day_start,
    html_escape,
    is_blank_token,
    is_exactly,
    leading_int,
    nonempty,
    parse_wallclock,
    plus_days,
    plus_hours,
    trunc_hour,
    trunc_minute,
    ts_literal,
)

__all__ = [
    "clamp_days",
    "day_start",
    "html_escape",
    "is_blank_token",
    "is_exactly",
    "leading_int",
    "nonempty",
    "parse_wallclock",
    "plus_days",
    "plus_hours",
    "trunc_hour",
    "trunc_minute",
    "ts_literal",
]
