"""Column expressions shared by every job: cleaning, coercion, rounding, dates and display text."""

from stockpulse.functions.formatting import (
    format_change,
    format_day,
    format_duration,
    format_thousands,
    leaderboard_label,
)
from stockpulse.functions.numbers import lenient_number, percent_change, round_half_even
from stockpulse.functions.text import clean_key, clean_label, clean_name, strip_edges
from stockpulse.functions.times import (
    duration_micros,
    lenient_timestamp,
    local_minute,
    micros_to_minutes,
)

__all__ = [
    "clean_key",
    "clean_label",
    "clean_name",
    "duration_micros",
    "format_change",
    "format_day",
    "format_duration",
    "format_thousands",
    "leaderboard_label",
    "lenient_number",
    "lenient_timestamp",
    "local_minute",
    "micros_to_minutes",
    "percent_change",
    "round_half_even",
    "strip_edges",
]
