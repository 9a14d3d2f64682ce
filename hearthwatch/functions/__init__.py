"""Column expressions: text normalisation, parsing and time helpers."""

from hearthwatch.functions.parse import (
    parse_bool,
    parse_instant,
    parse_int,
    parse_mixed_date,
    parse_mixed_timestamp,
    parse_number,
    parse_wall_clock,
)
from hearthwatch.functions.text import (
    capitalize_name,
    normalize_code,
    normalize_email,
    null_sentinels,
    strip_text,
)
from hearthwatch.functions.time import (
    calendar_parts,
    day_bucket,
    day_of_week,
    epoch_seconds,
    exact_part,
    fact_key,
    hour_bucket,
    hour_of_day,
    rest_part,
    month_start,
    round_measure,
    total_of_parts,
)

__all__ = [
    "calendar_parts",
    "capitalize_name",
    "day_bucket",
    "day_of_week",
    "epoch_seconds",
    "exact_part",
    "fact_key",
    "hour_bucket",
    "hour_of_day",
    "rest_part",
    "month_start",
    "normalize_code",
    "normalize_email",
    "null_sentinels",
    "parse_bool",
    "parse_instant",
    "parse_int",
    "parse_mixed_date",
    "parse_mixed_timestamp",
    "parse_number",
    "parse_wall_clock",
    "round_measure",
    "total_of_parts",
    "strip_text",
]
