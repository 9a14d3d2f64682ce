"""Cleaning jobs: one staging frame in, one typed core frame out.

No job filters, reorders or deduplicates rows; columns without a rule pass
through as text. Each rule map is applied with ``withColumns`` so that column
order is kept and the whole job is one narrow projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatch.functions import (
    capitalize_name,
    normalize_code,
    normalize_email,
    null_sentinels,
    parse_bool,
    parse_instant,
    parse_int,
    parse_mixed_date,
    parse_mixed_timestamp,
    parse_number,
    parse_wall_clock,
    strip_text,
)

Rule = Callable[[Column, str], Column]


def _rules(**rules: Callable[[Column, str], Column]) -> dict[str, Rule]:
    return rules


# Per source: column -> rule(column, "table.column").
CLEANING_RULES: dict[str, dict[str, Rule]] = {
    "customers": _rules(
        first_name=lambda c, n: capitalize_name(c),
        last_name=lambda c, n: capitalize_name(c),
        email=lambda c, n: normalize_email(c),
        signup_date=lambda c, n: parse_mixed_timestamp(c, n),
    ),
    "home_properties": _rules(
        postal_code=lambda c, n: normalize_code(c),
        property_name=lambda c, n: strip_text(c),
    ),
    "rooms": _rules(
        floor_number=lambda c, n: parse_int(c, n),
        square_footage=lambda c, n: parse_int(c, n),
    ),
    "devices": _rules(
        mac_address=lambda c, n: normalize_code(c),
        serial_number=lambda c, n: normalize_code(c),
    ),
    "firmware_releases": _rules(
        release_date=lambda c, n: parse_mixed_date(c, n),
        is_critical_patch=lambda c, n: parse_bool(c),
    ),
    "utility_tariffs": _rules(
        postal_code=lambda c, n: normalize_code(c),
        rate_per_kwh=lambda c, n: parse_number(c),
        is_peak_pricing=lambda c, n: parse_bool(c),
        effective_from=lambda c, n: parse_wall_clock(c, n),
    ),
    "invoices": _rules(
        billing_period_start=lambda c, n: parse_mixed_date(c, n),
        billing_period_end=lambda c, n: parse_mixed_date(c, n),
        amount_due=lambda c, n: parse_number(c),
    ),
    "telemetry_readings": _rules(
        timestamp=lambda c, n: parse_instant(c, n),
        metric_value=lambda c, n: parse_number(c),
        metric_type=lambda c, n: strip_text(c),
    ),
    "device_alert_logs": _rules(
        timestamp=lambda c, n: parse_instant(c, n),
        resolved_at=lambda c, n: parse_instant(null_sentinels(c), n),
    ),
}


def clean(staged: DataFrame, name: str) -> DataFrame:
    """Apply a source's cleaning rules to its staging frame."""
    rules = CLEANING_RULES[name]
    return staged.withColumns(
        {col: rule(F.col(col), f"{name}.{col}") for col, rule in rules.items() if col in staged.columns}
    )


def clean_customers(staged: DataFrame) -> DataFrame:
    """Names tidied (``'mARY ANN'`` -> ``'Mary ann'``), emails lower-cased, signups read from mixed formats."""
    return clean(staged, "customers")


def clean_home_properties(staged: DataFrame) -> DataFrame:
    """Postcodes stripped and upper-cased, property names stripped."""
    return clean(staged, "home_properties")


def clean_rooms(staged: DataFrame) -> DataFrame:
    """Floor numbers and areas read strictly as integers."""
    return clean(staged, "rooms")


def clean_devices(staged: DataFrame) -> DataFrame:
    """MAC addresses and serials stripped and upper-cased."""
    return clean(staged, "devices")


def clean_firmware_releases(staged: DataFrame) -> DataFrame:
    """Release dates from mixed formats; critical-patch flag as a nullable boolean."""
    return clean(staged, "firmware_releases")


def clean_utility_tariffs(staged: DataFrame) -> DataFrame:
    """Postcodes normalised, rates lenient, peak flag boolean, start time wall clock."""
    return clean(staged, "utility_tariffs")


def clean_invoices(staged: DataFrame) -> DataFrame:
    """Billing dates from mixed formats; amounts lenient, junk rows kept."""
    return clean(staged, "invoices")


def clean_telemetry_readings(staged: DataFrame) -> DataFrame:
    """Instants to UTC, values lenient, metric names stripped (case kept)."""
    return clean(staged, "telemetry_readings")


def clean_device_alert_logs(staged: DataFrame) -> DataFrame:
    """Alert and resolution instants to UTC; ``'None'`` and empty mean unresolved."""
    return clean(staged, "device_alert_logs")
