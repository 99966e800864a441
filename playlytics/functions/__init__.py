"""Column expressions shared by the play jobs (all native Spark expressions)."""

from playlytics.functions.columns import (
    blank_if_null,
    clamped_duration,
    cut_key,
    default_flag,
    digits_to_long,
    field_count,
    follow_list,
    list_contains,
    strip_trailing,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_millis,
    utc_timestamp,
    utc_week_monday,
)

__all__ = [
    "blank_if_null",
    "clamped_duration",
    "cut_key",
    "default_flag",
    "digits_to_long",
    "field_count",
    "follow_list",
    "list_contains",
    "strip_trailing",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_millis",
    "utc_timestamp",
    "utc_week_monday",
]
