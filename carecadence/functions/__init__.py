"""Column expressions shared by the reports; all are built-in Spark expressions."""

from carecadence.functions.expressions import (
    age_bracket,
    age_years,
    calendar_day,
    days_overdue,
    default_if_null,
    facility_key,
    gender_label,
    overdue_bucket,
    quarter_end,
    quarter_start,
    residual,
    shift_days,
    site_key,
    status_succeeded,
    sync_name_key,
)

__all__ = [
    "age_bracket",
    "age_years",
    "calendar_day",
    "days_overdue",
    "default_if_null",
    "facility_key",
    "gender_label",
    "overdue_bucket",
    "quarter_end",
    "quarter_start",
    "residual",
    "shift_days",
    "site_key",
    "status_succeeded",
    "sync_name_key",
]
