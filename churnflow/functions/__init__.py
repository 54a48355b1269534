"""Column expressions over event fields; all run inside Spark's generated code."""

from churnflow.functions.expressions import (
    churn_flag,
    days_between,
    device_family,
    event_date,
    event_time,
    location_region,
    partition_date,
)

__all__ = [
    "churn_flag",
    "days_between",
    "device_family",
    "event_date",
    "event_time",
    "location_region",
    "partition_date",
]
