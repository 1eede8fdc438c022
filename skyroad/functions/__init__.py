"""Column-level functions shared by the jobs: pure ``Column -> Column`` helpers."""

from skyroad.functions.numeric import (
    decimal_trunc,
    div,
    exact_sum,
    rounded_avg,
    rounded_quotient,
    true_count,
    truncated_avg,
    truncated_quotient,
)
from skyroad.functions.temporal import (
    batch_label,
    day_partition_filter,
    day_range_filter,
    day_start,
    epoch_to_timestamp,
    hour_floor,
    seconds_between,
    time_bucket,
    utc_date,
    utc_hour,
)

__all__ = [
    "batch_label",
    "day_partition_filter",
    "day_range_filter",
    "day_start",
    "decimal_trunc",
    "div",
    "epoch_to_timestamp",
    "exact_sum",
    "hour_floor",
    "rounded_avg",
    "rounded_quotient",
    "seconds_between",
    "time_bucket",
    "true_count",
    "truncated_avg",
    "truncated_quotient",
    "utc_date",
    "utc_hour",
]
