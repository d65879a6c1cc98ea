"""Column expressions: parsing, durations, rounding rules and flags."""

from wardstats.functions.flags import any_null, fill_zero, flag_equals, is_abnormal, threshold_flag
from wardstats.functions.rounding import (mean_of_hundredths, percent, round_exact, round_half_up,
                                          round_scaled)
from wardstats.functions.timestamps import (TIMESTAMP_SHAPE, as_timestamp, duration_days,
                                            duration_days_decimal, duration_hours, duration_minutes,
                                            duration_seconds, epoch_micros, hour_start,
                                            parse_timestamp,
                                            parse_timestamps)

__all__ = [
    "TIMESTAMP_SHAPE", "any_null", "as_timestamp", "duration_days", "duration_days_decimal",
    "duration_hours", "duration_minutes", "duration_seconds", "epoch_micros", "fill_zero",
    "flag_equals", "hour_start", "is_abnormal", "mean_of_hundredths", "parse_timestamp", "parse_timestamps",
    "percent", "round_exact", "round_half_up", "round_scaled", "threshold_flag",
]
