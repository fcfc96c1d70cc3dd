"""Column expressions used by the jobs; all built from JVM-side Spark functions."""

from pitwall.functions.scalars import (
    duration_ms,
    full_name,
    is_clock_time,
    position_points,
    race_start_timestamp,
    truncate_to_int,
)

__all__ = [
    "duration_ms",
    "full_name",
    "is_clock_time",
    "position_points",
    "race_start_timestamp",
    "truncate_to_int",
]
