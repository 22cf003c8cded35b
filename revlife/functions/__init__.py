"""Column expressions shared by the operators; all built-in Spark functions."""

from revlife.functions.columns import (
    contributor_name,
    epoch_seconds,
    equal_width_bin,
    is_registered,
    live_seconds,
    parse_dump_time,
)

__all__ = [
    "contributor_name",
    "epoch_seconds",
    "equal_width_bin",
    "is_registered",
    "live_seconds",
    "parse_dump_time",
]
