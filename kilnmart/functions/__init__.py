"""Column expressions shared by the operators; all are built-in Spark expressions."""

from kilnmart.functions.columns import (
    canonical_text,
    days_to_complete,
    decimal_places,
    fee_split,
    joined_names,
    key_digest,
    key_text,
    mean_price,
    report_period,
    status_counts,
    wall_time,
    whole_number,
)

__all__ = [
    "canonical_text",
    "days_to_complete",
    "decimal_places",
    "fee_split",
    "joined_names",
    "key_digest",
    "key_text",
    "mean_price",
    "report_period",
    "status_counts",
    "wall_time",
    "whole_number",
]
