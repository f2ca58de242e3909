"""Column expressions and helpers shared by the operators."""

from marketlens.functions.expressions import (
    exact_mean,
    is_delivered,
    month_label,
    ratio,
    rounded_mean,
    sunday_week_label,
    valid_timeline,
    whole_hours,
)

__all__ = [
    "exact_mean",
    "is_delivered",
    "month_label",
    "ratio",
    "rounded_mean",
    "sunday_week_label",
    "valid_timeline",
    "whole_hours",
]
