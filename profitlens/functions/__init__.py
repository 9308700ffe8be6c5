"""Column expressions shared by every report."""

from profitlens.functions.measures import (
    calendar_month,
    calendar_year,
    name_contains,
    profit_margin,
    revenue,
    supply_cost,
    utc_day_start,
    whole_days_between,
)

__all__ = [
    "calendar_month",
    "calendar_year",
    "name_contains",
    "profit_margin",
    "revenue",
    "supply_cost",
    "utc_day_start",
    "whole_days_between",
]
