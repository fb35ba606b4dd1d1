"""Column expressions shared by the warehouse plans.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from mercadia.functions.text import strip_space, normalize_city, upper_state
from mercadia.functions.time import parse_time_text, elapsed_days, ts_literal, yyyymmdd
from mercadia.functions.region import state_to_region, REGION_STATES
from mercadia.functions.rounding import (
    exact_mean,
    mean_r2,
    pct_r2,
    ratio_r2,
    round_half_up,
)
from mercadia.functions.formatting import money_text, fixed_text

__all__ = [
    "strip_space",
    "normalize_city",
    "upper_state",
    "parse_time_text",
    "elapsed_days",
    "yyyymmdd",
    "ts_literal",
    "state_to_region",
    "REGION_STATES",
    "exact_mean",
    "mean_r2",
    "pct_r2",
    "ratio_r2",
    "round_half_up",
    "money_text",
    "fixed_text",
]
