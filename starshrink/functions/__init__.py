"""Column expressions: strict parsing, validation, time rounding, hashing, scoring."""

from starshrink.functions.columns import (
    HALF_STAR_START,
    month_start,
    na_to_null,
    parse_decimal_text,
    parse_integer,
    parse_iso_instant,
    parse_plain_decimal,
    rating_problem,
    release_year,
    round_to_year,
    split_hash,
    strip_one_cr,
    strip_space,
    weekday,
)
from starshrink.functions.metrics import TARGET_RMSE, lambda_grid, pct_vs_target, rmse_of

__all__ = [
    "HALF_STAR_START",
    "TARGET_RMSE",
    "lambda_grid",
    "month_start",
    "na_to_null",
    "parse_decimal_text",
    "parse_integer",
    "parse_iso_instant",
    "parse_plain_decimal",
    "pct_vs_target",
    "rating_problem",
    "release_year",
    "rmse_of",
    "round_to_year",
    "split_hash",
    "strip_one_cr",
    "strip_space",
    "weekday",
]
