"""Scoring expressions and the shrinkage grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accuracy target every model is compared with (root mean squared error).
TARGET_RMSE = 0.8649

# The shrinkage grid: 0, 0.25, ..., 10 (41 values). Multiples of 0.25 are exact
# in binary floating point, so every engine sees the same grid.
GRID_STEP = 0.25
GRID_SIZE = 41


def lambda_grid() -> list[float]:
    """The 41 shrinkage values searched by every tuner."""
    return [k * GRID_STEP for k in range(GRID_SIZE)]


def pct_vs_target(rmse: Column, target: float = TARGET_RMSE) -> Column:
    """Percent gap to the target; negative is better, NULL when rmse is NULL."""
    return (rmse - F.lit(target)) / F.lit(target) * F.lit(100.0)


def rmse_of(sse: Column, n_scored: Column) -> Column:
    """sqrt(sse / n_scored), NULL when nothing was scored."""
    return F.when(n_scored > 0, F.sqrt(sse / n_scored))
