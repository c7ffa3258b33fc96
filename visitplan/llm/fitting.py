"""Training utilities shared by the learned operators: bounded sampling and a small optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by the 64-bit ``sample_hash``, keeping all rows if they fit.

    The input is prefiltered to about twice the limit to minimise the data that tasks emit.
    """
    row_count = max(df.count(), 1)
    return (
        df.filter(F.pmod(sample_hash, F.lit(row_count)) < 2 * limit)
        .orderBy(sample_hash)
        .limit(limit)
    )


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a convex loss with resilient propagation (Rprop), which needs no learning rate."""
    params = initial_params.astype(float)
    step_sizes = np.full(initial_params.shape, 0.05)
    last_direction = np.zeros(initial_params.shape)
    for _ in range(num_steps):
        direction = np.sign(gradient(params))
        direction[(params <= lower_bound) & (direction > 0)] = 0
        sign_product = direction * last_direction
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        last_direction = np.where(sign_product < 0, 0, direction)
        params = np.maximum(params - last_direction * step_sizes, lower_bound)
    return params
