"""Arrow UDFs for numerical estimates over the six days, applied to counts aggregated by Spark."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_POINT_PAIRS = 128
_MAX_NEWTON_STEPS = 500


def balance_day_weights(patterns: str, num_iterations: int) -> Column:
    """Return six (``weight``, ``expected_offers``) structs, iteratively balanced by expected load.

    ``patterns`` is an array of (``days``, ``products``). The weights start as the scarcity
    weights and are kept in log space, since an overloaded day's weight shrinks geometrically.
    """

    def balance_batch(batch: pa.Array) -> pa.Array:
        fields = map(batch.flatten().field, ("days", "products"))
        masks, product_counts = (field.to_numpy()[:, None] for field in fields)
        lengths = batch.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        is_valid = masks >> np.arange(6) & 1 == 1
        available = np.add.reduceat(is_valid * product_counts, offsets)
        is_active = available > 0

        def compute_expected_loads(log_weights):
            return np.add.reduceat(
                product_counts * _softmax(log_weights[row_indices], is_valid), offsets
            )

        log_weights = np.log(
            np.maximum(available.sum(axis=1, keepdims=True) - available, 1)
        )
        for _ in range(num_iterations):
            log_weights -= np.log(
                np.where(is_active, compute_expected_loads(log_weights), 1)
            )
        results = [
            _softmax(log_weights, is_active).ravel(),
            compute_expected_loads(log_weights).ravel(),
        ]
        by_day = pa.StructArray.from_arrays(results, ["weight", "expected_offers"])
        return pa.ListArray.from_arrays(np.arange(0, is_active.size + 1, 6), by_day)

    return F.arrow_udf(
        balance_batch, "array<struct<weight: double, expected_offers: double>>"
    )(patterns)


def _softmax(logits: np.ndarray, mask: np.ndarray) -> np.ndarray:
    logits = np.where(mask, logits, -np.inf)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def estimate_expected_maximum(
    means: str, covariances: str, third_cumulants: str
) -> Column:
    """Estimate the expected maximum of six daily loads from their first three cumulants.

    The loads are modelled as correlated normals with a Cornish-Fisher skewness correction, and the
    maximum is averaged over fixed sample points. ``covariances`` is the matrix's upper triangle.
    """

    def estimate_batch(
        mean: pa.Array, upper_triangle: pa.Array, third_cumulant: pa.Array
    ) -> pa.Array:
        mean, third_cumulant = (
            values.flatten().to_numpy().reshape(-1, 6)
            for values in (mean, third_cumulant)
        )
        covariance = np.zeros((len(mean), 6, 6))
        covariance[:, *np.triu_indices(6)] = (
            upper_triangle.flatten().to_numpy().reshape(-1, 21)
        )
        eigvals, eigvecs = np.linalg.eigh(covariance, UPLO="U")
        sqrt_cov = (eigvecs * np.sqrt(eigvals.clip(0))[:, None, :]) @ eigvecs.transpose(
            0, 2, 1
        )

        points = _generate_normal_points()
        max_load = -np.inf
        for day in range(6):
            noise = sqrt_cov[:, day] @ points
            variance = covariance[:, day, day, None]
            skew_coef = third_cumulant[:, day, None] / (
                6 * np.maximum(variance, 1e-9) ** 2
            )
            load = mean[:, day, None] + noise + skew_coef * (noise * noise - variance)
            max_load = np.maximum(max_load, load)
        return pa.array(max_load.mean(axis=1))

    return F.arrow_udf(estimate_batch, "double")(means, covariances, third_cumulants)


def _generate_normal_points() -> np.ndarray:
    """Generate fixed six-dimensional points with exactly zero mean and identity covariance."""
    samples = np.random.default_rng(0).standard_normal((6, _NUM_POINT_PAIRS))
    samples = np.linalg.solve(
        np.linalg.cholesky(samples @ samples.T / _NUM_POINT_PAIRS), samples
    )
    return np.hstack([samples, -samples])


def fit_max_likelihood_weights(picks_by_day: str, picks_by_mask: str) -> Column:
    """Fit the six day weights to the observed picks by maximum likelihood.

    ``picks_by_day`` counts picks per day, and ``picks_by_mask`` is an array of (``days``,
    ``picks``) that counts them per mask of valid days. A pseudocount of one unconstrained pick per
    day keeps the weights positive.
    """

    def fit_batch(by_day: pa.Array, by_set: pa.Array) -> pa.Array:
        return pa.array(map(_fit_weights, by_day.to_pylist(), by_set.to_pylist()))

    return F.arrow_udf(fit_batch, "array<double>")(picks_by_day, picks_by_mask)


def _fit_weights(by_day: list[int], by_set: list[dict[str, int]]) -> np.ndarray:
    """Fit the weights with a damped Newton method in log space, fixing Monday's log weight."""
    mask_counts = np.zeros((63, 1))
    for entry in [*by_set, {"days": 63, "picks": 6}]:
        mask_counts[entry["days"] - 1] += entry["picks"]
    is_valid = np.arange(1, 64)[:, None] >> np.arange(6) & 1 == 1
    log_weights = np.zeros(6)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _softmax(log_weights, is_valid)
        expected = probabilities * mask_counts
        gradient = np.add(by_day, 1) - expected.sum(axis=0)
        neg_hessian = np.diag(expected.sum(axis=0)) - expected.T @ probabilities
        step = np.linalg.solve(neg_hessian[1:, 1:], gradient[1:])
        log_weights[1:] += step / (1 + 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-13:
            break
    return _softmax(log_weights, is_valid)[-1]
