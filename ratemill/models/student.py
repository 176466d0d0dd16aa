"""Student's t model of daily changes, which downweights outlier quotes."""

import numpy as np

from ratemill.models.panel import Panel
from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

DEGREES_OF_FREEDOM = 7
# Lower bound on the squared scale (scale in percent), so it stays positive for pegged currencies.
MIN_SQUARED_SCALE = 0.005**2
_CONVERGENCE_TOLERANCE = 1e-6


def robust_deviations(panel: Panel) -> tuple[np.ndarray, np.ndarray]:
    """Return each change's squared deviation from its series' drift, and per-series squared scales.

    Both are iteratively reweighted until the scale converges. A missing change has deviation 0.
    """
    observed = ~np.isnan(panel.values)
    changes = np.where(observed, panel.values, 0)
    weight = observed * 1.0
    num_obs = panel.total(observed)
    sq_scale = np.zeros(panel.size)
    while True:
        drift = panel.total(weight * changes) / np.maximum(panel.total(weight), 1e-300)
        sq_devs = observed * (changes - drift[panel.series]) ** 2
        prev_sq_scale = sq_scale
        sq_scale = estimate_squared_scale(panel.total(weight * sq_devs), num_obs)
        unconverged = (
            np.abs(sq_scale - prev_sq_scale) > _CONVERGENCE_TOLERANCE * sq_scale
        )
        if not unconverged.any():
            return sq_devs, sq_scale
        new_weight = observed * outlier_weight(sq_devs, sq_scale[panel.series])
        weight = np.where(unconverged[panel.series], new_weight, weight)


def outlier_weight(sq_devs: np.ndarray, sq_scale: np.ndarray) -> np.ndarray:
    """Return each change's weight in the scale estimate; larger deviations get lower weights."""
    return (DEGREES_OF_FREEDOM + 1) / (DEGREES_OF_FREEDOM + sq_devs / sq_scale)


def log_density(weight: np.ndarray, sq_scale: np.ndarray) -> np.ndarray:
    """Return the log density, up to a constant, of a change with the given `outlier_weight`."""
    return ((DEGREES_OF_FREEDOM + 1) * np.log(weight) - np.log(sq_scale)) / 2


def estimate_squared_scale(
    sum_of_squares: np.ndarray, num_obs: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of squares per observation, floored at `MIN_SQUARED_SCALE`."""
    return np.maximum(sum_of_squares / np.maximum(num_obs, 1e-12), MIN_SQUARED_SCALE)
