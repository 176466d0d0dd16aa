"""Time-varying volatility: an exponentially weighted (EWMA) estimate and a GARCH forecast.

Both are recurrences, which window functions cannot express. Spark collects each series into an
array, and each task runs the recurrence vectorised over thousands of series.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    element_at,
    explode,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    when,
)

from ratemill.models.changes import change_histories, float_changes
from ratemill.models.panel import Panel, panel_udf
from ratemill.models.student import MIN_SQUARED_SCALE, robust_deviations
from ratemill.operators.series import collect_history, with_change
from ratemill.schemas import SERIES_KEY
from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The model has four unconstrained parameters: the logits of persistence (alpha + beta), of alpha's
# share of it and of the tail weight, and the log of the long-run variance relative to the series'
# robust squared scale. Each has a normal prior, which dominates the fit for short series.
_PRIOR_MEANS = np.array([2.5, -2.0, 0.0, 0.0])
_PRIOR_STDDEVS = np.array([1.5, 1.0, 1.5, 1.5])
_MIN_DEGREES_OF_FREEDOM = 3
# The search has converged when no step of this size improves the log posterior by this much.
_LAST_STRIDE, _LEAST_GAIN = 0.02, 1e-3
_FIT_FIELDS = ["alpha", "beta", "long_run_variance", "next_variance"]


def ewma_volatility(facts: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the square root of the EWMA of squared changes for each date that has a change."""
    ewma_udf = panel_udf(_ewma, "array<double>", decay=decay)
    daily_results = arrays_zip(
        col("days.rate_date").alias("rate_date"),
        ewma_udf("days.change").alias("ewma_volatility"),
    )
    return change_histories(float_changes(facts)).select(
        *SERIES_KEY, inline(daily_results)
    )


def garch_forecast(facts: DataFrame, horizon: int = 5) -> DataFrame:
    """Forecast each series' volatility for the `horizon` publication days after its last rate.

    Fits a GARCH(1,1) model with Student's t innovations (Bollerslev, 1987) to all of a series'
    changes by maximising the posterior. With heavy tails, a single bad quote is treated as an
    outlier, while a run of large changes raises the forecast. `alpha` is the weight of the previous
    squared change and `beta` that of the previous variance. A series with fewer than two changes
    gets null estimates, because its scale cannot be estimated.
    """
    fit_udf = panel_udf(_fit_garch, ", ".join(f"{name} double" for name in _FIT_FIELDS))
    histories_df = (
        with_change(facts)
        .groupBy(*SERIES_KEY)
        .agg(
            collect_history(col("pct_change").cast("double").alias("change")).alias(
                "days"
            )
        )
        .withColumn("changes", array_compact("days.change"))
    )
    fits_df = histories_df.select(
        *SERIES_KEY,
        element_at("days", -1)["rate_date"].alias("as_of_date"),
        size("changes").cast("long").alias("observations"),
        fit_udf("changes").alias("fit"),
    )
    long_run_variance = col("fit.long_run_variance")
    decay_factor = F.pow(col("fit.alpha") + col("fit.beta"), col("days_ahead") - 1)
    variance = long_run_variance + decay_factor * (
        col("fit.next_variance") - long_run_variance
    )
    return (
        fits_df.withColumn("fit", when(col("observations") >= 2, col("fit")))
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            *SERIES_KEY,
            "as_of_date",
            "days_ahead",
            sqrt(variance).alias("forecast_volatility"),
            sqrt(long_run_variance).alias("long_run_volatility"),
            "fit.alpha",
            "fit.beta",
            "observations",
        )
    )


def _ewma(panel: Panel, decay: float) -> pa.ListArray:
    variance = panel.values**2
    for (prev_step, _), (step, num_active) in zip(panel.steps, panel.steps[1:]):
        variance[step] = (
            decay * variance[prev_step][:num_active] + (1 - decay) * variance[step]
        )
    return panel.as_lists(np.sqrt(variance))


def _fit_garch(panel: Panel) -> pa.StructArray:
    """Fit all series by vectorised pattern search, with per-series step sizes and convergence."""
    sq_devs, sq_scale = robust_deviations(panel)
    shocks = np.maximum(sq_devs, MIN_SQUARED_SCALE) / sq_scale[panel.series]
    params = np.tile(_PRIOR_MEANS, (panel.size, 1))
    next_variance = np.ones(panel.size)
    momentum = np.zeros_like(params)
    step_size = np.ones(panel.size)
    directions = np.vstack([np.zeros(4), np.eye(4), -np.eye(4)])
    while len(active := np.flatnonzero(step_size >= _LAST_STRIDE)):
        subpanel, value_idx = panel.only(active)
        steps = step_size[active, None, None] * directions
        steps = np.concatenate([steps, momentum[active, None]], axis=1)
        loss, variance = _negative_log_posterior(
            subpanel, shocks[value_idx], params[active, None] + steps
        )
        improved = loss[:, 0] - loss.min(axis=1) > _LEAST_GAIN
        best_idx = np.arange(subpanel.size), np.where(improved, loss.argmin(axis=1), 0)
        params[active] += steps[best_idx]
        next_variance[active] = variance[best_idx]
        momentum[active] = 0.6 * momentum[active] + steps[best_idx]
        step_size[active[~improved]] /= 2

    alpha, beta, _, long_run_variance = _decode_parameters(params)
    # A pegged currency never changes, so report zero variance instead of the floored scale.
    variance_scale = np.where(panel.total(sq_devs) > MIN_SQUARED_SCALE, sq_scale, 0)
    fit = (
        alpha,
        beta,
        variance_scale * long_run_variance,
        variance_scale * next_variance,
    )
    return pa.StructArray.from_arrays(
        [panel.as_column(values) for values in fit], _FIT_FIELDS
    )


def _decode_parameters(params: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert unconstrained parameters to alpha, beta, degrees of freedom and long-run variance."""
    persistence, alpha_share, tail_weight = np.moveaxis(
        1 / (1 + np.exp(-params[..., :3])), -1, 0
    )
    dof = _MIN_DEGREES_OF_FREEDOM / tail_weight
    return (
        persistence * alpha_share,
        persistence * (1 - alpha_share),
        dof,
        np.exp(params[..., 3]),
    )


def _negative_log_posterior(
    panel: Panel, shocks: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log posterior and next variance for each series' candidate `params`."""
    alpha, beta, dof, variance = _decode_parameters(params)
    omega = (1 - alpha - beta) * variance
    dof_minus_2 = dof - 2
    log_variance_sum = np.zeros_like(alpha)
    log_kernel_sum = np.zeros_like(alpha)
    for step, num_active in panel.steps:
        shock = shocks[step, None]
        current_variance = variance[:num_active]
        log_variance_sum[:num_active] += np.log(current_variance)
        log_kernel_sum[:num_active] += np.log1p(
            shock / (dof_minus_2[:num_active] * current_variance)
        )
        variance[:num_active] = (
            omega[:num_active]
            + alpha[:num_active] * shock
            + beta[:num_active] * current_variance
        )

    log_gamma = np.vectorize(math.lgamma)
    log_normaliser = (
        log_gamma(dof / 2) - log_gamma((dof + 1) / 2) + np.log(dof_minus_2) / 2
    )
    num_obs = panel.total(np.ones_like(shocks))[:, None]
    prior_penalty = (((params - _PRIOR_MEANS) / _PRIOR_STDDEVS) ** 2).sum(axis=-1)
    return (
        num_obs * log_normaliser
        + (log_variance_sum + (dof + 1) * log_kernel_sum + prior_penalty) / 2,
        variance,
    )
