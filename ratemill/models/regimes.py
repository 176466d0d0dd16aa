"""Calm and turbulent volatility regimes from a two-state hidden Markov model of each series.

Uses Hamilton's (1989) model with one scale per regime, fitted by expectation-maximisation (EM).
Daily changes follow Student's t distribution, so a single bad quote is treated as an outlier
rather than a regime switch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, greatest, inline, lit, when

from ratemill.models.panel import Panel, panel_udf
from ratemill.models.student import (
    DEGREES_OF_FREEDOM,
    MIN_SQUARED_SCALE,
    log_density,
    estimate_squared_scale,
    outlier_weight,
    robust_deviations,
)
from ratemill.operators.series import collect_history, with_change
from ratemill.schemas import FACT_KEY, SERIES_KEY
from ratemill.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A series has converged when an EM step improves its log posterior by less than this.
_LEAST_GAIN = 1e-4
# A bad quote causes two large changes: the spike and its reversal. At least one turbulent run must
# be longer than that to count as a regime.
_MOVES_PER_BAD_QUOTE = 2
# Prior on the switch probability: one switch per 20 days, weighted as 10 days of observations.
_PRIOR_SWITCH, _PRIOR_DAYS = 0.05, 10
# Ordered (calm, turbulent): the state probabilities on a series' first day, and the multiples of
# its overall squared scale used to initialise the fit.
_INITIAL_STATE_PROBS = (0.75, 0.25)
_INITIAL_SCALE_FACTORS = (0.5, 3.0)
# A second regime adds one scale and two switch probabilities.
_EXTRA_PARAMETERS = 3
_OUTLIER_DEVIATIONS = 10
_FIT_TYPE = "turbulent array<double>, calm_volatility double, turbulent_volatility double, regimes int"


def volatility_regimes(facts: DataFrame) -> DataFrame:
    """Label each fact with its most likely `regime`, 'calm' or 'turbulent', given the full series.

    All changes are included in the fit, however large. `turbulent_probability` is the posterior
    probability of the turbulent state, and `regime_volatility` is the standard deviation of daily
    changes in the assigned regime. Dates with a null change are labelled from neighbouring dates.
    `is_outlier` flags changes the regime does not explain, such as bad quotes: those exceeding both
    one percent and ten standard deviations.

    `regimes` is the number of regimes in the series. It is 1, with every date labelled calm, if a
    second regime does not improve the Akaike information criterion or never lasts longer than a bad
    quote. It is 0, with null volatility, if there are fewer than two changes to estimate a scale.
    """
    fit_udf = panel_udf(_fit_regimes, _FIT_TYPE)
    daily_results = arrays_zip(
        col("days.rate_date").alias("rate_date"),
        col("days.pct_change").alias("pct_change"),
        col("fit.turbulent").alias("turbulent_probability"),
    )
    is_turbulent = col("turbulent_probability") > 0.5
    volatility = when(is_turbulent, col("turbulent_volatility")).otherwise(
        col("calm_volatility")
    )
    is_extreme = F.abs("pct_change") > greatest(
        _OUTLIER_DEVIATIONS * volatility, lit(1)
    )
    return (
        with_change(facts)
        .withColumn("change", col("pct_change").cast("double"))
        .groupBy(*SERIES_KEY)
        .agg(collect_history("pct_change", "change").alias("days"))
        .withColumn("fit", fit_udf("days.change"))
        .select(*SERIES_KEY, "fit.*", inline(daily_results))
        .select(
            *FACT_KEY,
            "pct_change",
            when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
            "turbulent_probability",
            when(col("regimes") > 0, volatility).alias("regime_volatility"),
            "regimes",
            coalesce(is_extreme & (col("regimes") > 0), lit(False)).alias("is_outlier"),
        )
    )


def _fit_regimes(panel: Panel) -> pa.StructArray:
    """Fit all series in a panel, vectorised. Two-row arrays are ordered (calm, turbulent)."""
    observed = ~np.isnan(panel.values)
    sq_devs, base_sq_scale = robust_deviations(panel)
    daily_sq_scale = base_sq_scale[panel.series]
    one_state_loglik = panel.total(
        observed * log_density(outlier_weight(sq_devs, daily_sq_scale), daily_sq_scale)
    )

    sq_scale = np.outer(_INITIAL_SCALE_FACTORS, base_sq_scale)
    switch_prob = np.full_like(sq_scale, _PRIOR_SWITCH)
    state_probs = np.empty((2, len(sq_devs)))
    two_state_loglik = np.empty(panel.size)
    log_posterior = np.full(panel.size, -np.inf)
    active = np.arange(panel.size)
    while len(active):
        subpanel, value_idx = panel.only(active)
        log_prior = _log_prior(switch_prob[:, active])
        (
            state_probs[:, value_idx],
            two_state_loglik[active],
            sq_scale[:, active],
            switch_prob[:, active],
        ) = _em_step(
            subpanel, sq_devs[value_idx], sq_scale[:, active], switch_prob[:, active]
        )
        improvement = two_state_loglik[active] + log_prior - log_posterior[active]
        log_posterior[active] = two_state_loglik[active] + log_prior
        active = active[improvement > _LEAST_GAIN]

    turbulent_prob = np.choose(sq_scale.argmax(axis=0)[panel.series], state_probs)
    is_sustained = (
        _longest_run(panel, observed & (turbulent_prob > 0.5)) > _MOVES_PER_BAD_QUOTE
    )
    has_two_regimes = is_sustained & (
        two_state_loglik - one_state_loglik > _EXTRA_PARAMETERS
    )
    num_regimes = np.where(panel.total(observed) < 2, 0, 1 + has_two_regimes).astype(
        np.int32
    )
    sq_scale = np.where(has_two_regimes, np.sort(sq_scale, axis=0), base_sq_scale)
    sq_scale[sq_scale <= MIN_SQUARED_SCALE] = 0
    volatility = np.sqrt(sq_scale * DEGREES_OF_FREEDOM / (DEGREES_OF_FREEDOM - 2))
    return pa.StructArray.from_arrays(
        [
            panel.as_lists(turbulent_prob * has_two_regimes[panel.series]),
            *map(panel.as_column, (*volatility, num_regimes)),
        ],
        ["turbulent", "calm_volatility", "turbulent_volatility", "regimes"],
    )


def _em_step(
    panel: Panel, sq_devs: np.ndarray, sq_scale: np.ndarray, switch_prob: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one EM iteration.

    Returns the state probabilities and log-likelihood under the current parameters, followed by the
    updated squared scales and switch probabilities.
    """
    observed = ~np.isnan(panel.values)
    daily_sq_scale = sq_scale.take(panel.series, axis=1)
    weight = outlier_weight(sq_devs, daily_sq_scale)
    log_pdf = observed * log_density(weight, daily_sq_scale)
    max_log_pdf = log_pdf.max(axis=0)
    state_probs, stays, switches, log_likelihood = _forward_backward(
        panel, np.exp(log_pdf - max_log_pdf), switch_prob
    )

    def sum_per_series(values: np.ndarray) -> np.ndarray:
        return np.array([panel.total(regime_values) for regime_values in values])

    switch_counts = sum_per_series(switches) + _PRIOR_SWITCH * _PRIOR_DAYS
    return (
        state_probs,
        log_likelihood + panel.total(max_log_pdf),
        estimate_squared_scale(
            sum_per_series(state_probs * weight * sq_devs),
            sum_per_series(state_probs * observed),
        ),
        switch_counts / (sum_per_series(stays + switches) + _PRIOR_DAYS),
    )


def _log_prior(switch_prob: np.ndarray) -> np.ndarray:
    per_day = _PRIOR_SWITCH * np.log(switch_prob) + (1 - _PRIOR_SWITCH) * np.log1p(
        -switch_prob
    )
    return _PRIOR_DAYS * per_day.sum(axis=0)


def _forward_backward(
    panel: Panel, density: np.ndarray, switch_prob: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return smoothed daily state, stay and switch probabilities, and per-series log-likelihoods."""
    predicted = np.empty_like(density)
    state_probs = np.empty_like(density)
    evidence = np.empty(density.shape[1])
    next_probs = np.outer(_INITIAL_STATE_PROBS, np.ones(panel.size))
    for step, num_active in panel.steps:
        predicted[:, step] = next_probs = next_probs[:, :num_active]
        joint = next_probs * density[:, step]
        evidence[step] = total = joint[0] + joint[1]
        state_probs[:, step] = filtered = joint / total
        switch_mass = filtered * switch_prob[:, :num_active]
        next_probs = filtered - switch_mass + switch_mass[::-1]

    stays = np.zeros_like(density)
    switches = np.zeros_like(density)
    for (step, _), (next_step, num_active) in reversed(
        list(zip(panel.steps, panel.steps[1:]))
    ):
        current = slice(step.start, step.start + num_active)
        smoothing_ratio = state_probs[:, next_step] / predicted[:, next_step]
        filtered = state_probs[:, current]
        switch_mass = filtered * switch_prob[:, :num_active]
        stays[:, current] = stay_mass = (filtered - switch_mass) * smoothing_ratio
        switches[:, current] = switch_mass = switch_mass * smoothing_ratio[::-1]
        np.add(stay_mass, switch_mass, out=filtered)
    return np.clip(state_probs, 0, 1), stays, switches, panel.total(np.log(evidence))


def _longest_run(panel: Panel, mask: np.ndarray) -> np.ndarray:
    run_length = np.zeros(panel.size)
    max_run_length = np.zeros(panel.size)
    for step, num_active in panel.steps:
        run_length[:num_active] = (run_length[:num_active] + 1) * mask[step]
        np.maximum(max_run_length, run_length, out=max_run_length)
    return max_run_length
