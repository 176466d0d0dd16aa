"""Per-series least-squares regressions, solved from moments aggregated in Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    exp,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from ratemill.models.changes import float_changes, null_if_implausible
from ratemill.operators.filters import filter_without_pushdown
from ratemill.operators.series import with_feed_latest_date, within_days
from ratemill.schemas import SERIES_KEY

_MAX_ANCHOR_CORRELATION = 0.999
_NEGLIGIBLE_WEIGHT = 1e-6


def trend_forecast(
    facts: DataFrame, days: int = 90, horizon: int = 7, min_observations: int = 5
) -> DataFrame:
    """Fit an exponential trend to each series' last `days` and forecast `horizon` days ahead.

    Days are counted from the feed's latest date, and only positive rates are used. `daily_factor`
    is the growth factor per calendar day.
    """
    log_rate = log("rate_per_unit")
    day_offset = datediff("rate_date", "latest_date")
    fits_df = (
        with_feed_latest_date(facts.filter(col("rate_per_unit") > 0), facts)
        .filter(within_days(days))
        .groupBy(*SERIES_KEY, "latest_date")
        .agg(
            count("*").alias("observations"),
            regr_slope(log_rate, day_offset).alias("slope"),
            regr_intercept(log_rate, day_offset).alias("intercept"),
        )
    )
    return fits_df.filter(col("observations") >= min_observations).select(
        *SERIES_KEY,
        "observations",
        exp("slope").alias("daily_factor"),
        date_add("latest_date", horizon).alias("forecast_date"),
        exp(col("intercept") + col("slope") * horizon).alias("forecast_rate"),
    )


def basket_weights(
    facts: DataFrame,
    anchors: tuple[str, str] = ("USD", "EUR"),
    min_observations: int = 30,
) -> DataFrame:
    """Estimate each series' weights on its feed's two `anchors`; a peg has weights 1 and 0.

    The series' plausible changes are regressed on those of the anchors, with an intercept. A series
    is excluded if, over its dates, either anchor is constant or the two are nearly collinear.
    """
    currency = col("currency_code")
    join_key = ["feed_id", "rate_date"]

    def get_plausible_changes(df: DataFrame) -> DataFrame:
        return filter_without_pushdown(
            float_changes(df), null_if_implausible(col("change")).isNotNull()
        )

    def pivot_change(anchor: str) -> Column:
        return F.max(when(currency == anchor, col("change")))

    anchor_changes_df = (
        get_plausible_changes(facts.filter(currency.isin(*anchors)))
        .groupBy(*join_key)
        .agg(pivot_change(anchors[0]).alias("a"), pivot_change(anchors[1]).alias("b"))
        .dropna()
    )
    moments_df = (
        get_plausible_changes(facts.filter(~currency.isin(*anchors)))
        .join(anchor_changes_df, join_key)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("observations"),
            ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias(
                "anchors_vary"
            ),
            var_pop("a").alias("aa"),
            var_pop("b").alias("bb"),
            covar_pop("a", "b").alias("ab"),
            covar_pop("a", "change").alias("ay"),
            covar_pop("b", "change").alias("by"),
        )
    )
    var_a, var_b, cov_ab, cov_ay, cov_by = map(col, ("aa", "bb", "ab", "ay", "by"))
    correlation = try_divide(cov_ab, sqrt(var_a * var_b))
    is_identifiable = col("anchors_vary") & (
        F.abs(correlation) <= _MAX_ANCHOR_CORRELATION
    )

    def compute_weight(anchor: str, numerator: Column) -> Column:
        coefficient = numerator / (var_a * var_b - cov_ab * cov_ab)
        weight = when(F.abs(coefficient) < _NEGLIGIBLE_WEIGHT, 0.0).otherwise(
            coefficient
        )
        return weight.alias(f"{anchor.lower()}_weight")

    return moments_df.filter(
        (col("observations") >= min_observations) & is_identifiable
    ).select(
        *SERIES_KEY,
        "observations",
        compute_weight(anchors[0], cov_ay * var_b - cov_by * cov_ab),
        compute_weight(anchors[1], cov_by * var_a - cov_ay * cov_ab),
    )
