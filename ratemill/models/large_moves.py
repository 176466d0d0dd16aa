"""A logistic regression, pooled across all series, for the probability of a large daily move."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, lit, log1p, row_number

from ratemill.models.changes import float_changes
from ratemill.operators.series import series_window, with_feed_latest_date, within_days
from ratemill.schemas import FACT_KEY
from ratemill.sources.scratch import materialize

# Each feature is log(1 + mean absolute change) over this many preceding changes.
FEATURE_SPANS = {"last_week": 5, "last_month": 20}


def predict_large_moves(
    facts: DataFrame,
    large_pct: float = 1,
    held_out_days: int = 90,
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Train on all but each feed's last `held_out_days`, then score the held-out days.

    The fit minimises the mean log loss plus `l2_penalty` times the sum of squared feature weights.
    `probability` is null unless the training set contains both classes.
    """
    examples = materialize(
        _build_examples(facts, large_pct, held_out_days), "move-examples"
    )
    probability = _fit_logistic_regression(
        examples.filter(~col("held_out")), l2_penalty
    )
    return examples.filter("held_out").select(
        *FACT_KEY, "large_move", probability.alias("probability")
    )


def _build_examples(
    facts: DataFrame, large_pct: float, held_out_days: int
) -> DataFrame:
    """Build the features, label and `held_out` flag for each change with enough history."""
    features = (
        log1p(avg("size").over(series_window().rowsBetween(-span, -1))).alias(name)
        for name, span in FEATURE_SPANS.items()
    )
    examples = (
        float_changes(facts)
        .withColumn("size", F.abs("change"))
        .select(
            *FACT_KEY,
            *features,
            (col("size") >= large_pct).alias("large_move"),
            row_number().over(series_window()).alias("number"),
        )
        .filter(col("number") > max(FEATURE_SPANS.values()))
    )
    return with_feed_latest_date(examples, facts).select(
        *FACT_KEY,
        *FEATURE_SPANS,
        "large_move",
        within_days(held_out_days).alias("held_out"),
    )


def _fit_logistic_regression(train_df: DataFrame, l2_penalty: float) -> Column:
    if train_df.select("large_move").distinct().count() < 2:
        return lit(None).cast("double")
    # Spark's L2 term is regParam / 2 times the sum of squared weights, hence the factor of 2.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-12
    )
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*FEATURE_SPANS)).alias("features"),
            col("large_move").cast("double").alias("label"),
        )
    )
    weights = zip(FEATURE_SPANS, model.coefficients.toArray().tolist())
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
