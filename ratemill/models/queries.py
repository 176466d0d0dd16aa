"""Named queries for the models. Each reads the fact table in `data_dir` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.models import (
    clusters,
    comovement,
    factor,
    large_moves,
    regimes,
    regression,
    volatility,
)
from ratemill.sources.tables import read_facts


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series' 90-day trend one week ahead."""
    return regression.trend_forecast(read_facts(spark, data_dir))


def basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each currency tracks USD and EUR."""
    return regression.basket_weights(read_facts(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted volatility for each series and date."""
    return volatility.ewma_volatility(read_facts(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' GARCH(1,1) volatility for its next five publication days."""
    return volatility.garch_forecast(read_facts(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each date of each series with its volatility regime, calm or turbulent."""
    return regimes.volatility_regimes(read_facts(spark, data_dir))


def change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily changes for each pair of currencies in a feed."""
    return comovement.change_correlation(read_facts(spark, data_dir))


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's currencies into blocs linked by high correlation."""
    return comovement.currency_blocs(read_facts(spark, data_dir))


def common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each feed's recent variance explained by one common factor."""
    return factor.common_factor(read_facts(spark, data_dir))


def large_move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a move of at least one percent on each of the last 90 days."""
    return large_moves.predict_large_moves(read_facts(spark, data_dir))


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all series into four clusters by drift and volatility."""
    return clusters.cluster_series(read_facts(spark, data_dir))
