"""Data quality queries for the deliveries, their forecasts and the derived datasets."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.keys import BLOCK
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.features import feature_table
from wattloom.quality import (
    coverage,
    datasets,
    distributions,
    feeds,
    forecasts,
    stations,
)
from wattloom.sources.files import new_run_folder
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import DAILY_FEEDS, FORECAST, LINE_NO


def source_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, NaN and infinite values in each column of the raw sources."""
    return feeds.source_quality_profile(Deliveries.from_parquet(spark, folder))


def block_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per delivery and feed to identify incomplete deliveries."""
    data = Deliveries.from_parquet(spark, folder)
    return feeds.block_completeness(
        {source: data.raw(source) for source in DAILY_FEEDS}, data.settings
    )


def duplicate_key_report(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Report duplicate and conflicting keys per feed and delivery."""
    return feeds.duplicate_key_report(
        Deliveries.from_parquet(spark, folder), strict=strict
    )


def approx_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct key counts per delivery for the three large feeds."""
    return feeds.approx_key_counts(Deliveries.from_parquet(spark, folder))


def heavy_forecast_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: grid points that account for at least 5% of the forecast feed."""
    return feeds.find_heavy_hitter_points(
        Deliveries.from_parquet(spark, folder).raw(FORECAST)
    )


def spine_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each delivery's expected rows were received."""
    return coverage.spine_coverage(Deliveries.from_parquet(spark, folder))


def rejected_weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Save the weather rows dropped during cleaning, each with its rejection reason."""
    rejected_df = coverage.rejected_weather_rows(Deliveries.from_parquet(spark, folder))
    saved_df = SavedTable(spark, new_run_folder(spark, "rejected-weather")).replace(
        rejected_df
    )
    return saved_df.select("source", LINE_NO, BLOCK, "reason")


def county_station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each county has its own weather data, falls back to a donor county, or has none."""
    return coverage.county_station_coverage(Deliveries.from_parquet(spark, folder))


def suspect_station_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each station by its deviation from neighbouring stations."""
    return stations.suspect_station_scores(Deliveries.from_parquet(spark, folder))


def approx_weather_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each raw weather measure per delivery."""
    return distributions.compute_weather_quantiles(
        Deliveries.from_parquet(spark, folder)
    )


def approx_target_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of raw and capacity-scaled targets by customer class and hour."""
    return distributions.compute_target_quantiles(
        Deliveries.from_parquet(spark, folder)
    )


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weather forecast error by lead time."""
    return forecasts.forecast_error_by_lead(Deliveries.from_parquet(spark, folder))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each delivery revises the previous county forecast."""
    return forecasts.forecast_revisions(Deliveries.from_parquet(spark, folder))


def weighted_forecast_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weighted loss of the raw forecast, the baseline for a weather network."""
    return forecasts.weighted_forecast_loss(Deliveries.from_parquet(spark, folder))


def lag_baseline_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of using the lagged target as the prediction, the baseline for an energy model."""
    return forecasts.lag_baseline_error(Deliveries.from_parquet(spark, folder))


def feature_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing values and value range of each column in the feature table."""
    return datasets.profile_features(
        feature_table(Deliveries.from_parquet(spark, folder))
    )


def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's correlation with the target, separately for production and consumption."""
    return datasets.compute_target_correlations(
        feature_table(Deliveries.from_parquet(spark, folder))
    )


def tensor_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing values and value range of each tensor channel per delivery."""
    return datasets.profile_tensors(Deliveries.from_parquet(spark, folder))
