"""Queries for weather data by grid point and by county."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans import weather
from wattloom.plans.counties import CountyWeather
from wattloom.plans.deliveries import Deliveries
from wattloom.quality import stations
from wattloom.sources.files import new_run_folder
from wattloom.sources.schemas import FORECAST, LINE_NO, OBSERVED


def station_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grid point with its county, position and tile."""
    return Deliveries.from_parquet(spark, folder).grid.points


def unify_observed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized observations with wind components, precipitation in metres and exact coordinates."""
    return weather.normalize_weather(
        Deliveries.from_parquet(spark, folder).table(OBSERVED), OBSERVED
    )


def unify_forecast_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalized forecasts with wind speed and direction, separate rain and snow, and exact coordinates."""
    return weather.normalize_weather(
        Deliveries.from_parquet(spark, folder).table(FORECAST), FORECAST
    )


def stacked_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Union the observations and forecasts into one table."""
    return weather.stacked_weather(Deliveries.from_parquet(spark, folder))


def repair_suspect_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the observations and replace unreliable stations' values with those of their donor stations."""
    data = Deliveries.from_parquet(spark, folder)
    observations = weather.deduplicate_weather(
        weather.normalize_weather(data.table(OBSERVED), OBSERVED)
    )
    return weather.repair_stations(observations, data.settings).drop(LINE_NO)


def clean_observed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return a complete observation grid for each delivery, with nulls for missing observations."""
    return weather.clean_weather(Deliveries.from_parquet(spark, folder), OBSERVED)


def clean_forecast_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return a complete forecast grid for each delivery, with gaps filled from the nearest hours."""
    return weather.clean_weather(Deliveries.from_parquet(spark, folder), FORECAST)


def neighbour_filled_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed tensor channels, with missing values imputed from neighbouring stations."""
    data = Deliveries.from_parquet(spark, folder)
    return stations.neighbour_filled_observations(
        data, new_run_folder(spark, "neighbour-fill")
    )


def county_observed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Average the observations by county and hour of day."""
    data = Deliveries.from_parquet(spark, folder)
    return CountyWeather.of(data, OBSERVED).hourly(data, OBSERVED)


def county_forecast_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Average the forecasts by county for each hour of the forecast horizon."""
    data = Deliveries.from_parquet(spark, folder)
    return CountyWeather.of(data, FORECAST).hourly(data, FORECAST)


def county_observed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and spread of each county's observations over the latest observed day."""
    data = Deliveries.from_parquet(spark, folder)
    return CountyWeather.of(data, OBSERVED).daily(data)


def county_forecast_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and spread of each county's forecast, over the target hours and over the full horizon."""
    data = Deliveries.from_parquet(spark, folder)
    return CountyWeather.of(data, FORECAST).daily(data)
