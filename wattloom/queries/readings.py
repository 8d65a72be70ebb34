"""Queries for meter readings, their corrections and prices."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs.corrections import CorrectedReadings
from wattloom.plans import blocks, prices, readings
from wattloom.plans.deliveries import Deliveries
from wattloom.sources.corrections import check_lines, invalid_lines, valid_lines
from wattloom.sources.files import new_run_folder
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import CORRECTIONS, READINGS


def block_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's target day, required weather hours and the key counts of its readings."""
    data = Deliveries.from_parquet(spark, folder)
    return blocks.block_anchors(data.kept(READINGS), data.settings)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's date parts, lunar day, cyclic encodings and weekend/holiday flag."""
    data = Deliveries.from_parquet(spark, folder)
    return readings.with_calendar_features(
        data.raw(READINGS).select("row_id", "datetime"), data.settings
    ).drop("datetime")


def lagged_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading with the latest target for its series and hour that was available at prediction time."""
    return readings.lagged_targets(Deliveries.from_parquet(spark, folder))


def filled_target_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to a complete hourly timeline and fill the gaps using three methods."""
    return readings.filled_target_series(
        Deliveries.from_parquet(spark, folder).table(READINGS)
    )


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of consecutive hours in which a series has no target."""
    return readings.reading_gaps(Deliveries.from_parquet(spark, folder).table(READINGS))


def hourly_power_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's gap-filled electricity prices, with the daily mean, spread and peak."""
    return prices.hourly_power_prices(Deliveries.from_parquet(spark, folder))


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the electricity and gas price features for each reading."""
    data = Deliveries.from_parquet(spark, folder)
    readings_with_prices = prices.with_prices(
        readings.with_clock_hour(data.kept(READINGS)), data
    )
    return readings_with_prices.select("row_id", *prices.PRICE_FEATURES)


def parse_correction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the correction files and save the valid lines as typed readings."""
    lines = check_lines(Deliveries.from_parquet(spark, folder).raw(CORRECTIONS))
    return SavedTable(spark, new_run_folder(spark, "corrections")).replace(
        valid_lines(lines)
    )


def quarantine_correction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid lines of the correction files, each with its validation error."""
    lines = check_lines(Deliveries.from_parquet(spark, folder).raw(CORRECTIONS))
    return SavedTable(spark, new_run_folder(spark, "quarantine")).replace(
        invalid_lines(lines)
    )


def upsert_corrected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Save the readings and upsert all corrections into them."""
    data = Deliveries.from_parquet(spark, folder)
    store = CorrectedReadings(
        spark, new_run_folder(spark, "corrected-readings")
    ).start_from(data.raw(READINGS))
    store.apply(data.raw(CORRECTIONS))
    return store.current()
