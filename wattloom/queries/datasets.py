"""Queries for the feature table, the tensor dataset and their components."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import is_in
from wattloom.jobs import cleaning
from wattloom.jobs.refresh import CorrectedFeatures
from wattloom.jobs.saved_features import SavedFeatures
from wattloom.jobs.saved_samples import SavedSamples
from wattloom.keys import BLOCK, STEP
from wattloom.operators.encoding import declared_levels, one_hot_array
from wattloom.operators.profiles import column_means, count_values
from wattloom.plans import features, tensors
from wattloom.plans.blocks import collect_block_ids
from wattloom.plans.counties import CountyWeather
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.grid import compute_tile_weights
from wattloom.plans.readings import with_clock_hour
from wattloom.plans.weather import with_datetime
from wattloom.sources.files import new_run_folder
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import CORRECTIONS, FORECAST, OBSERVED, READINGS


def clean_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven cleaned tables and report the remaining missing values per delivery."""
    return cleaning.clean_sources(
        Deliveries.from_parquet(spark, folder), new_run_folder(spark, "clean-sources")
    )


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the category vocabulary so that later runs can use the same encoding."""
    vocabulary = features.category_vocabulary(Deliveries.from_parquet(spark, folder))
    return SavedTable(spark, new_run_folder(spark, "vocabulary")).replace(vocabulary)


def one_hot_readings(
    spark: SparkSession, folder: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """One-hot encode each reading's categorical columns, fitting a vocabulary if none is provided."""
    data = Deliveries.from_parquet(spark, folder)
    vocabulary = (
        features.category_vocabulary(data) if vocabulary is None else vocabulary
    )
    categorical_columns = list(data.settings.categories)
    readings = features.with_categories(data.raw(READINGS)).select(
        "row_id", *categorical_columns
    )
    return one_hot_array(
        readings, vocabulary, categorical_columns, "indicators"
    ).select("row_id", "indicators")


def weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed and forecast county weather features for each reading."""
    data = Deliveries.from_parquet(spark, folder)
    readings = with_clock_hour(data.kept(READINGS))
    joined = CountyWeather.of(data, OBSERVED, FORECAST).attach_to(
        readings, data, with_daily=False
    )
    return joined.drop(*(name for name in readings.columns if name != "row_id"))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table: one row per reading, with its label and 200 features."""
    return features.feature_table(Deliveries.from_parquet(spark, folder))


def write_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table partitioned by block and report its size and missing values."""
    data = Deliveries.from_parquet(spark, folder)
    store = SavedFeatures(spark, new_run_folder(spark, "feature-table"))
    return store.replace(data, declared_levels(data.settings.categories))


def extend_saved_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write features for all but the latest month, append that month in a second run, and profile each saved block."""
    data = Deliveries.from_parquet(spark, folder).prepare()
    output_path = new_run_folder(spark, "extended-features")
    SavedFeatures(spark, output_path).extend(
        data.only(collect_block_ids(data.blocks.table) - data.blocks.in_latest_month())
    )
    SavedFeatures(spark, output_path).extend(data)

    store = SavedFeatures(spark, output_path)
    profile = column_means(
        features_df := store.read(), [BLOCK], features.value_columns(features_df)
    )
    is_new_expr = f"{is_in('column_name', store.newest_indicators())} AS is_new"
    return profile.selectExpr(
        BLOCK,
        "column_name",
        "position",
        is_new_expr,
        "n_rows",
        "n_missing",
        "mean_value",
    )


def refresh_corrected_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, apply all corrections to it, and return the changed values."""
    data = Deliveries.from_parquet(spark, folder)
    return (
        CorrectedFeatures(data, new_run_folder(spark, "corrected-features"))
        .start()
        .apply(data.raw(CORRECTIONS))
    )


def forecast_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return an array of shape (latitude, longitude, channel) for each tile and forecast hour."""
    data = Deliveries.from_parquet(spark, folder)
    frames = with_datetime(tensors.frames(data, FORECAST), data, FORECAST)
    return frames.select(*tensors.SAMPLE, "datetime", STEP, "frame")


def observed_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return an array of shape (latitude, longitude, channel) for each tile and observed hour."""
    data = Deliveries.from_parquet(spark, folder)
    frames = with_datetime(tensors.frames(data, OBSERVED), data, OBSERVED)
    return frames.select(*tensors.SAMPLE, "datetime", "frame")


def target_day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sliding window of five forecast frames centred on each hour of the target day."""
    return tensors.target_day_windows(Deliveries.from_parquet(spark, folder))


def morning_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous morning's forecast windows, paired with the observations for the same hours."""
    return tensors.morning_windows(Deliveries.from_parquet(spark, folder))


def weather_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather labels for each target day, taken from observations in later deliveries."""
    return tensors.weather_labels(Deliveries.from_parquet(spark, folder))


def grid_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each grid point's weight in the network's loss, as one matrix per tile."""
    return compute_tile_weights(Deliveries.from_parquet(spark, folder).grid)


def tensor_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and save the training samples, one per labelled delivery and tile."""
    data = Deliveries.from_parquet(spark, folder)
    store = SavedSamples(data, new_run_folder(spark, "tensor-dataset"))
    store.replace(tensors.tensor_dataset(data))
    return store.read()


def write_tensor_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training samples in batches of blocks and return value and missing-value counts per block."""
    store = SavedSamples(
        Deliveries.from_parquet(spark, folder), new_run_folder(spark, "tensor-dataset")
    )
    store.extend()
    return count_values(store.read(), [BLOCK], tensors.TENSORS)
