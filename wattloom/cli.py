"""Turn daily meter, price and weather deliveries into datasets for energy forecasting."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs.backtest import backtest_transforms
from wattloom.jobs.cleaning import clean_sources
from wattloom.jobs.forecasting import forecast_delivery, train_forecaster
from wattloom.jobs.loading import load_source_files, parse_source_files
from wattloom.jobs.training_sets import (
    build_training_sets,
    extend_training_sets,
    update_training_sets,
)
from wattloom.jobs.weather_forecasting import predict_weather, train_weather_network
from wattloom.keys import BLOCK
from wattloom.plans.blocks import get_latest_block_ids
from wattloom.queries.catalogue import QUERIES
from wattloom.session import build_session
from wattloom.sources.csv_files import read_csv
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import NEW_READINGS
from wattloom.streaming.readings import track_deliveries
from wattloom.streaming.samples import track_samples


def _clean_source_files(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Clean the seven CSV sources, align them to each delivery's readings, and save them as tables."""
    return clean_sources(parse_source_files(spark, input_folder), output_folder)


def _train(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Train a forecaster on the seven CSV sources, and save its vocabulary, label transform and trees."""
    return train_forecaster(parse_source_files(spark, input_folder), output_folder)


def _forecast(
    spark: SparkSession, input_folder: str, output_folder: str, model: str
) -> DataFrame:
    """Run a saved forecaster on new_readings.csv, located in the same folder as the seven CSV sources."""
    new_readings = read_csv(spark, input_folder, NEW_READINGS)
    return forecast_delivery(
        parse_source_files(spark, input_folder), new_readings, model, output_folder
    )


def _backtest(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Backtest the label transforms on the most recent weeks of the seven CSV sources."""
    forecasts = backtest_transforms(
        parse_source_files(spark, input_folder), output_folder
    )
    return forecasts.select("transform", "mae", "is_best").distinct()


def _train_weather(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Train the weather network on all labelled deliveries of the seven CSV sources, and save it."""
    train_weather_network(parse_source_files(spark, input_folder), output_folder)


def _predict_weather(
    spark: SparkSession, input_folder: str, output_folder: str, model: str
) -> DataFrame:
    """Predict weather for the latest week's deliveries with a saved network, per grid point and per reading."""
    deliveries = parse_source_files(spark, input_folder)
    latest_block_ids = get_latest_block_ids(
        deliveries.blocks.table, deliveries.settings.holdout_blocks
    )
    return predict_weather(deliveries.only(latest_block_ids), model, output_folder)


def _ingest_landed_files(
    spark: SparkSession, landing_folder: str, output_folder: str
) -> DataFrame:
    """Ingest the Parquet files that have landed since the last run into both training sets."""
    jobs = [
        create_job(spark, landing_folder, output_folder)
        for create_job in (track_deliveries, track_samples)
    ]
    for job in jobs:
        job.catch_up()
    feature_counts, sample_counts = (
        job.table.read().groupBy(BLOCK).count() for job in jobs
    )
    return (
        feature_counts.join(sample_counts, BLOCK, "left")
        .toDF(BLOCK, "feature_rows", "samples")
        .orderBy(BLOCK, ascending=False)
    )


_JOBS = {
    "build": build_training_sets,
    "extend": extend_training_sets,
    "update": update_training_sets,
    "load": load_source_files,
    "clean": _clean_source_files,
    "train": _train,
    "forecast": _forecast,
    "backtest": _backtest,
    "train-weather": _train_weather,
    "predict-weather": _predict_weather,
}


def _get_docstring_summary(function: object) -> str:
    return function.__doc__.partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in _JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        job_parser.add_argument(
            "input_folder", help="the folder that holds the CSV sources"
        )
        job_parser.add_argument(
            "output_folder", help="the folder under which the tables are saved"
        )
    for name, train_command in (
        ("forecast", "train"),
        ("predict-weather", "train-weather"),
    ):
        subparsers.choices[name].add_argument(
            "--model", required=True, help=f"the output folder of '{train_command}'"
        )
    subparsers.choices["update"].add_argument(
        "--since", type=int, metavar="BLOCK", help="leave earlier blocks alone"
    )
    follow_parser = subparsers.add_parser(
        "follow", help=_get_docstring_summary(_ingest_landed_files)
    )
    follow_parser.add_argument(
        "landing_folder",
        help="the folder that has a subfolder for each feed and for the stations",
    )
    follow_parser.add_argument(
        "output_folder",
        help="the folder under which the sets and the streams' progress are saved",
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet feeds."
    )
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument(
        "input_folder", help="the folder that holds the Parquet feeds"
    )
    query_parser.add_argument(
        "--save", metavar="FOLDER", help="also save the whole result as a table there"
    )
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    spark = build_session(args.master)
    if args.command in _JOBS:
        job_kwargs = {
            name: value
            for name, value in vars(args).items()
            if name in ("model", "since")
        }
        result = _JOBS[args.command](
            spark, args.input_folder, args.output_folder, **job_kwargs
        )
    elif args.command == "follow":
        result = _ingest_landed_files(spark, args.landing_folder, args.output_folder)
    else:
        result = QUERIES[args.name](spark, args.input_folder)
        if args.save:
            result = SavedTable(spark, args.save).replace(result)
    if result is not None:
        result.show(args.rows, truncate=40)
