"""End-to-end tests for the batch jobs."""

import pyarrow.compute as pc
import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, table
from wattloom import Deliveries, SavedTable, Settings, cli
from wattloom.operators.columns import MissingColumnsError
from wattloom.plans.weather import clean_weather
from wattloom.quality.feeds import (
    DuplicateKeysError,
    find_duplicate_keys,
    require_unique_keys,
)
from wattloom.queries import datasets, quality
from wattloom.queries.statements import load_statements
from wattloom.sources.csv_files import write_csv
from wattloom.sources.schemas import (
    CLIENTS,
    ELECTRICITY,
    OBSERVED,
    READINGS,
    TRAINING_SOURCES,
)

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def data(spark, odd_folder):
    return Deliveries.from_parquet(spark, odd_folder)


@pytest.fixture(scope="module")
def csv_folder(data, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    for source in TRAINING_SOURCES:
        write_csv(data.raw(source), f"{csv_dir}/{source.name}.csv")
    return str(csv_dir)


def test_rejects_feed_with_missing_required_column(data):
    with pytest.raises(
        MissingColumnsError, match="observed_weather lacks the columns rain"
    ):
        clean_weather(
            data.with_tables({OBSERVED: data.raw(OBSERVED).drop("rain")}), OBSERVED
        )


def test_duplicate_keys_are_reported_and_raise_in_strict_mode(spark, data, odd_folder):
    expected = brute_force.query_to_pandas(
        "duplicate_key_report", odd_folder
    ).n_repeated_keys.sum()
    assert len(find_duplicate_keys(data).collect()) == expected
    with pytest.raises(DuplicateKeysError, match="rows for {"):
        quality.duplicate_key_report(spark, odd_folder, strict=True)
    require_unique_keys(
        data.with_tables(
            {feed: data.raw(feed).limit(1) for feed in (READINGS, CLIENTS, ELECTRICITY)}
        )
    )


def test_one_hot_encoding_uses_provided_vocabulary(spark, tiny_folder, odd_folder):
    vocabulary_df = datasets.category_vocabulary(spark, tiny_folder)
    encoded_df = datasets.one_hot_readings(spark, odd_folder, vocabulary_df)
    assert collect_sorted_rows(
        encoded_df.selectExpr("size(indicators)").distinct()
    ) == [(vocabulary_df.count(),)]


def test_clean_weather_repairs_suspect_stations_when_enabled(spark, odd_folder):
    data_with_repair = Deliveries.from_parquet(
        spark, odd_folder, Settings(repair_stations=True)
    )
    keys = brute_force.query_to_pandas("clean_observed_weather", odd_folder).iloc[:, :4]
    repaired = brute_force.query_to_pandas("repair_suspect_stations", odd_folder)
    assert repaired.pop("repaired").any()
    assert_same_rows(
        clean_weather(data_with_repair, OBSERVED), keys.merge(repaired, how="left")
    )


def test_cli_lists_runs_and_saves_queries(spark, tiny_folder, tmp_path, capsys):
    cli.main(["list"])
    cli.main(["query", "station_grid", tiny_folder, "--save", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert "feature_table" in stdout and "lat_index" in stdout
    assert SavedTable(spark, str(tmp_path)).read().count() == 3
