"""Tests for reading feeds and resolving the cluster's shared directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, collect_sorted_rows, session_settings
from wattloom import Deliveries
from wattloom.operators.columns import MissingColumnsError, with_columns
from wattloom.plans.weather import normalize_weather
from wattloom.sources.csv_files import read_csv, write_csv
from wattloom.sources.files import get_shared_folder
from wattloom.sources.schemas import CLIENTS, FORECAST, GAS, READINGS, STATIONS

SPARK_ERRORS = (PySparkException, Py4JJavaError)
CLIENT_HEADER = (
    "product_type,county,eic_count,installed_capacity,is_business,date,data_block_id"
)


class TestCsv:
    @pytest.mark.parametrize(
        "source", [READINGS, FORECAST, GAS], ids=lambda source: source.name
    )
    def test_numbers_and_timestamps_round_trip_in_any_column_order(
        self, spark, odd_folder, tmp_path, source
    ):
        original = Deliveries.from_parquet(spark, odd_folder)
        write_csv(
            original.raw(source).select(*sorted(source.columns)),
            f"{tmp_path}/{source.name}.csv",
        )
        loaded_df = Deliveries.from_csv(spark, str(tmp_path)).table(source)
        assert loaded_df.dtypes == original.raw(source).dtypes
        assert_same_rows(loaded_df, original.table(source), tolerance=0)

    def test_strings_round_trip_except_empty_becomes_null(
        self, spark, odd_folder, tmp_path
    ):
        stations_df = Deliveries.from_parquet(spark, odd_folder).raw(STATIONS)
        write_csv(stations_df, f"{tmp_path}/{STATIONS.name}.csv")
        assert collect_sorted_rows(
            read_csv(spark, str(tmp_path), STATIONS)
        ) == collect_sorted_rows(stations_df.replace("", None))

    def test_operator_export_rows_are_numbered_in_file_order(self, spark, tmp_path):
        (tmp_path / "client.csv").write_text(
            f"{CLIENT_HEADER}\n1,0,9,inf,0,2022-01-01,2.0\n1,0,,7.5,0,,2\n"
        )
        first, second = collect_sorted_rows(
            Deliveries.from_csv(spark, str(tmp_path)).table(CLIENTS)
        )
        assert first[1:] == (2, 0, 0, 1, date(2022, 1, 1), 9, None)
        assert second[1:] == (2, 0, 0, 1, None, None, 7.5)

    def test_line_numbers_follow_file_name_and_position_regardless_of_file_size(
        self, spark, tmp_path
    ):
        (csv_dir := tmp_path / "client.csv").mkdir()
        for file_index, counties in enumerate(
            [range(3), range(3, 500), range(500, 540)]
        ):
            lines = [CLIENT_HEADER, *(f"1,{county},1,1,0,,2" for county in counties)]
            (csv_dir / f"part {file_index}.csv").write_text("\n".join(lines))
        small_splits_conf = {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
        with session_settings(spark, small_splits_conf):
            line_numbers, counties = zip(
                *collect_sorted_rows(
                    read_csv(spark, str(tmp_path), CLIENTS), "line_no", "county"
                )
            )
        assert list(counties) == list(range(540)) and len(set(line_numbers)) == 540

    def test_undeclared_weather_column_is_read_as_extra_measure(
        self, spark, odd_folder, tmp_path
    ):
        column_mapping = {
            "forecast_extra": "sunshine",
            "u_wind_component_10m": "10_metre_u_wind_component",
        }
        forecasts_df = Deliveries.from_parquet(spark, odd_folder).raw(FORECAST)
        write_csv(
            forecasts_df.withColumnsRenamed(column_mapping),
            f"{tmp_path}/{FORECAST.name}.csv",
        )
        assert normalize_weather(
            read_csv(spark, str(tmp_path), FORECAST), FORECAST
        ).dtypes[-1] == ("sunshine", "double")

    def test_error_message_names_missing_file_or_column(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="client_snapshots.csv"):
            read_csv(spark, str(tmp_path), CLIENTS)
        (tmp_path / "client.csv").write_text(CLIENT_HEADER.replace("county,", ""))
        with pytest.raises(MissingColumnsError, match="lacks the columns county"):
            read_csv(spark, str(tmp_path), CLIENTS)

    # These lines are intentionally malformed.
    @pytest.mark.parametrize(
        "line", ["1,0,many,1,0,,2", "1,0.5,1,1,0,,2", "1,0,1,1,0,2022-02-30,2"]
    )
    def test_malformed_value_raises_instead_of_becoming_null(
        self, spark, tmp_path, line
    ):
        (tmp_path / "client.csv").write_text(f"{CLIENT_HEADER}\n{line}\n")
        with pytest.raises(SPARK_ERRORS):
            read_csv(spark, str(tmp_path), CLIENTS).collect()


def test_feed_accepts_string_timestamps(spark, odd_folder):
    data = Deliveries.from_parquet(spark, odd_folder)
    string_timestamps_df = with_columns(
        data.raw(READINGS), {"datetime": "string(datetime)"}
    )
    assert_same_rows(
        data.with_tables({READINGS: string_timestamps_df}).table(READINGS),
        data.table(READINGS),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
