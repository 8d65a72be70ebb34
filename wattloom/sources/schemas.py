"""Source feed definitions and their schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from wattloom.keys import BLOCK

LINE_NO = "line_no"


@dataclass(frozen=True, eq=False)
class Source:
    """The definition of an input feed.

    Attributes:
        name: The table name, also used as its file or directory name.
        columns: Mapping of column name to Spark SQL type.
        time_column: The event-time column.
        optional: Columns that no job requires. They are passed through when present.
        export_name: The file name in the grid operator's CSV export.
        export_headers: Mapping of export header to column name, where the two differ.
    """

    name: str
    columns: Mapping[str, str]
    time_column: str | None = None
    optional: tuple[str, ...] = ()
    export_name: str | None = None
    export_headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The required columns. The feed is rejected if any is missing."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def schema(self) -> str:
        """The full schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _double_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "double")


_DELIVERY_COLUMNS = {LINE_NO: "bigint", BLOCK: "bigint"}
_SEGMENT_COLUMNS = {"county": "bigint", "is_business": "int", "product_type": "int"}
_POINT_COLUMNS = _double_columns("latitude longitude")

READINGS = Source(
    "meter_readings",
    {
        "row_id": "bigint",
        BLOCK: "bigint",
        **_SEGMENT_COLUMNS,
        "is_consumption": "int",
        "datetime": "timestamp_ntz",
        "target": "double",
        "prediction_unit_id": "bigint",
    },
    time_column="datetime",
    export_name="train",
)
NEW_READINGS = Source(
    "new_readings",
    {
        name: data_type
        for name, data_type in READINGS.columns.items()
        if name != "target"
    },
    time_column="datetime",
    optional=("prediction_unit_id",),
    export_name="test",
    export_headers={"prediction_datetime": "datetime"},
)
CLIENTS = Source(
    "client_snapshots",
    {
        **_DELIVERY_COLUMNS,
        **_SEGMENT_COLUMNS,
        "snapshot_date": "date",
        **_double_columns("eic_count installed_capacity"),
    },
    time_column="snapshot_date",
    export_name="client",
    export_headers={"date": "snapshot_date"},
)
OBSERVED = Source(
    "observed_weather",
    {
        **_DELIVERY_COLUMNS,
        **_POINT_COLUMNS,
        "datetime": "timestamp_ntz",
        **_double_columns("temperature dewpoint rain snowfall surface_pressure"),
        **_double_columns(
            "cloudcover_total cloudcover_low cloudcover_mid windspeed_10m winddirection_10m"
        ),
        **_double_columns(
            "shortwave_radiation direct_solar_radiation diffuse_radiation history_extra"
        ),
    },
    time_column="datetime",
    optional=("history_extra",),
    export_name="historical_weather",
)
FORECAST = Source(
    "forecast_weather",
    {
        **_DELIVERY_COLUMNS,
        **_POINT_COLUMNS,
        "origin_datetime": "timestamp_ntz",
        "forecast_datetime": "timestamp_ntz",
        "hours_ahead": "int",
        **_double_columns(
            "temperature dewpoint cloudcover_total cloudcover_low cloudcover_mid cloudcover_high"
        ),
        **_double_columns(
            "u_wind_component_10m v_wind_component_10m direct_solar_radiation"
        ),
        **_double_columns("snowfall total_precipitation forecast_extra"),
    },
    time_column="forecast_datetime",
    optional=("forecast_extra",),
    export_headers={
        "10_metre_u_wind_component": "u_wind_component_10m",
        "10_metre_v_wind_component": "v_wind_component_10m",
    },
)
ELECTRICITY = Source(
    "electricity_prices",
    {
        **_DELIVERY_COLUMNS,
        "origin_date": "timestamp_ntz",
        "forecast_date": "timestamp_ntz",
        "euros_per_mwh": "double",
    },
    time_column="forecast_date",
)
GAS = Source(
    "gas_prices",
    {
        **_DELIVERY_COLUMNS,
        "origin_date": "date",
        "forecast_date": "date",
        **_double_columns("lowest_price_per_mwh highest_price_per_mwh"),
    },
    time_column="forecast_date",
)
STATIONS = Source(
    "station_counties",
    {**_POINT_COLUMNS, "county": "bigint", "county_name": "string"},
    optional=("county_name",),
    export_name="weather_station_to_county_mapping",
)
CORRECTIONS = Source(
    "correction_files",
    {
        "file_id": "bigint",
        "received_at": "timestamp_ntz",
        "file_name": "string",
        "body": "string",
    },
    time_column="received_at",
)

DAILY_FEEDS = (READINGS, CLIENTS, OBSERVED, FORECAST, ELECTRICITY, GAS)
TRAINING_SOURCES = (*DAILY_FEEDS, STATIONS)

# Not a source feed: the readings, keyed by the block in which their targets become available.
REVEALED_TARGETS = "revealed_targets"
