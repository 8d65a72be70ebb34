"""Clean synthetic feeds covering a few complete data blocks on a six-point grid."""

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table
from wattloom.sources.schemas import (
    CLIENTS,
    ELECTRICITY,
    FORECAST,
    GAS,
    OBSERVED,
    READINGS,
    STATIONS,
    Source,
)

BLOCKS = range(2, 7)
COUNTY_BY_POINT = dict(
    zip(product((58.0, 58.1), (23.0, 23.1, 23.2)), (1, 1, 1, 2, 2, None))
)


def _make_hourly_rows(first_hour: int, last_hour: int, time_column: str) -> list[dict]:
    return [
        {
            "data_block_id": block,
            time_column: datetime(2022, 5, 10 + block) + timedelta(hours=hour),
        }
        for block, hour in product(BLOCKS, range(first_hour, last_hour + 1))
    ]


def make_clean_feeds(spark: SparkSession) -> dict[Source, DataFrame]:
    """Generate the six feeds and the stations table, with no gaps or duplicates."""
    rng = Random(0)
    blocks = [{"data_block_id": block} for block in BLOCKS]
    points = [
        {"latitude": lat, "longitude": lon, "county": county}
        for (lat, lon), county in COUNTY_BY_POINT.items()
    ]
    series = [
        {"county": county, "is_business": 0, "product_type": 1, "is_consumption": 1}
        for county in (1, 2)
    ]
    axes_by_source = {
        READINGS: (_make_hourly_rows(0, 23, "datetime"), series),
        CLIENTS: (blocks, series),
        OBSERVED: (_make_hourly_rows(-37, -14, "datetime"), points),
        FORECAST: (_make_hourly_rows(-21, 25, "forecast_datetime"), points),
        ELECTRICITY: (_make_hourly_rows(-24, -1, "forecast_date"), [{}]),
        GAS: (blocks, [{}]),
        STATIONS: (points, [{}]),
    }

    def make_row(source: Source, row_number: int, overrides: dict) -> tuple:
        fixed_values = {
            "row_id": row_number,
            "line_no": row_number,
            "prediction_unit_id": 0,
        } | overrides
        measures = {
            name: rng.uniform(1, 9)
            for name, dtype in source.columns.items()
            if dtype == "double"
        }
        return tuple(map((measures | fixed_values).get, source.columns))

    return {
        source: table(
            spark,
            source.schema,
            [make_row(source, i, a | b) for i, (a, b) in enumerate(product(*axes))],
        )
        for source, axes in axes_by_source.items()
    }


def append_to_landing(feeds: dict[Source, DataFrame], landing_dir: Path) -> None:
    """Append each feed to its landing directory as Parquet."""
    for source, df in feeds.items():
        df.coalesce(1).write.parquet(f"{landing_dir}/{source.name}", mode="append")
