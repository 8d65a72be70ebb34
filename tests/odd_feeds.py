"""Small synthetic feeds covering every data quality issue that the jobs must handle."""

from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from wattloom.sources.schemas import (
    CLIENTS,
    CORRECTIONS,
    ELECTRICITY,
    FORECAST,
    GAS,
    OBSERVED,
    READINGS,
    STATIONS,
    Source,
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Target day offset per block. Blocks 4 and 5 share a day, block 7 is missing, and block 640 follows excluded blocks.
DAY_OFFSET_BY_BLOCK = {
    0: 0,
    1: 1,
    2: 2,
    3: 3,
    4: 4,
    5: 4,
    6: 5,
    8: 6,
    9: 8,
    638: 9,
    640: 10,
}
FIRST_DAY = pd.Timestamp("2022-03-24")

# An unevenly spaced grid of four tiles, three of which have an axis of length 1.
LATITUDES = [55.0, 55.3, 56.1, 56.2, 57.0, 57.6, 57.9, 58.2, 59.9]
LONGITUDES = [
    -0.4,
    0.2,
    0.8,
    21.0,
    21.5,
    22.0,
    22.7,
    23.2,
    23.7,
    24.2,
    24.7,
    25.2,
    25.7,
    26.0,
    28.0,
]
SEGMENTS = [
    (0, 0, 0),
    (0, 0, 1),
    (0, 1, 3),
    (1, 0, 1),
    (1, 0, 3),
    (6, 0, 0),
    (6, 0, 3),
    (12, 0, 2),
    (40, 1, 7),
]

HEADER = "row_id,data_block_id,county,is_business,product_type,is_consumption,datetime,target"

# Contents of the correction files. Most are intentionally malformed.
EDGE_CASE_CSV_BODIES = [
    None,
    "",
    HEADER,
    f"\n{HEADER}\n1,2,0,0,0,1,2022-03-26 01:00:00,5",
    f"{HEADER}\r\n7,2,0,0,0,1,2022-03-27 03:00:00,1.5\r\n\r\n{HEADER}\r\r\n7,3,1,0,1,0,2022-03-27T04:00:00,-2\r\n",
    f"{HEADER.upper()},Prediction_Unit_Id\n 3 , 4,6,0,0,1,2022-03-28 00:00:00,,x\n"
    "900001,4,6,0,0,1,2024-02-29 23:59:59,NaN,08",
    f"target , remark,{HEADER}\n9,Šüß,3,4,6,0,0,1,2022-03-28 00:00:00,zero",
    "row_id,target\n5,1.0\n \n",
    f"{HEADER}\n"
    + "\n".join(
        f"{row_id},2,0,0,0,1,2022-03-26 01:00:00,1"
        for row_id in ("", "+1", "-1", "1.0", "١", "9" * 19, "1\t")
    )
    + "\n1,2,0,2147483648,0,1,2022-03-26 01:00:00,1\n1\r,2,0,0,0,1,2022-03-26 01:00:00,1",
    f"{HEADER}\n"
    + "\n".join(
        f"11,2,0,0,0,1,{timestamp},1"
        for timestamp in (
            "2022-02-29 00:00:00",
            "2022-03-26 24:00:00",
            "2022-03-26 01:00:60",
            "2022-3-26 01:00:00",
            "",
        )
    )
    + "\n11,2,0,0,0,1,2022-03-26 01:00:00Z,1\n11,2,0,0,0,1,0000-01-01 00:00:00,1\n11,2,0,0,0,1,2022-03-26t01:00:00,1",
    f"{HEADER}\n"
    + "\n".join(
        f"13,2,0,0,0,1,2022-03-26 01:00:00,{target}"
        for target in (
            "1,5",
            "1e3",
            ".5",
            "5.",
            "nan",
            "inf",
            "-",
            "9" * 400,
            "-007.50",
        )
    ),
]


def _cartesian_product(**axes) -> pd.DataFrame:
    return pd.DataFrame(list(product(*axes.values())), columns=list(axes))


def _compute_timestamps(rows: pd.DataFrame) -> pd.Series:
    return FIRST_DAY + pd.to_timedelta(
        rows.data_block_id.map(DAY_OFFSET_BY_BLOCK) * 24 + rows.offset, unit="h"
    )


def _with_segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows[["county", "is_business", "product_type"]] = rows.segment.tolist()
    return rows


def _inject_data_errors(
    rows: pd.DataFrame, source: Source, rng: np.random.Generator, lost: float = 0.1
) -> pd.DataFrame:
    """Drop, duplicate and shuffle rows, then assign IDs and random measures, including null and non-finite values."""
    rows = rows[rng.random(len(rows)) > lost]
    rows = pd.concat([rows, rows.sample(frac=0.1, random_state=rng)]).sample(
        frac=1, random_state=rng
    )
    rows[next(iter(source.columns))] = rng.permutation(len(rows)) * 2 + 1
    for name in [
        name
        for name, dtype in source.columns.items()
        if dtype == "double" and name not in rows
    ]:
        values = rng.gamma(2, 20, len(rows)).round(1).astype(object)
        edge_case_mask = rng.random(len(rows)) < 0.12
        values[edge_case_mask] = rng.choice(
            np.array([None, np.nan, np.inf, -np.inf, 0.0, -3.0], object),
            edge_case_mask.sum(),
        )
        rows[name] = values
    return rows


def _make_readings(rng: np.random.Generator) -> pd.DataFrame:
    rows = _with_segments(
        _cartesian_product(
            data_block_id=DAY_OFFSET_BY_BLOCK,
            segment=SEGMENTS,
            is_consumption=(0, 1),
            offset=range(24),
        )
    )
    block = rows.data_block_id
    rows = rows[
        ~((block == 3) & (rows.offset < 2)) & ~((block == 4) & (rows.county == 6))
    ].astype({"offset": float})
    rows.loc[(block == 2) & (rows.offset == 5), "offset"] = 5.5
    rows.loc[(block == 6) & (rows.offset == 1), "offset"] = 25
    rows.loc[(block == 6) & (rows.offset == 9) & (rows.county == 1), "offset"] = 57
    rows = pd.concat([rows, rows[rows.data_block_id == 2].iloc[[7] * 300]])
    return _inject_data_errors(
        rows.assign(datetime=_compute_timestamps, prediction_unit_id=rows.county),
        READINGS,
        rng,
    )


def _make_weather(
    source: Source, offsets: range, rng: np.random.Generator
) -> pd.DataFrame:
    blocks = [block for block in DAY_OFFSET_BY_BLOCK if block not in (0, 9, 638)]
    rows = _cartesian_product(
        data_block_id=blocks,
        latitude=[*LATITUDES, 40.25],
        longitude=LONGITUDES,
        offset=offsets,
    )
    outage_mask = (
        (rows.data_block_id == 3) & (rows.latitude < 57.7) & (rows.longitude < 24.5)
    )
    sparse_hour_mask = (
        (rows.data_block_id == 6)
        & (rows.offset == -20)
        & (rows.latitude + rows.longitude > 55)
    )
    rows = rows[
        ~outage_mask
        & ~sparse_hour_mask
        & ~((rows.data_block_id == 4) & (rows.offset == -15))
    ]
    rows = pd.concat(
        [rows, rows[rows.data_block_id == 2].iloc[[30] * 5000]], ignore_index=True
    )
    rows["offset"] += 0.5 * (rng.random(len(rows)) < 0.01)
    rows["latitude"] += 2e-6 * rng.integers(-1, 2, len(rows))
    rows[source.time_column] = rows["origin_datetime"] = _compute_timestamps(rows)
    return _inject_data_errors(
        rows.assign(hours_ahead=rows.offset.astype(int) + 22), source, rng
    )


def _make_stations(rng: np.random.Generator) -> pd.DataFrame:
    rows = _cartesian_product(latitude=LATITUDES, longitude=LONGITUDES).sample(
        frac=1.4, replace=True, random_state=rng
    )
    rows["longitude"] = rows.longitude.replace({0.2: 0.25, 0.8: 0.75})
    counties = np.array([0, 1, 6, 99, None], object)
    rows["county"] = rng.choice(counties, len(rows), p=[0.4, 0.2, 0.05, 0.05, 0.3])
    rows.loc[
        (rows.latitude == rows.latitude.iloc[0])
        & (rows.longitude == rows.longitude.iloc[0]),
        "county",
    ] = 12
    county_names = np.array(
        [None, "", " ", ' Šüß, the "first" ', "two\nlines", "back\\slash", "null"],
        object,
    )
    return rows.assign(county_name=rng.choice(county_names, len(rows)))


def make_dirty_feeds(seed: int = 5) -> dict[Source, pd.DataFrame]:
    """Generate all eight feeds with injected data quality issues."""
    rng = np.random.default_rng(seed)
    clients = _with_segments(
        _cartesian_product(
            data_block_id=[1, 2, 3, 5, 6, 7, 9, 639, 640],
            segment=[*SEGMENTS, (77, 0, 0)],
        )
    )
    clients = clients[
        clients.data_block_id >= clients.product_type + clients.is_business
    ]
    electricity = _cartesian_product(
        data_block_id=[block for block in DAY_OFFSET_BY_BLOCK if block != 5],
        offset=range(-24, 0),
    )
    gas = _cartesian_product(data_block_id=[2, 2, 2, 3, 3, 6, 7])
    corrections = pd.DataFrame(
        {
            "body": EDGE_CASE_CSV_BODIES,
            "file_id": range(len(EDGE_CASE_CSV_BODIES)),
            "file_name": "late.csv",
        }
    )
    corrections["received_at"] = FIRST_DAY - pd.to_timedelta(
        corrections.file_id // 2, unit="D"
    )
    return {
        READINGS: _make_readings(rng),
        CLIENTS: _inject_data_errors(
            clients.assign(snapshot_date=FIRST_DAY.date()), CLIENTS, rng, lost=0.3
        ),
        OBSERVED: _make_weather(OBSERVED, range(-38, -12), rng),
        FORECAST: _make_weather(FORECAST, range(-22, 27), rng),
        ELECTRICITY: _inject_data_errors(
            electricity.assign(forecast_date=_compute_timestamps, origin_date=None),
            ELECTRICITY,
            rng,
            lost=0.3,
        ),
        GAS: _inject_data_errors(
            gas.assign(origin_date=None, forecast_date=None), GAS, rng
        ),
        STATIONS: _make_stations(rng),
        CORRECTIONS: pd.concat([corrections, corrections.iloc[4:7]]),
    }


def to_arrow(rows: pd.DataFrame, source: Source) -> pa.Table:
    """Convert a feed to an Arrow table with the source's schema, keeping NaN distinct from null."""
    return pa.table(
        {
            name: pa.array(rows[name].tolist(), ARROW_TYPES[dtype])
            for name, dtype in source.columns.items()
        }
    )


def write_dirty_feeds(output_dir: Path) -> str:
    """Write all feeds as Parquet files and return the output directory."""
    for source, rows in make_dirty_feeds().items():
        pq.write_table(to_arrow(rows, source), output_dir / f"{source.name}.parquet")
    return str(output_dir)
