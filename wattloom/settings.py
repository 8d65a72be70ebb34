"""Market and feed configuration used by the jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# Public holidays of the market from 2021 to 2024. Easter Sunday and Pentecost are omitted because
# Sundays are already non-working days.
_HOLIDAY_YEARS = (2021, 2022, 2023, 2024)
_FIXED_HOLIDAYS = (
    (1, 1),
    (2, 24),
    (5, 1),
    (6, 23),
    (6, 24),
    (8, 20),
    (12, 24),
    (12, 25),
    (12, 26),
)
_GOOD_FRIDAYS = (
    date(2021, 4, 2),
    date(2022, 4, 15),
    date(2023, 4, 7),
    date(2024, 3, 29),
)
HOLIDAYS = (
    *(
        date(year, month, day)
        for year in _HOLIDAY_YEARS
        for month, day in _FIXED_HOLIDAYS
    ),
    *_GOOD_FRIDAYS,
)

# Tensor channels, in order along the last axis.
FORECAST_CHANNELS = (
    "direct_solar_radiation",
    "temperature",
    "dewpoint",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
    "total_precipitation",
    "cloudcover_high",
    "10_metre_u_wind_component",
    "10_metre_v_wind_component",
    "cos_month",
    "sin_month",
    "cos_lunarday",
    "sin_lunarday",
    "cos_hour",
    "sin_hour",
)
OBSERVED_CHANNELS = (
    "surface_pressure",
    "shortwave_radiation",
    "diffuse_radiation",
    "direct_solar_radiation",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
)


@dataclass(frozen=True)
class HourSpan:
    """An inclusive range of hour offsets from midnight at the start of a block's target day."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"an hour span cannot end at {self.last}, before its start {self.first}"
            )

    def __len__(self) -> int:
        return self.last - self.first + 1

    def covers(self, other: "HourSpan", margin: int = 0) -> bool:
        """Return whether this span contains ``other`` with at least ``margin`` hours of padding at each end."""
        return self.first <= other.first - margin and other.last + margin <= self.last

    def steps_of(self, subspan: "HourSpan") -> range:
        """Return the zero-based indices of the hours of ``subspan`` within this span."""
        return range(subspan.first - self.first, subspan.last - self.first + 1)


TARGET_DAY = HourSpan(0, 23)


@dataclass(frozen=True)
class Settings:
    """Configuration specific to a market and its delivery schedule.

    Attributes:
        excluded_blocks: Incomplete deliveries at the start and end of the history.
        reveal_lag: Number of deliveries after which a reading's target becomes available.
        observed_hours: Hours covered by a delivery's observations.
        forecast_hours: Hours covered by a delivery's forecasts.
        morning_hours: Hours for which the tensors pair forecasts with observations.
        client_defaults: Default size for a segment that has no snapshot.
        county_donors: Maps each county without weather data to the county whose data it uses.
        station_donors: Maps each unreliable station to its replacement, by coordinates in tenths of a degree.
        repair_stations: Whether cleaning applies ``station_donors`` to the observations.
        holidays: Non-working days other than weekends.
        categories: Levels of each categorical column to one-hot encode in the feature table.
        tile_shape: Number of latitudes and longitudes in one tensor sample.
        window_radius: Number of forecast frames on each side of a window's centre hour.
        unlabelled_blocks: Number of latest deliveries whose weather has not been observed yet.
        holdout_blocks: Number of latest deliveries held out from training for model evaluation.
    """

    excluded_blocks: Sequence[int] = (0, 1, 638, 639)
    reveal_lag: int = 2
    observed_hours: HourSpan = HourSpan(-37, -14)
    forecast_hours: HourSpan = HourSpan(-21, 25)
    morning_hours: HourSpan = HourSpan(-19, -14)
    client_defaults: Mapping[str, float] = field(
        default_factory=lambda: {"eic_count": 6.0, "installed_capacity": 168.0}
    )
    county_donors: Mapping[int, int] = field(default_factory=lambda: {12: 6})
    station_donors: Mapping[tuple[int, int], tuple[int, int]] = field(
        default_factory=lambda: {(576, 232): (579, 232), (576, 242): (579, 242)}
    )
    repair_stations: bool = False
    holidays: Sequence[date] = HOLIDAYS
    categories: Mapping[str, Sequence[int]] = field(
        default_factory=lambda: {
            "weekday": range(7),
            "product_type": range(4),
            "month": range(1, 13),
            "hour": range(24),
        }
    )
    forecast_channels: Sequence[str] = FORECAST_CHANNELS
    observed_channels: Sequence[str] = OBSERVED_CHANNELS
    tile_shape: tuple[int, int] = (8, 14)
    window_radius: int = 2
    unlabelled_blocks: int = 2
    holdout_blocks: int = 7

    def __post_init__(self) -> None:
        if not self.observed_hours.covers(self.morning_hours):
            raise ValueError("morning_hours must lie within observed_hours")
        if len(self.observed_hours) > len(TARGET_DAY):
            raise ValueError(
                "observed_hours are matched by clock hour, so they cannot exceed one day"
            )
        for hours in (TARGET_DAY, self.morning_hours):
            if not self.forecast_hours.covers(hours, margin=self.window_radius):
                raise ValueError(
                    f"forecast_hours must hold a full window around every hour of {hours}"
                )
