"""Conversions between the two weather feeds' representations of wind and precipitation."""

from wattloom.functions.numeric import EPSILON
from wattloom.functions.sql import literal

WIND_U = "10_metre_u_wind_component"
WIND_V = "10_metre_v_wind_component"
WIND_SPEED = "windspeed_10m"
WIND_COS = "cos_winddirection_10m"
WIND_SIN = "sin_winddirection_10m"

_MILLIMETRES_PER_METRE = 1000


def wind_from_polar(speed: str, degrees: str) -> dict[str, str]:
    """Derive the five wind measures from speed and direction. The direction is treated as a mathematical angle."""
    cos = f"cos(radians({degrees}))"
    sin = f"sin(radians({degrees}))"
    return {
        WIND_SPEED: speed,
        WIND_U: f"{speed} * {cos}",
        WIND_V: f"{speed} * {sin}",
        WIND_COS: cos,
        WIND_SIN: sin,
    }


def wind_from_components(u: str, v: str) -> dict[str, str]:
    """Derive the five wind measures from the u and v components. Sine and cosine are both zero at zero speed."""
    speed = f"sqrt({u} * {u} + {v} * {v})"
    divisor = f"({speed} + {literal(EPSILON)})"
    return {
        WIND_SPEED: speed,
        WIND_U: u,
        WIND_V: v,
        WIND_COS: f"{u} / {divisor}",
        WIND_SIN: f"{v} / {divisor}",
    }


def precipitation_from_parts(rain_mm: str, snow_mm: str) -> dict[str, str]:
    """Derive rain, snowfall and total precipitation in metres from rain and snowfall in millimetres."""
    rain, snow = (
        f"{amount} / {_MILLIMETRES_PER_METRE}" for amount in (rain_mm, snow_mm)
    )
    return {"rain": rain, "snowfall": snow, "total_precipitation": f"{rain} + {snow}"}


def precipitation_from_total(total: str, snow: str) -> dict[str, str]:
    """Return rain, snowfall and total precipitation. Rain is ``total - snow`` clipped at zero; nulls propagate."""
    return {
        "rain": f"if({total} < {snow}, 0D, {total} - {snow})",
        "snowfall": snow,
        "total_precipitation": total,
    }
