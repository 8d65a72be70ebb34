"""SQL expressions for a short time series stored in a map column, from time to a vector of measures."""


def pack_series(time: str, vector: str, where: str = "true") -> str:
    """Aggregate a group's rows into a time-to-vector map. Times must be unique within the group."""
    return f"map_from_entries(collect_list(struct({time}, {vector})) FILTER (WHERE {where}))"


def coalesce_series(series: str, fallback: str) -> str:
    """Fill missing times and null measures in ``series`` from ``fallback``."""
    merged = "coalesce(zip_with(own, other, (value, stand_in) -> coalesce(value, stand_in)), own, other)"
    return f"if(size({fallback}) = 0, {series}, map_zip_with({series}, {fallback}, (time, own, other) -> {merged}))"


def filter_by_times(series: str, times: str) -> str:
    """Filter a series to the entries whose time is in the ``times`` array."""
    return f"map_filter({series}, (time, vector) -> array_contains({times}, time))"
