"""Generic transformations for panel and gridded time series.

Each operator takes a DataFrame as its first argument and its key columns as parameters, so it can be chained
with ``DataFrame.transform`` and contains no meter- or weather-specific logic.
"""
