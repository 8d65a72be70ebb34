"""Batch job that cleans each source and aligns it to the keys required by each block's readings."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import quote
from wattloom.keys import BLOCK
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, get_float_columns, melt, project
from wattloom.operators.joins import union_by_name
from wattloom.parallel import run_concurrently
from wattloom.plans.clients import aligned_clients
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.prices import POWER_PRICE, hourly_power_prices
from wattloom.plans.readings import revealed_targets, with_calendar_features
from wattloom.plans.weather import clean_weather, max_grid_rows
from wattloom.quality.feeds import find_duplicate_keys, with_source_name
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import (
    CLIENTS,
    ELECTRICITY,
    FORECAST,
    GAS,
    OBSERVED,
    READINGS,
    REVEALED_TARGETS,
)

DUPLICATE_KEYS_TABLE = "repeated_keys"

# Explicit measure columns for tables where not every floating-point column is a measure.
_MEASURES_BY_SOURCE = {READINGS.name: ["target"], ELECTRICITY.name: [POWER_PRICE]}


def build_clean_tables(deliveries: Deliveries) -> dict[str, DataFrame]:
    """Return the seven clean tables, keyed by name. Raises if a source is missing a required column."""
    deliveries.prepare(CLIENTS, ELECTRICITY, GAS, OBSERVED, FORECAST)
    return {
        FORECAST.name: clean_weather(deliveries, FORECAST),
        OBSERVED.name: clean_weather(deliveries, OBSERVED),
        READINGS.name: with_calendar_features(
            deliveries.kept(READINGS), deliveries.settings
        ),
        REVEALED_TARGETS: revealed_targets(deliveries),
        CLIENTS.name: aligned_clients(deliveries),
        ELECTRICITY.name: hourly_power_prices(deliveries),
        GAS.name: deliveries.blocks.annotate(deliveries.kept(GAS)),
    }


def _count_missing(name: str, df: DataFrame) -> DataFrame:
    null_count = " + ".join(
        f"nvl2({quote(measure)}, 0, 1)"
        for measure in _MEASURES_BY_SOURCE.get(name, get_float_columns(df))
    )
    per_row_df = project(df, [BLOCK], {"missing": null_count})
    return with_source_name(
        aggregate(
            per_row_df, [BLOCK], {"n_rows": "count(*)", "n_missing": "sum(missing)"}
        ),
        name,
    )


def clean_sources(deliveries: Deliveries, output_folder: str) -> DataFrame:
    """Write the clean tables, partitioned by block, and a table of the duplicate keys in the raw feeds.

    Returns the number of rows written and of remaining null values, per retained block and source.
    """
    tables = build_clean_tables(deliveries)
    row_estimates = {
        source.name: max_grid_rows(deliveries, source)
        for source in (OBSERVED, FORECAST)
    }
    row_estimates |= dict.fromkeys(
        [READINGS.name, REVEALED_TARGETS], deliveries.kept(READINGS).count()
    )

    def write_table(name: str) -> DataFrame:
        path = f"{output_folder}/{name}"
        if name not in tables:
            return SavedTable(deliveries.spark, path).replace(
                find_duplicate_keys(deliveries)
            )
        df = deliveries.blocks.for_writing(tables[name], row_estimates.get(name, 0))
        return SavedTable(deliveries.spark, path, BLOCK, rebalance=False).replace(df)

    saved_tables = run_concurrently(
        deliveries.spark, [*tables, DUPLICATE_KEYS_TABLE], write_table
    )
    counts = union_by_name(_count_missing(name, saved_tables[name]) for name in tables)
    expected_keys = melt(
        deliveries.blocks.table, [BLOCK], "source", dict.fromkeys(tables, {})
    )
    report = expected_keys.join(counts, [BLOCK, "source"], "left")
    return with_columns(
        report, {name: f"coalesce({name}, 0)" for name in ("n_rows", "n_missing")}
    )
