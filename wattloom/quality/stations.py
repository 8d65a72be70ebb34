"""Anomaly scoring and imputation of weather observations using neighbouring stations."""

from pyspark.sql import DataFrame

from wattloom.functions.sql import array, literal
from wattloom.keys import BLOCK, CELL, POINT, STEP
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.neighbours import (
    FILLED_AT,
    PatchLayout,
    fill_from_neighbours,
    compute_neighbour_means,
)
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.weather import POINT_HOUR_KEYS, clean_observations, with_datetime
from wattloom.sources.schemas import OBSERVED

_BLOCK_HOUR_KEYS = (BLOCK, STEP)


def suspect_station_scores(data: Deliveries) -> DataFrame:
    """Score each station by how far its observations deviate from the mean of its neighbours, per measure."""
    measures = list(dict.fromkeys(["temperature", *data.settings.observed_channels]))
    neighbour_means_df = compute_neighbour_means(
        clean_observations(data), _BLOCK_HOUR_KEYS, measures, data.grid.shape
    )
    score_exprs = {
        "n_hours": "count(difference)",
        "mean_difference": "avg(difference)",
        "mean_abs_difference": "avg(abs(difference))",
    }
    scores_df = aggregate(
        with_columns(neighbour_means_df, {"difference": "value - around"}),
        [*CELL, "position"],
        score_exprs,
    )
    named_scores_df = with_columns(
        scores_df.where("n_hours > 0"),
        {"measure": f"{array(map(literal, measures))}[position]"},
    )
    return data.grid.with_coordinates(named_scores_df).select(
        *POINT, "measure", *score_exprs
    )


def neighbour_filled_observations(
    data: Deliveries, staging_dir: str, patch_size: int = 256, halo: int = 32
) -> DataFrame:
    """Return the observed tensor channels with missing values imputed from neighbouring stations.

    ``last_round`` is the largest distance, in grid steps, over which any of the row's values was propagated.
    Intermediate results are written under ``staging_dir``.
    """
    data.prepare(OBSERVED)
    measures = data.settings.observed_channels
    patch_layout = PatchLayout(data.grid.shape, patch_size, halo)
    hours_df = data.blocks.hours(data.settings.observed_hours).select(*_BLOCK_HOUR_KEYS)
    filled_df = fill_from_neighbours(
        clean_observations(data), hours_df, measures, patch_layout, staging_dir
    )
    keyed_df = with_datetime(data.grid.with_coordinates(filled_df), data, OBSERVED)
    return project(keyed_df, [*POINT_HOUR_KEYS, *measures], {"last_round": FILLED_AT})
