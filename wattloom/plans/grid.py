"""The weather grid: the cross product of the distinct station latitudes and longitudes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattloom.functions.numeric import to_tenths_of_degree
from wattloom.functions.sql import array, is_in
from wattloom.keys import CELL, POINT, TILE
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.joins import broadcast_if_bounded, fits_broadcast
from wattloom.operators.spines import extend_spine
from wattloom.operators.tensors import pack_grid


def quantize_coordinates(df: DataFrame) -> DataFrame:
    """Convert latitude and longitude from degrees to integer tenths of a degree."""
    return with_columns(df, {axis: to_tenths_of_degree(axis) for axis in POINT})


@dataclass(frozen=True)
class Grid:
    """The points and dimensions of the weather grid.

    Attributes:
        points: One row per point with its coordinates, county, cell indices and tile indices.
        axes: The latitudes and longitudes in tenths of a degree, sorted ascending.
        tile_shape: The number of latitudes and longitudes in a full tile. Tiles at the far edges may be smaller.
        is_whole: Whether ``points`` still contains the full cross product of the axes.
    """

    points: DataFrame
    axes: tuple[list[int], list[int]]
    tile_shape: tuple[int, int]
    is_whole: bool = True

    @classmethod
    def from_stations(
        cls, stations_df: DataFrame, tile_shape: tuple[int, int]
    ) -> "Grid":
        """Build the grid. Only the two axes are collected to the driver, and each has at most 3,601 values."""
        quantized_df = quantize_coordinates(stations_df)
        axes = aggregate(
            quantized_df,
            [],
            {axis: f"sort_array(collect_set({axis}))" for axis in POINT},
        ).first()
        height, width = map(len, axes)

        cells_df = stations_df.sparkSession.range(height * width)
        cells_df = project(
            cells_df,
            [],
            {"lat_index": f"int(id div {width})", "lon_index": f"int(id % {width})"},
        )
        coordinate_exprs = {
            axis: f"CAST({array(axes[axis])} AS array<int>)[{index_col}]"
            for axis, index_col in zip(POINT, CELL)
        }
        counties_df = broadcast_if_bounded(
            aggregate(quantized_df, POINT, {"county": "min(county)"}), height * width
        )
        points_df = with_columns(cells_df, coordinate_exprs).join(
            counties_df, list(POINT), "left"
        )
        return cls(
            project(
                points_df, [*POINT, "county", *CELL], _tile_index_exprs(tile_shape)
            ),
            tuple(axes),
            tile_shape,
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of latitudes and longitudes."""
        return len(self.axes[0]), len(self.axes[1])

    @property
    def holds_row(self) -> str:
        """A SQL predicate that checks whether a row's quantized coordinates are on the grid, without a join."""
        return f"({' AND '.join(map(is_in, POINT, self.axes))}) <=> true"

    @property
    def size(self) -> int:
        """The number of grid points."""
        return self.shape[0] * self.shape[1]

    @property
    def tile_lengths(self) -> list[str]:
        """SQL expressions for the number of latitudes and longitudes in a row's tile."""
        return [
            f"least({tile_length}, {axis_length} - {tile_col} * {tile_length})"
            for tile_col, tile_length, axis_length in zip(
                TILE, self.tile_shape, self.shape
            )
        ]

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a lookup table with at most one row per point, if the grid is small enough."""
        return broadcast_if_bounded(lookup_df, self.size)

    def with_tile(self, df: DataFrame) -> DataFrame:
        """Add tile indices to rows that have cell indices."""
        return with_columns(df, _tile_index_exprs(self.tile_shape))

    def with_coordinates(self, df: DataFrame) -> DataFrame:
        """Add coordinates to rows that have cell indices."""
        return df.join(self.lookup(self.points.select(*CELL, *POINT)), list(CELL))

    def locate(self, df: DataFrame) -> DataFrame:
        """Inner join rows to the grid on their quantized coordinates, adding the county and cell indices.

        Deduplicate first: on a large grid this join shuffles the rows by point.
        """
        return df.join(self.lookup(self.points.drop(*TILE)), list(POINT))

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Prefilter the offshore rows that ``locate`` would drop later, if this can be done without a shuffle."""
        if self.is_whole or not fits_broadcast(df, self.size):
            return df
        return df.join(
            self.lookup(self.points.select(*POINT)), list(POINT), "left_semi"
        )

    def spread(self, spine_df: DataFrame) -> DataFrame:
        """Expand a spine to every combination of the grid's latitudes and longitudes."""
        for axis, values in zip(POINT, self.axes):
            spine_df = extend_spine(
                spine_df, axis, f"CAST({array(values)} AS array<int>)"
            )
        return spine_df

    def on_land(self) -> "Grid":
        """Return a copy of the grid filtered to the points that have a county."""
        return Grid(
            self.points.where("county IS NOT NULL"),
            self.axes,
            self.tile_shape,
            is_whole=False,
        )


def _tile_index_exprs(tile_shape: tuple[int, int]) -> dict[str, str]:
    return {
        tile_col: f"int({index_col} div {length})"
        for tile_col, index_col, length in zip(TILE, CELL, tile_shape)
    }


def count_points_per_county(grid: Grid) -> DataFrame:
    """Count the grid points per county. Counties without points are omitted."""
    return aggregate(grid.on_land().points, ["county"], {"n_points": "count(*)"})


def compute_point_weights(grid: Grid) -> DataFrame:
    """Return the grid points with a ``weight`` proportional to the number of points in their county.

    Weights average 1 over the whole grid. Offshore points have weight 0. If no point has a county, all are null.
    """
    county_counts_df = count_points_per_county(grid)
    total = aggregate(
        county_counts_df, [], {"total": "sum(n_points * n_points)"}
    ).scalar()
    points_df = grid.points.join(
        grid.lookup(county_counts_df), "county", "left"
    ).withColumn("total", total)
    weight_expr = f"float(coalesce(n_points, 0) * {grid.size}D / total)"
    return project(points_df, grid.points.columns, {"weight": weight_expr})


def compute_tile_weights(grid: Grid) -> DataFrame:
    """Pack the point weights into one ``[latitude][longitude]`` matrix ``w`` per tile."""
    return pack_grid(compute_point_weights(grid), TILE, CELL, "weight", "w")
