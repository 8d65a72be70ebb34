"""Queries for client segment sizes."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans import clients
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.readings import lagged_targets
from wattloom.sources.schemas import CLIENTS


def aligned_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each segment referenced by a delivery's readings, falling back to the defaults."""
    return clients.aligned_clients(Deliveries.from_parquet(spark, folder))


def capacity_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's metering point count and lagged target, both raw and normalized by capacity."""
    data = Deliveries.from_parquet(spark, folder)
    ratios = clients.with_capacity_ratios(
        clients.with_client_size(lagged_targets(data), data)
    )
    return ratios.select(
        "row_id", *clients.SIZE_COLUMNS, "rev_target", "eic_per_cap", "rev_tar_per_cap"
    )


def carry_forward_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's client snapshot, with missing segments forward-filled from earlier deliveries."""
    return clients.carried_clients(Deliveries.from_parquet(spark, folder))


def last_known_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known size of each required segment, regardless of its age."""
    return clients.last_known_clients(Deliveries.from_parquet(spark, folder))


def vanished_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segments that are present in one delivery but missing from the next."""
    return clients.vanished_clients(Deliveries.from_parquet(spark, folder))


def new_client_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median size of new segments, which can be used to refresh the defaults."""
    return clients.new_client_defaults(
        Deliveries.from_parquet(spark, folder).table(CLIENTS)
    )
