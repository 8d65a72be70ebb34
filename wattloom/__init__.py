"""Spark jobs that turn daily meter, price and weather deliveries into datasets for energy forecasting."""

import sys

from pyspark import cloudpickle
from wattloom.plans.deliveries import Deliveries
from wattloom.settings import HourSpan, Settings
from wattloom.sources.saved_tables import SavedTable

__all__ = ["Deliveries", "HourSpan", "SavedTable", "Settings"]

# Pickle the small amount of executor-side Python by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
