"""Catalogue-scale demand analytics and forecasting with PySpark."""

import sys

from pyspark import cloudpickle

from shelfcast.errors import IngestionError, NotFittedError
from shelfcast.layout import PRODUCT_DEMAND, STORE_SALES, Layout

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "PRODUCT_DEMAND",
    "STORE_SALES",
    "IngestionError",
    "Layout",
    "NotFittedError",
]
