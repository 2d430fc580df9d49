"""Ship task code to executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so that its functions and classes are serialized with the tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
