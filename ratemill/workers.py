"""Support for running this package's Python functions on executors where it is not installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value so they are serialized with each task."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
