"""Serialization of small Python helpers for use on executors."""

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def shipped_with_tasks(function: Function) -> Function:
    """Pickle a function by value so that executors do not need this package installed.

    The function may reference other names in its own module, but nothing else in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
