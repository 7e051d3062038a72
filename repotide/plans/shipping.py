"""Serialization of the Python helpers that run on executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def ships_with_tasks(function: Function) -> Function:
    """Pickle the module of `function` by value, so executors don't need this package installed.

    Inside a task it may use third-party packages, but only repotide modules registered this way.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
