"""Ship the Python code that runs inside tasks together with the task.

Functions passed to ``applyInPandas`` / ``mapInPandas`` are pickled by
reference to their module by default, so executors would need this package
installed.  Registering a module for pickling by value sends its code with
each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
