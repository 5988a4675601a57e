"""Shipping of Python task code to executors.

Functions that run inside Spark tasks (Arrow co-group and map functions) live
in a few modules. Registering those modules for by-value pickling sends their
code with each task, so executors need NumPy and PyArrow but not this package.
Installing the package on the executors (``--py-files``) works as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
