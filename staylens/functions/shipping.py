"""Make Python helpers used inside Spark tasks independent of the package
being installed on the executors.

Functions of a module registered here are serialised by value (code and
module globals) instead of by import path, so a Python worker can run them
even when this package is not on its path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
