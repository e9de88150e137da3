"""Shipping the state functions' code with the job.

Functions run by Python workers are normally pickled by reference, so the
package must be installed on every executor. Registering a module for
pickling by value sends its code along with each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
