"""Making this package's code available to Python workers.

Functions handed to ``applyInPandas`` are pickled on the driver.  By default a
function of an importable module is pickled by reference, which fails on executors
where the package is not installed.  Registering the package for pickling by value
ships the code with the task instead, and is harmless where it is installed.
"""

from __future__ import annotations


def ship_package_with_tasks() -> None:
    from pyspark import cloudpickle

    import rollcall

    cloudpickle.register_pickle_by_value(rollcall)
