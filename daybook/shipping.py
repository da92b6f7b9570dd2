"""Ship worker-side Python code with the tasks that use it.

Modules whose functions run inside Python workers (``mapInPandas``) register
themselves here, so Spark serialises those functions by value and executors
need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
