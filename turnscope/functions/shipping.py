"""Ship the code of Python UDFs to executors with the UDF itself.

Modules that define functions run inside ``applyInPandas`` or pandas UDFs register here, so
their code travels by value and executors need no installed copy of this package.
"""

from __future__ import annotations

import sys


def ship_module(name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[name])
