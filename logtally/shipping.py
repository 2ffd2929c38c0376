"""Ship executor-side Python code with the job instead of installing it.

Functions that run on executors (pandas UDFs, ``mapInPandas`` bodies, the TCP
publisher) live in modules that call ``ship_by_value(__name__)``. Spark then
pickles those functions with their code, so executors need no copy of this
package on their Python path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
