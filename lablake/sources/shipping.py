"""Make the package's Python functions available to executors.

Arrow and pandas functions run in executor Python workers. Registering the
package with cloudpickle ships those functions by value with each task, so
executors need no installed copy of the package.
"""

from __future__ import annotations

import lablake


def ship_package() -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(lablake)
