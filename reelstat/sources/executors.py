"""Make this package's functions runnable in Python tasks on any executor.

Functions handed to ``mapInPandas`` are pickled.  Registering the package
for pickling by value ships the code with each task, so executors need no
installed copy of the package.
"""

from __future__ import annotations

import reelstat

from pyspark import cloudpickle as _cloudpickle

_done = False


def ship_package() -> None:
    global _done
    if not _done:
        _cloudpickle.register_pickle_by_value(reelstat)
        _done = True
