"""Ship the few Python helpers that run inside tasks along with the task.

Executors may not have this package installed.  Registering a module for
pickling by value makes Spark serialize the module's functions into the task
itself instead of a reference that an executor would have to import.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(*modules: ModuleType) -> None:
    for m in modules:
        cloudpickle.register_pickle_by_value(m)
