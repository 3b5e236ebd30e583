"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripclock.plans import (
    audit,
    end_to_end,
    evaluate,
    explain,
    monitor,
    prepare,
    profile,
    promote,
    report,
    rollout,
    score,
    train,
)
from tripclock.streaming import closed_loop, final_windows, ingest, serving, watch

_MODULES = (
    prepare,
    audit,
    profile,
    report,
    train,
    promote,
    rollout,
    end_to_end,
    evaluate,
    score,
    explain,
    monitor,
    ingest,
    serving,
    watch,
    final_windows,
    closed_loop,
)

# A job is a public function defined in these modules whose first parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
